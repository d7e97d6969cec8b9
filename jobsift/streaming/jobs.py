"""Structured Streaming jobs over stored tables arriving as files.

Each function takes a streaming DataFrame and the folders to write to, and
returns the started ``StreamingQuery``.  All progress lives in the given
checkpoint folder, so a stopped query restarts where it left off.

Two kinds of state are used:

* Spark's own state store, for distinct URLs (``dropDuplicates``), distinct
  postings and per-source counters (a grouped streaming aggregation).
* Parquet logs, for running per-entity state (best record so far, the curated
  job table).  Each micro-batch appends what it contributes in a folder of its
  own and changes no earlier one, so a stop at any point loses nothing: the
  micro-batch is replayed against the same earlier folders and overwrites only
  its own.  Every few micro-batches one stores the whole merged state instead,
  and later ones read no further back than that.  Unlike a per-key state
  function, this never sends a hot entity's rows to a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.operators import dedupe as dd
from jobsift.operators import outcomes as oc
from jobsift.plans import curate as cu
from jobsift.session import drop_scratch, scratch_table
from jobsift.sources import feeds as fd
from jobsift.sources import pages as pg


#: Every so many micro-batches the whole state is stored in one folder.  It must
#: stay the same for the life of a state log.
MERGE_EVERY = 16


class StateLog:
    """State kept as a log of micro-batches.

    ``merge`` reduces rows of any number of micro-batches to the state after them.
    It must be idempotent and associative.
    """

    def __init__(self, table: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.table, self.schema, self.merge = table, schema, merge
        self._written: list[int] = []

    def _read(self, spark: SparkSession) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        return spark.read.schema(stored).parquet(self.table)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state that micro-batch ``batch_id`` starts from, also when it is replayed."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        whole = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
        return self.merge(self._read(spark).where(F.col("batch").between(whole, batch_id - 1)).drop("batch"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The state after all micro-batches so far; the last one may still be writing."""
        rows = self._read(spark)
        settled = rows.agg(F.max("batch") - 1).scalar()
        whole = settled - F.pmod(settled, F.lit(MERGE_EVERY))
        return self.merge(rows.where(F.col("batch") >= whole).drop("batch"))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch contributes, or the whole state after it when that is due."""
        rows = rows.select(*self.schema.fieldNames())
        if batch_id % MERGE_EVERY == 0:
            rows = self.before(rows.sparkSession, batch_id).unionByName(rows)
        _append_batch(self.merge(rows), self.table, batch_id)
        self._drop_merged(rows.sparkSession, batch_id)
        self._written.append(batch_id)

    def _drop_merged(self, spark: SparkSession, batch_id: int) -> None:
        """Delete folders of this run that neither a replay of ``batch_id`` nor a later micro-batch reads."""
        whole = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
        for old in [b for b in self._written if b < whole]:
            drop_scratch(spark, _batch_folder(self.table, old))
            self._written.remove(old)


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id:012d}"


def _append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append a micro-batch's rows under its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(_batch_folder(table, batch_id))


def _start(stream: DataFrame, name: str, checkpoint: str, handler=None, trigger=None, sink=None):
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if handler is not None:
        return writer.foreachBatch(handler).start()
    return sink(writer)


# Distinct URLs -----------------------------------------------------------------


def stream_new_urls(outcomes: DataFrame, out: str, checkpoint: str, trigger=None):
    """Emit each non-null job_url once across all micro-batches (exact text)."""
    urls = outcomes.where(F.col("job_url").isNotNull()).select("job_url").dropDuplicates(["job_url"])
    return _start(
        urls, "new_urls", checkpoint, trigger=trigger,
        sink=lambda w: w.format("parquet").option("path", out).outputMode("append").start(),
    )


# Per-source counters -----------------------------------------------------------


def stream_source_funnel(outcomes: DataFrame, out: str, checkpoint: str, trigger=None):
    """Continuously updated funnel counters; each micro-batch writes the rows it changed.

    The latest row per source (greatest batch) is the current state, see
    ``read_funnel``.
    """
    counters = oc.source_funnel(outcomes, keep_idle=False)

    def handle(df: DataFrame, batch_id: int) -> None:
        _append_batch(df.withColumn("batch_id", F.lit(batch_id)), out, batch_id)

    stream = counters.writeStream.outputMode("update")
    stream = stream.queryName("source_funnel").option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).foreachBatch(handle).start()


def read_funnel(spark: SparkSession, out: str) -> DataFrame:
    """Current counters written by ``stream_source_funnel``."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy("source_domain").agg(F.max_by(F.struct(*oc.FUNNEL_COLUMNS), "batch_id").alias("_r"))
    return latest.select("source_domain", *[F.col(f"_r.{c}").alias(c) for c in oc.FUNNEL_COLUMNS])


# Feeds and pages ---------------------------------------------------------------


def stream_ingest_feeds(feeds: DataFrame, boards: DataFrame, out: str, checkpoint: str, trigger=None):
    """Append candidates and quarantined feeds of each micro-batch to their tables."""

    def handle(df: DataFrame, batch_id: int) -> None:
        _append_batch(fd.prefilter_candidates(fd.ingest_feeds(df, boards)), f"{out}/candidates", batch_id)
        _append_batch(fd.quarantine(df), f"{out}/quarantine", batch_id)

    return _start(feeds, "ingest_feeds", checkpoint, handle, trigger)


def stream_parse_pages(pages: DataFrame, out: str, checkpoint: str, trigger=None):
    """Append one posting or error row per page, plus the page errors, per micro-batch."""

    def handle(df: DataFrame, batch_id: int) -> None:
        _append_batch(pg.parse_posting_pages(df), f"{out}/rows", batch_id)
        _append_batch(pg.page_errors(df), f"{out}/errors", batch_id)

    return _start(pages, "parse_pages", checkpoint, handle, trigger)


# Running per-entity state -------------------------------------------------------

BEST_STATE = T.StructType([T.StructField("entity_key", T.StringType()), T.StructField("best", T.IntegerType())])


def best_log(out: str) -> StateLog:
    """Best completeness seen per entity key."""
    return StateLog(f"{out}/state", BEST_STATE, lambda rows: rows.groupBy("entity_key").agg(F.max("best").alias("best")))


def label_arrivals(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Label a micro-batch's jobs against the best completeness seen before it.

    ``state`` has entity_key and best (before this micro-batch).  Within the
    batch this is ``dedupe_audit``; a key already in the state is never
    'added', and a job replaces only when it beats the stored best too.
    """
    audited = dd.dedupe_audit(batch)
    joined = audited.join(state, "entity_key", "left")
    prior = F.col("best")
    label = (
        F.when(prior.isNull(), F.col("label"))
        .when((F.col("label") != "duplicate") & (F.col("completeness") > prior), F.lit("replaced"))
        .otherwise(F.lit("duplicate"))
    )
    return joined.withColumn("label", label).drop("best")


def stream_best_record(postings: DataFrame, out: str, checkpoint: str, trigger=None):
    """Label each accepted posting on arrival: 'added', 'replaced' or 'duplicate' by entity key.

    Re-delivered rows (same seq) are dropped by the streaming state store.
    The per-key best completeness is kept under ``out`` and never expires.
    """
    distinct = postings.dropDuplicates(["seq"])
    log = best_log(out)

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        jobs = cu.accepted_jobs(df).select("seq", "entity_key", "completeness")
        jobs, scratch = scratch_table(jobs, "best_record_batch")
        _append_batch(label_arrivals(jobs, log.before(spark, batch_id)), f"{out}/labels", batch_id)
        log.append(jobs.select("entity_key", F.col("completeness").alias("best")), batch_id)
        drop_scratch(spark, scratch)

    return _start(distinct, "best_record", checkpoint, handle, trigger)


_S = T.StringType()
CURATED_LAYER = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("title", _S),
        T.StructField("company", _S),
        T.StructField("location", _S),
        T.StructField("salary", _S),
        T.StructField("tech_tags", T.ArrayType(_S)),
        T.StructField("requirements", _S),
        T.StructField("source", _S),
        T.StructField("job_url", _S),
        T.StructField("match_score", T.IntegerType()),
        T.StructField("match_reason", _S),
        T.StructField("description", _S),
        T.StructField("entity_key", _S),
        T.StructField("completeness", T.IntegerType()),
    ]
)


def curated_log(out: str) -> StateLog:
    """Best accepted job per URL."""
    return StateLog(f"{out}/layer", CURATED_LAYER, dd.best_per_url)


def stream_curate_postings(postings: DataFrame, out: str, checkpoint: str, trigger=None):
    """Keep the curated job table current: each micro-batch adds its best job per URL.

    ``curated_table`` reads the table: the best job per entity key, equal to the
    batch curation without a cut.
    """
    distinct = postings.dropDuplicates(["seq"])
    log = curated_log(out)

    def handle(df: DataFrame, batch_id: int) -> None:
        log.append(cu.accepted_jobs(df), batch_id)

    return _start(distinct, "curate_postings", checkpoint, handle, trigger)


def curated_table(spark: SparkSession, out: str) -> DataFrame:
    """The current curated job table kept by ``stream_curate_postings`` under ``out``."""
    return dd.curated_view(curated_log(out).latest(spark))
