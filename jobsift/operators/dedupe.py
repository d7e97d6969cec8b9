"""Deduplication, arrival cut and export order of curated jobs.

One company can hold a large share of all postings, and blank postings share
the key '||', so nothing here sends a whole entity key to one task:

* ``dedupe_best`` is two ``max_by`` aggregations, combined map-side.
* ``dedupe_audit`` labels arrivals from per (key, completeness) first
  arrivals, a table of at most ~20 rows per key, instead of a running
  window over each key's arrivals.
* ``take_until_target`` cuts at a scalar computed from per-key minimums.
* ``global_rank`` numbers a total order from range partitions and
  per-partition offsets, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import drop_scratch, materialize, scratch_table

BIG_SEQ = (1 << 63) - 1


def completeness_expr(description_length: Column | None = None) -> Column:
    """How complete a job record is: salary 3, location 2, requirements 2, 1 per tag, up to 3 for length."""
    length = F.length("description") if description_length is None else description_length
    return (
        F.when(F.col("salary") != "", 3).otherwise(0)
        + F.when(F.col("location") != "", 2).otherwise(0)
        + F.when(F.col("requirements") != "", 2).otherwise(0)
        + F.size("tech_tags")
        + F.least(F.floor(length / 300), F.lit(3)).cast("int")
    ).cast("int")


def _best_per(df: DataFrame, key: str) -> DataFrame:
    """Per key, the row with the highest completeness, lowest seq among equals."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(F.col("completeness"), -F.col("seq"))
    best = df.groupBy(key).agg(F.max_by(row, rank).alias("_best"))
    return best.select("_best.*")


def dedupe_best(jobs: DataFrame) -> DataFrame:
    """Most complete job per URL, then per entity key; the earliest arrival wins ties.

    ``jobs`` needs seq, job_url, entity_key and completeness; all other
    columns are carried along.
    """
    return _best_per(_best_per(jobs, "job_url"), "entity_key")


def dedupe_audit(jobs: DataFrame, heavy_share: float = 0.001) -> DataFrame:
    """Label each arrival 'added', 'replaced' or 'duplicate' within its entity key.

    A job is 'replaced' when it is strictly more complete than every earlier
    job of its key, i.e. when it is the earliest job of the key whose
    completeness is at least its own.  So the label only needs, per key and
    completeness value, the first seq: a small table, aggregated map-side.

    Jobs meet that table in a join on (key, completeness).  One opening
    reposted endlessly makes a few such pairs hold a large share of all jobs;
    pairs holding at least ``heavy_share`` of the jobs number at most
    1 / heavy_share, so their rows of the table are broadcast and those jobs
    are labelled map-side.  Only the other jobs are shuffled for the join.
    """
    firsts = jobs.groupBy("entity_key", "completeness").agg(
        F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w_at_least = Window.partitionBy("entity_key").orderBy(F.col("completeness").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_key = Window.partitionBy("entity_key")
    bounds = firsts.select(
        "entity_key",
        "completeness",
        "_n",
        F.min("_first").over(w_at_least).alias("_first_at_least"),
        F.min("_first").over(w_key).alias("_key_first"),
    )
    bounds = materialize(bounds, "audit_bounds")
    total = bounds.agg(F.sum("_n")).scalar()
    is_heavy = F.col("_n") >= total * F.lit(heavy_share)
    keys = ["entity_key", "completeness"]
    heavy = F.broadcast(bounds.where(is_heavy).drop("_n"))
    hot = jobs.join(heavy, keys)
    cold = jobs.join(heavy.select(*keys), keys, "left_anti").join(bounds.where(~is_heavy).drop("_n"), keys)
    labelled = hot.unionByName(cold)
    label = (
        F.when(F.col("seq") == F.col("_key_first"), F.lit("added"))
        .when(F.col("seq") == F.col("_first_at_least"), F.lit("replaced"))
        .otherwise(F.lit("duplicate"))
    )
    return labelled.withColumn("label", label).drop("_first_at_least", "_key_first")


def target_cutoff(jobs: DataFrame, n: int) -> DataFrame:
    """One-row frame with the seq at which the n-th distinct entity first arrives.

    Without n distinct keys the cutoff is unbounded.
    """
    firsts = jobs.groupBy("entity_key").agg(F.min("seq").alias("first_seq"))
    top = firsts.orderBy("first_seq").limit(n)
    return top.agg(
        F.when(F.count(F.lit(1)) >= n, F.max("first_seq")).otherwise(F.lit(BIG_SEQ)).alias("cutoff")
    )


def take_until_target(jobs: DataFrame, n: int | None) -> DataFrame:
    """Arrival prefix of jobs that ends at the n-th distinct entity key (None keeps all)."""
    if n is None:
        return jobs
    if n <= 0:
        return jobs.where(F.lit(False))
    return jobs.where(F.col("seq") <= target_cutoff(jobs, n).scalar())


def _sorted_parts(df: DataFrame, order: list[Column], partitions: int | None, materialized: bool) -> DataFrame:
    """The rows in sorted range partitions, stored with ``_pid`` (partition) and ``_mid`` (position).

    Unless ``materialized`` says that the input is a stored table, it is written
    first, because range sampling reads it once more.
    """
    spark = df.sparkSession
    path = None
    if not materialized:
        df, path = scratch_table(df, "ranked_input")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    parts = materialize(
        parts.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")),
        "ranked_parts",
    )
    if path:
        drop_scratch(spark, path)
    return parts


def global_rank(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, materialized: bool = False
) -> DataFrame:
    """Add a dense 1-based rank over a total order without a single-partition window.

    Rows are range-partitioned and sorted by ``order`` (which must be a
    total order, e.g. end with a unique column); each row's rank is its
    partition's offset plus its position inside the partition.  The offsets
    table has one row per partition, a proven bound, so it is broadcast.

    The bounds of a range partitioning are sampled anew each time it is
    computed, so partition and position of every row are stored before
    anything is derived from them (see ``_sorted_parts``).
    """
    ids = _sorted_parts(df, order, partitions, materialized)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    ranked = ids.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_off") + local + 1).cast("int")).drop("_pid", "_mid", "_off")


def group_rank(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Dense 1-based rank within each group of ``keys`` over ``order``, without a per-group window.

    A window partitioned by the group sends each whole group to one task;
    with a handful of groups (say, two sources) all rows land on a handful
    of tasks.  Here rows are range-partitioned by (keys, order), so a big
    group spans many partitions.  A row's rank is the number of its group's
    rows in earlier partitions plus its position among its group's rows in
    its own partition.  Because rows are sorted by the keys first, the
    offsets table has at most partitions + groups - 1 rows.  ``order`` must
    make the order within a group total.
    """
    ids = _sorted_parts(df, [F.col(k) for k in keys] + list(order), partitions, materialized)
    ids = ids.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = ids.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        "_start",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    cond = F.col("_pid") == F.col("_opid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    ranked = ids.join(offsets, cond)
    rank = (F.col("_off") + F.col("_local") - F.col("_start") + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_pid", "_mid", "_local", "_opid", "_start", "_off", *[f"_k_{k}" for k in keys])


def export_order(source="source", company="company", title="title", seq="seq") -> list[Column]:
    """Export order: source, lower(company), lower(title) by code point, then seq."""
    return [F.col(source), F.lower(F.col(company)), F.lower(F.col(title)), F.col(seq)]


def order_for_export(jobs: DataFrame) -> DataFrame:
    """Add ``rank``: dense 1..N in export order."""
    return global_rank(jobs, export_order())


def best_per_url(jobs: DataFrame) -> DataFrame:
    """The stored layer of a curated table: the best job per URL."""
    return _best_per(jobs, "job_url")


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of jobs into the stored per-URL layer.

    A stored job yields only to a strictly more complete one, or an equally
    complete one with a lower seq.  The merge is a ``max_by`` over the
    union, so it is idempotent, commutative and associative: merging a batch
    twice, or batches in any grouping, gives the same layer.
    """
    return best_per_url(stored.unionByName(batch.select(*stored.columns)))


def curated_view(stored: DataFrame) -> DataFrame:
    """The curated table over the stored per-URL layer: the best job per entity key.

    Keeping the per-URL layer (rather than only the per-key winners) makes the
    view equal to ``dedupe_best`` over all jobs ever merged, even when a URL
    returns under another key.
    """
    return _best_per(stored, "entity_key")
