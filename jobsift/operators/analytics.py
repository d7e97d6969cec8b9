"""Reports over postings and feeds: sketches, heavy hitters, term hits, clusters, board health.

Every report is a grouped aggregation with map-side combining; distinct
counts use mergeable HLL sketches, quantiles use ``percentile_approx``
summaries, and the 52 term hit counts are one global aggregation unpivoted
afterwards, so no report sends a hot source or company whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import text as tx
from jobsift.operators.normalize import entity_key, norm_company
from jobsift.sources.tables import one_per_seq

# HLL sketch size: 2^16 registers, about 0.4% relative standard error; small
# sets stay in the sketch's exact list mode.
HLL_LG_K = 16
QUANTILE_ACCURACY = 10000


def approx_distinct_openings(postings: DataFrame) -> DataFrame:
    """Estimated distinct entity keys per cleaned source."""
    df = one_per_seq(postings.select("seq", tx.clean("source").alias("source"), entity_key().alias("entity_key")))
    return df.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_key", HLL_LG_K)).cast("double").alias("approx_openings")
    )


def approx_description_length_quantiles(postings: DataFrame) -> DataFrame:
    """Posting count and approximate p50, p90 and p99 of description length per cleaned source."""
    df = one_per_seq(
        postings.select("seq", tx.clean("source").alias("source"), F.length(tx.text("description")).alias("len"))
    )
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_companies(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalized companies holding at least ``share`` of all postings, with their counts.

    Counts are exact (partial aggregation per company), which is within any
    approximation bound; the threshold is a scalar subquery over the total.
    """
    companies = one_per_seq(postings.select("seq", norm_company("company").alias("norm_company")))
    counts = companies.groupBy("norm_company").agg(F.count(F.lit(1)).cast("double").alias("approx_postings"))
    total = companies.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_postings") >= F.lit(share) * total)


def term_hit_counts(classified: DataFrame, lexicons: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Per lexicon term: postings whose text contains it, and accepted ones among them.

    ``classified`` carries title, description (raw) and accepted.
    """
    lexicons = config.LEXICONS if lexicons is None else lexicons
    x = F.concat(F.lower(tx.text("title")), F.lit("\n"), F.lower(tx.text("description")))
    terms = [(lex, term, w) for lex, table in lexicons.items() for term, w in table.items()]
    # Per posting, one flag per term; copies are dropped on these flags, not on the text.
    flags = classified.select("seq", "accepted", *[x.contains(term).alias(f"h{i}") for i, (_, term, _) in enumerate(terms)])
    df = one_per_seq(flags)
    aggs = []
    for i in range(len(terms)):
        hit = F.col(f"h{i}")
        aggs.append(F.count_if(hit).alias(f"p{i}"))
        aggs.append(F.count_if(hit & F.col("accepted")).alias(f"a{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(lex).alias("lexicon"),
                F.lit(term).alias("term"),
                F.lit(w).alias("weight"),
                F.col(f"p{i}").alias("postings"),
                F.col(f"a{i}").alias("accepted"),
            )
            for i, (lex, term, w) in enumerate(terms)
        ]
    )
    return one.select(F.inline(rows))


def duplicate_clusters(postings: DataFrame) -> DataFrame:
    """Entity keys held by at least two postings: copies, distinct URLs and sources, first and last seq."""
    df = one_per_seq(
        postings.select(
            "seq",
            entity_key().alias("entity_key"),
            tx.nonempty(tx.text("job_url")).alias("_url"),
            tx.nonempty(tx.clean("source")).alias("_src"),
        )
    )
    agg = df.groupBy("entity_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_url").alias("urls"),
        F.count_distinct("_src").alias("sources"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return agg.where(F.col("copies") >= 2)


def skill_demand_by_source(jobs: DataFrame) -> DataFrame:
    """Per source and tag: jobs carrying the tag and their share of the source's jobs."""
    per_source = jobs.groupBy("source").agg(F.count(F.lit(1)).alias("_jobs"))
    tags = jobs.select("source", F.explode(F.array_distinct("tech_tags")).alias("tag"))
    counts = tags.groupBy("source", "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(per_source, "source").select(
        "source", "tag", "n", (F.col("n") / F.col("_jobs")).cast("double").alias("share")
    )


def pay_by_skill(jobs: DataFrame) -> DataFrame:
    """Per skill tag and pay period: jobs that state their pay, and the medians of its low and high ends.

    The pay text is the one in ``salary`` or, if that names no period, the one in
    ``description``.  Jobs without a period or with an unreadable amount are left out;
    periods are not converted.  Medians are exact: their state holds one count per
    different amount and is combined before the shuffle.
    """

    def period(pay: Column) -> Column:
        return F.replace(F.lower(F.regexp_extract(pay, "(?i)(year|yr|hour|month)$", 1)), F.lit("yr"), F.lit("year"))

    own, described = tx.salary_in("salary"), tx.salary_in("description")
    pay = jobs.select("tech_tags", F.when(period(own) != "", own).otherwise(described).alias("_pay"))
    amounts = F.transform(
        F.regexp_extract_all("_pay", F.lit(r"\$([\p{Nd},.]+)"), 1),
        lambda a: F.regexp_replace(F.replace(a, F.lit(","), F.lit("")), r"\.+$", ""),
    )
    read = pay.select("tech_tags", period(F.col("_pay")).alias("period"), amounts.alias("_amounts")).where(
        (F.col("period") != "") & F.forall("_amounts", lambda a: a.rlike(r"^[0-9]+(\.[0-9]+)?$"))
    )
    values = F.transform("_amounts", lambda a: a.try_cast("double"))
    per_tag = read.select(
        F.explode(F.array_distinct("tech_tags")).alias("tag"),
        "period",
        F.array_min(values).alias("_low"),
        F.array_max(values).alias("_high"),
    )
    return per_tag.groupBy("tag", "period").agg(
        F.count("*").alias("jobs"),
        F.percentile("_low", F.lit(0.5)).alias("median_low"),
        F.percentile("_high", F.lit(0.5)).alias("median_high"),
    )


def board_yield(feeds: DataFrame, flat: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per board: fetches, failed fetches, flattened jobs, distinct URLs, prefilter passes, rule acceptances.

    ``feeds`` carries ``quarantine``; ``candidates`` carries ``accepted``.
    """
    fetches = feeds.groupBy("board_token").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("quarantine").isNotNull()).alias("failed")
    )
    jobs = flat.groupBy("board_token").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_distinct(tx.nonempty(F.col("job_url"))).alias("distinct_urls")
    )
    cands = candidates.groupBy("board_token").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("accepted")).alias("accepted")
    )
    zero = F.lit(0).cast("long")
    out = fetches.join(jobs, "board_token", "left").join(cands, "board_token", "left")
    return out.select(
        "board_token",
        "fetches",
        "failed",
        *[F.coalesce(c, zero).alias(c) for c in ["jobs", "distinct_urls", "candidates", "accepted"]],
    )


def latest_board_snapshot(feeds: DataFrame, flat: DataFrame) -> DataFrame:
    """Per board: latest good feed, its job count, the last attempt and whether it failed.

    ``feeds`` carries ``quarantine``.
    """
    order = F.struct("fetched_at", "feed_id")
    good = F.col("quarantine").isNull()
    snap = feeds.groupBy("board_token").agg(
        F.max_by(F.when(good, F.struct("feed_id", "fetched_at")), F.when(good, order)).alias("_snap"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.max_by(F.col("quarantine").isNotNull(), order).alias("last_failed"),
    )
    counts = flat.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_jobs"))
    out = snap.select(
        "board_token",
        F.col("_snap.feed_id").alias("snapshot_feed_id"),
        F.col("_snap.fetched_at").alias("snapshot_at"),
        "last_attempt_at",
        "last_failed",
    )
    out = out.join(counts, out["snapshot_feed_id"] == counts["feed_id"], "left")
    return out.select(
        "board_token",
        "snapshot_feed_id",
        "snapshot_at",
        F.coalesce("_jobs", F.lit(0)).cast("long").alias("jobs"),
        "last_attempt_at",
        "last_failed",
    )


def late_arrivals(postings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per cleaned source: postings that arrived after a posting collected later than them.

    Arrival order (``seq``) decides dedupe ties and where the target cut
    falls, so a collector that delivers late shifts both.  A posting is late
    when some posting with a smaller seq has a later ``collected_at``; its
    lateness is that latest earlier time minus its own.

    The running maximum over the whole seq order never runs in one task:
    rows are range-partitioned by seq, each partition computes its own running
    maximum, and each row adds the maximum of all earlier partitions, read
    from a table of one row per partition (a proven bound, so it is broadcast).
    """
    from jobsift.session import materialize

    spark = postings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = one_per_seq(postings.select("seq", "collected_at", tx.clean("source").alias("source")))
    # Written once with its range id, so every reader sees the same assignment.
    ranged = rows.repartitionByRange(n, "seq").withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "late_arrival_ranges")
    part_max = ranged.groupBy("_pid").agg(F.max("collected_at").alias("_pmax"))
    before = part_max.select(
        "_pid",
        F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    w = Window.partitionBy("_pid").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("collected_at").over(w))
    joined = local.join(F.broadcast(before), "_pid")
    latest_before = F.greatest(F.col("_local"), F.col("_prior"))
    late_by = F.when(latest_before > F.col("collected_at"), F.unix_micros(latest_before) - F.unix_micros("collected_at"))
    per_row = joined.select("source", late_by.alias("_late_us"))
    return per_row.groupBy("source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("_late_us").alias("late"),
        F.coalesce(F.max("_late_us") / 1e6, F.lit(0.0)).alias("max_late_seconds"),
    )
