"""Counters over crawl outcomes: per-source funnel, per-batch metrics, loop state.

Every counter is a ``count_if``/``sum`` in a grouped aggregation, so partial
aggregation absorbs hot sources.  The only windows run over per-batch or
per-source aggregates, which hold one row per batch or configured source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift import config

FUNNEL_COLUMNS = ["search_hits", "fetched", "accepted", "rejected", "errors"]

# Outcome values recorded per discovered URL or failed search.
HIT_OUTCOMES = ["skipped", "fetch_error", "rejected", "added", "replaced", "duplicate"]
FETCHED_OUTCOMES = ["rejected", "added", "replaced", "duplicate"]
ACCEPTED_OUTCOMES = ["added", "replaced"]
ERROR_OUTCOMES = ["search_error", "fetch_error"]


def _flag(values: list[str]):
    return F.col("outcome").isin(values).cast("long")


def source_funnel(outcomes: DataFrame, domains: list[str] | None = None, keep_idle: bool = True) -> DataFrame:
    """Hits, fetched, accepted, rejected and errors per source domain.

    Hits, fetched and errors count for the plan domain; accepted and
    rejected for the posting's source (when known).  Configured domains with
    no outcome get a row of zeros when ``keep_idle``.
    """
    domains = config.SOURCE_DOMAINS if domains is None else domains
    plan_side = F.struct(
        F.col("plan_domain").alias("source_domain"),
        _flag(HIT_OUTCOMES).alias("search_hits"),
        _flag(FETCHED_OUTCOMES).alias("fetched"),
        F.lit(0).cast("long").alias("accepted"),
        F.lit(0).cast("long").alias("rejected"),
        _flag(ERROR_OUTCOMES).alias("errors"),
    )
    source_side = F.struct(
        F.col("source").alias("source_domain"),
        F.lit(0).cast("long").alias("search_hits"),
        F.lit(0).cast("long").alias("fetched"),
        _flag(ACCEPTED_OUTCOMES).alias("accepted"),
        _flag(["rejected"]).alias("rejected"),
        F.lit(0).cast("long").alias("errors"),
    )
    sides = F.when(F.col("source").isNull(), F.array(plan_side)).otherwise(F.array(plan_side, source_side))
    rows = outcomes.select(F.inline(sides))
    if keep_idle:
        spark = outcomes.sparkSession
        idle = spark.createDataFrame(
            [(d, 0, 0, 0, 0, 0) for d in domains],
            "source_domain string, search_hits long, fetched long, accepted long, rejected long, errors long",
        )
        rows = rows.unionByName(idle)
    return rows.groupBy("source_domain").agg(*[F.sum(c).cast("long").alias(c) for c in FUNNEL_COLUMNS])


def batch_metrics(search_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ordered query list and five counters per batch of the search log or outcomes."""
    queries = search_log.groupBy("batch").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("query_id", "query"))), lambda s: s["query"]).alias(
            "queries"
        )
    )
    counts = outcomes.groupBy("batch").agg(
        F.count_if(F.col("outcome") != "search_error").alias("discovered_urls"),
        F.count_if(F.col("outcome").isin(FETCHED_OUTCOMES)).alias("parsed_jobs"),
        F.count_if(F.col("outcome").isin(ACCEPTED_OUTCOMES)).alias("accepted_jobs"),
        F.count_if(F.col("outcome").isin(["rejected", "duplicate"])).alias("rejected_jobs"),
        F.count_if(F.col("outcome") == "fetch_error").alias("fetch_errors"),
        F.count_if(F.col("outcome") == "added").alias("_added"),
    )
    joined = queries.join(counts, "batch", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.col("batch").cast("int"),
        F.coalesce("queries", F.array().cast("array<string>")).alias("queries"),
        *[
            F.coalesce(F.col(c), zero).cast("long").alias(c)
            for c in ["discovered_urls", "parsed_jobs", "accepted_jobs", "rejected_jobs", "fetch_errors", "_added"]
        ],
    )


def rank_sources(outcomes: DataFrame, domains: list[str] | None = None) -> DataFrame:
    """League table of the configured domains: accepted desc, hits desc, errors asc, configured order."""
    domains = config.SOURCE_DOMAINS if domains is None else domains
    spark = outcomes.sparkSession
    order = spark.createDataFrame([(d, i) for i, d in enumerate(domains)], "source_domain string, _order int")
    funnel = source_funnel(outcomes.where(F.col("plan_domain").isin(domains) | F.col("source").isin(domains)), domains)
    table = F.broadcast(order).join(funnel, "source_domain", "left")
    w = Window.orderBy(
        F.col("accepted").desc(), F.col("search_hits").desc(), F.col("errors").asc(), F.col("_order").asc()
    )
    return table.select(
        "source_domain",
        F.row_number().over(w).cast("int").alias("rank"),
        "accepted",
        "search_hits",
        "errors",
    )


def loop_control(
    metrics: DataFrame,
    target: int | None = None,
    max_batches: int | None = None,
    max_idle: int | None = None,
) -> DataFrame:
    """Role tier, idle streak, collected count and stop flag after each batch.

    The tier steps up (at most 2) after a batch with few acceptances and few
    discoveries; idle counts consecutive batches without acceptances;
    collected is the running count of added entities.  One row per batch, so
    the ordered windows run over a batch-sized table.
    """
    target = config.TARGET_COUNT if target is None else target
    max_batches = config.MAX_BATCHES if max_batches is None else max_batches
    max_idle = config.MAX_IDLE_BATCHES if max_idle is None else max_idle
    w = Window.orderBy("batch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weak = (
        (F.col("accepted_jobs") < config.ESCALATE_BELOW_ACCEPTED)
        & (F.col("discovered_urls") < config.ESCALATE_BELOW_DISCOVERED)
    ).cast("int")
    df = metrics.select(
        "batch",
        "accepted_jobs",
        F.row_number().over(w).alias("ordinal"),
        F.coalesce(F.sum(weak).over(before), F.lit(0)).alias("_weak_before"),
        F.sum("_added").over(upto).alias("collected"),
    )
    busy = F.max(F.when(F.col("accepted_jobs") > 0, F.col("ordinal"))).over(upto)
    idle = F.col("ordinal") - F.coalesce(busy, F.lit(0))
    out = df.select(
        F.col("batch").cast("int"),
        F.col("ordinal").cast("int"),
        F.least(F.col("_weak_before"), F.lit(len(config.ROLE_TIERS) - 1)).cast("int").alias("tier"),
        idle.cast("int").alias("idle"),
        F.col("collected").cast("long"),
    )
    return out.withColumn(
        "stop",
        (F.col("collected") >= target) | (F.col("ordinal") >= max_batches) | (F.col("idle") >= max_idle),
    )


def exclude_visited(outcomes: DataFrame, visited: DataFrame) -> DataFrame:
    """Outcome URLs not already attempted (exact text)."""
    return outcomes.where(F.col("job_url").isNotNull()).join(
        visited.select("job_url"), "job_url", "left_anti"
    ).select("outcome_id", "job_url")


def configured_domains(spark: SparkSession, domains: list[str] | None = None) -> DataFrame:
    domains = config.SOURCE_DOMAINS if domains is None else domains
    return spark.createDataFrame([(d, i) for i, d in enumerate(domains)], "source_domain string, _order int")


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.

SOURCE_FUNNEL_SQL = """
WITH sides AS (
    SELECT plan_domain AS source_domain,
           CASE WHEN outcome IN ('skipped', 'fetch_error', 'rejected', 'added', 'replaced', 'duplicate')
                THEN 1 ELSE 0 END AS search_hits,
           CASE WHEN outcome IN ('rejected', 'added', 'replaced', 'duplicate') THEN 1 ELSE 0 END AS fetched,
           0 AS accepted,
           0 AS rejected,
           CASE WHEN outcome IN ('search_error', 'fetch_error') THEN 1 ELSE 0 END AS errors
    FROM crawl_outcomes
    UNION ALL
    SELECT source, 0, 0,
           CASE WHEN outcome IN ('added', 'replaced') THEN 1 ELSE 0 END,
           CASE WHEN outcome = 'rejected' THEN 1 ELSE 0 END,
           0
    FROM crawl_outcomes
    WHERE source IS NOT NULL
    UNION ALL
    SELECT * FROM (VALUES ('job-boards.greenhouse.test', 0, 0, 0, 0, 0), ('jobs.lever.test', 0, 0, 0, 0, 0))
)
SELECT source_domain,
       CAST(SUM(search_hits) AS BIGINT) AS search_hits,
       CAST(SUM(fetched) AS BIGINT) AS fetched,
       CAST(SUM(accepted) AS BIGINT) AS accepted,
       CAST(SUM(rejected) AS BIGINT) AS rejected,
       CAST(SUM(errors) AS BIGINT) AS errors
FROM sides
GROUP BY source_domain
"""

BATCH_METRICS_SQL = """
WITH q AS (
    SELECT batch, list(query ORDER BY query_id) AS queries FROM search_log GROUP BY batch
), c AS (
    SELECT batch,
           count(*) FILTER (WHERE outcome <> 'search_error') AS discovered_urls,
           count(*) FILTER (WHERE outcome IN ('rejected', 'added', 'replaced', 'duplicate')) AS parsed_jobs,
           count(*) FILTER (WHERE outcome IN ('added', 'replaced')) AS accepted_jobs,
           count(*) FILTER (WHERE outcome IN ('rejected', 'duplicate')) AS rejected_jobs,
           count(*) FILTER (WHERE outcome = 'fetch_error') AS fetch_errors
    FROM crawl_outcomes GROUP BY batch
)
SELECT CAST(coalesce(q.batch, c.batch) AS INTEGER) AS batch,
       coalesce(q.queries, CAST([] AS VARCHAR[])) AS queries,
       CAST(coalesce(discovered_urls, 0) AS BIGINT) AS discovered_urls,
       CAST(coalesce(parsed_jobs, 0) AS BIGINT) AS parsed_jobs,
       CAST(coalesce(accepted_jobs, 0) AS BIGINT) AS accepted_jobs,
       CAST(coalesce(rejected_jobs, 0) AS BIGINT) AS rejected_jobs,
       CAST(coalesce(fetch_errors, 0) AS BIGINT) AS fetch_errors
FROM q FULL OUTER JOIN c ON q.batch = c.batch
"""

RANK_SOURCES_SQL = """
WITH domains(source_domain, ord) AS (
    VALUES ('job-boards.greenhouse.test', 0), ('jobs.lever.test', 1)
), counts AS (
    SELECT d.source_domain, d.ord,
           (SELECT count(*) FROM crawl_outcomes o
             WHERE o.source = d.source_domain AND o.outcome IN ('added', 'replaced')) AS accepted,
           (SELECT count(*) FROM crawl_outcomes o
             WHERE o.plan_domain = d.source_domain
               AND o.outcome IN ('skipped', 'fetch_error', 'rejected', 'added', 'replaced', 'duplicate')) AS search_hits,
           (SELECT count(*) FROM crawl_outcomes o
             WHERE o.plan_domain = d.source_domain AND o.outcome IN ('search_error', 'fetch_error')) AS errors
    FROM domains d
)
SELECT source_domain,
       CAST(row_number() OVER (ORDER BY accepted DESC, search_hits DESC, errors ASC, ord ASC) AS INTEGER) AS rank,
       CAST(accepted AS BIGINT) AS accepted,
       CAST(search_hits AS BIGINT) AS search_hits,
       CAST(errors AS BIGINT) AS errors
FROM counts
"""

LOOP_CONTROL_SQL = """
WITH batches AS (
    SELECT batch FROM search_log UNION SELECT batch FROM crawl_outcomes
), m AS (
    SELECT b.batch,
           count(o.outcome) FILTER (WHERE o.outcome <> 'search_error') AS discovered,
           count(o.outcome) FILTER (WHERE o.outcome IN ('added', 'replaced')) AS accepted,
           count(o.outcome) FILTER (WHERE o.outcome = 'added') AS added
    FROM batches b LEFT JOIN crawl_outcomes o ON o.batch = b.batch
    GROUP BY b.batch
), w AS (
    SELECT batch, accepted,
           row_number() OVER (ORDER BY batch) AS ordinal,
           coalesce(sum(CASE WHEN accepted < 2 AND discovered < 8 THEN 1 ELSE 0 END)
                    OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS weak_before,
           sum(added) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS collected
    FROM m
), x AS (
    SELECT *, ordinal - coalesce(max(CASE WHEN accepted > 0 THEN ordinal END)
                                 OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS idle
    FROM w
)
SELECT CAST(batch AS INTEGER) AS batch,
       CAST(ordinal AS INTEGER) AS ordinal,
       CAST(least(weak_before, 2) AS INTEGER) AS tier,
       CAST(idle AS INTEGER) AS idle,
       CAST(collected AS BIGINT) AS collected,
       collected >= 50 OR ordinal >= 10 OR idle >= 3 AS stop
FROM x
"""

EXCLUDE_VISITED_SQL = """
SELECT o.outcome_id, o.job_url
FROM crawl_outcomes o
WHERE o.job_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM visited v WHERE v.job_url = o.job_url)
"""


def visited_coverage(
    visited: DataFrame, posting_urls: DataFrame, feed_urls: DataFrame, page_urls: DataFrame
) -> DataFrame:
    """Per distinct visited URL: attempts, first and last attempt, and where its result was stored.

    An attempted URL should resolve to a collected posting, a board feed job or
    a stored page; one that resolves to none of them was attempted but its
    result was lost, which the crawl should retry or explain.  Each URL frame
    has one column ``job_url``; URLs match as exact text.  ``resolved_to`` names
    the first store that holds the URL: posting, feed, page or none.
    """
    attempts = visited.groupBy("job_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    )
    out = attempts
    for name, urls in (("in_postings", posting_urls), ("in_feeds", feed_urls), ("in_pages", page_urls)):
        known = urls.where(F.col("job_url").isNotNull()).select("job_url").distinct().withColumn(name, F.lit(True))
        out = out.join(known, "job_url", "left")
    flags = {n: F.coalesce(F.col(n), F.lit(False)) for n in ("in_postings", "in_feeds", "in_pages")}
    out = out.withColumns(flags)
    resolved = (
        F.when(F.col("in_postings"), F.lit("posting"))
        .when(F.col("in_feeds"), F.lit("feed"))
        .when(F.col("in_pages"), F.lit("page"))
        .otherwise(F.lit("none"))
    )
    return out.select(
        "job_url", "attempts", "first_attempt_at", "last_attempt_at", "in_postings", "in_feeds", "in_pages",
        resolved.alias("resolved_to"),
    )
