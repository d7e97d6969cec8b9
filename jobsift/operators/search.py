"""Search-side jobs: board candidate lists, the query grid and its gaps.

Per-source top-k uses ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit`` before the shuffle: with only a handful of sources, each
map task forwards at most k rows per source, so a hot source never lands
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift import config
from jobsift.operators.outcomes import rank_sources


def latest_per_url(candidates: DataFrame) -> DataFrame:
    """Per job_url the last loaded candidate (greatest feed_id, then pos)."""
    cols = candidates.columns
    row = F.struct(*[F.col(c) for c in cols])
    best = candidates.groupBy("job_url").agg(F.max_by(row, F.struct("feed_id", "pos")).alias("_r"))
    return best.select("_r.*")


def top_candidates(candidates: DataFrame, visited: DataFrame, k: int | None = None) -> DataFrame:
    """Best k unvisited candidates per source by pre_score, ties in load order; adds ``rank``."""
    k = config.RESULTS_PER_QUERY if k is None else k
    fresh = latest_per_url(candidates).join(visited.select("job_url"), "job_url", "left_anti")
    w = Window.partitionBy("source").orderBy(F.col("pre_score").desc(), "feed_id", "pos")
    ranked = fresh.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def canonical_domain(col) -> F.Column:
    """A domain ending in the greenhouse suffix maps to the greenhouse board host."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.endswith(config.GREENHOUSE_SUFFIX), F.lit(config.GREENHOUSE_SOURCE)).otherwise(c)


def query_grid(spark, tier: int = 2, pages: int = 1, domains: DataFrame | None = None) -> DataFrame:
    """All role x term x page x domain cells of a tier, with their grid order.

    The grid is built from the configured role tiers and campus terms, so its
    size is fixed by configuration, not by data.
    """
    roles = [r for t in config.ROLE_TIERS[: tier + 1] for r in t]
    cells = [
        (role, ri, term, ti, page, domain)
        for ri, role in enumerate(roles)
        for ti, term in enumerate(config.CAMPUS_KEYWORDS)
        for page in range(pages)
        for domain in config.SOURCE_DOMAINS
    ]
    grid = spark.createDataFrame(
        cells, "role_keyword string, _ri int, campus_keyword string, _ti int, page int, source_domain string"
    )
    if domains is None:
        domains = spark.createDataFrame(
            [(d, i + 1) for i, d in enumerate(config.SOURCE_DOMAINS)], "source_domain string, rank int"
        )
    cells = grid.join(F.broadcast(domains.select("source_domain", "rank")), "source_domain")
    return cells.withColumn(
        "query", F.concat(F.lit("site:"), "source_domain", F.lit(" "), "role_keyword", F.lit(" "), "campus_keyword")
    )


def search_key(domain="source_domain", role="role_keyword", term="campus_keyword", page="page"):
    """Key of a search item: domain, lower-cased role and term, page."""
    return [F.col(domain), F.lower(F.col(role)), F.lower(F.col(term)), F.col(page)]


def coverage_gaps(
    search_log: DataFrame, outcomes: DataFrame, tier: int = 2, pages: int = 1
) -> DataFrame:
    """Grid cells the search log never tried, numbered in grid order (role, term, page, domain rank)."""
    spark = search_log.sparkSession
    domains = rank_sources(outcomes)
    grid = query_grid(spark, tier, pages, domains)
    tried = search_log.select(*[c.alias(f"_k{i}") for i, c in enumerate(search_key())]).distinct()
    cond = [g == F.col(f"_k{i}") for i, g in enumerate(search_key())]
    cond = cond[0] & cond[1] & cond[2] & cond[3]
    gaps = grid.join(tried, cond, "left_anti")
    w = Window.orderBy("_ri", "_ti", "page", "rank")
    return gaps.select(
        F.row_number().over(w).cast("int").alias("ordinal"),
        "source_domain",
        "role_keyword",
        "campus_keyword",
        "page",
        "query",
    )
