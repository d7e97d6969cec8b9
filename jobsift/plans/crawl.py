"""Crawl jobs: resolve discovered URLs to postings and judge them.

A URL resolves to the last loaded feed record when a board feed carried it;
only the remaining URLs look up their latest stored page, and only those
pages' HTML is joined in and parsed, so page parsing scales with misses,
not with the page store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.operators import outcomes as oc
from jobsift.operators import replies as rp
from jobsift.operators import scoring as sc
from jobsift.operators import search as se
from jobsift.operators.search import latest_per_url
from jobsift.session import materialize
from jobsift.sources import pages as pg

POSTING_FIELDS = ["title", "company", "location", "salary", "description", "source"]


def latest_pages(pages: DataFrame, wanted_urls: DataFrame) -> DataFrame:
    """Latest stored page (greatest fetched_at, then page_id) of each wanted URL, with its HTML."""
    keys = pages.select("url", "fetched_at", "page_id").join(
        wanted_urls.select(F.col("job_url").alias("url")), "url", "left_semi"
    )
    latest = keys.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(latest.select("page_id"), "page_id", "left_semi")


def resolve_postings(outcomes: DataFrame, candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Raw posting per distinct discovered URL: feed record, else parsed page, else an error row."""
    wanted = outcomes.where(F.col("job_url").isNotNull()).select("job_url").distinct()
    feed = latest_per_url(candidates.where(F.col("job_url").isNotNull())).join(wanted, "job_url", "left_semi")
    # Both the misses and the result read the feed matches: write them once
    # rather than parsing every feed body twice.
    feed = materialize(feed.select("job_url", *POSTING_FIELDS, F.lit("feed").alias("origin")), "feed_matches")
    misses = wanted.join(feed.select("job_url"), "job_url", "left_anti")
    stored = latest_pages(pages, misses).where((F.col("status") == 200) & F.col("html").isNotNull())
    parsed = pg.assemble(pg.extract(stored)).select(
        F.col("url").alias("job_url"), *POSTING_FIELDS, F.lit("page").alias("origin")
    )
    found = feed.unionByName(parsed)
    out = wanted.join(found, "job_url", "left")
    return out.select(
        "job_url",
        F.coalesce("origin", F.lit("error")).alias("origin"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in POSTING_FIELDS],
    )


def resolve_and_classify(resolved: DataFrame) -> DataFrame:
    """Judge each resolved URL by the rules; error rows become 'fetch_error' with null verdicts."""
    judged = sc.with_verdict(resolved)
    ok = F.col("origin") != "error"
    return judged.select(
        "*",
        F.when(~ok, F.lit("fetch_error"))
        .when(F.col("accepted"), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
        .alias("status"),
    ).withColumns(
        {
            "accepted": F.when(ok, F.col("accepted")),
            "match_score": F.when(ok, F.col("match_score")),
            "match_reason": F.when(ok, F.col("match_reason")),
        }
    )


def query_yield(search_log: DataFrame, union_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per query: answering provider, link count and what the crawl recorded for it."""
    links = union_rows.groupBy("query_id").agg(
        F.first("provider").alias("provider"), F.count(F.lit(1)).alias("links")
    )
    rec = outcomes.groupBy("query_id").agg(
        F.count_if(F.col("outcome") != "search_error").alias("discovered"),
        F.count_if(F.col("outcome").isin("added", "replaced")).alias("accepted"),
        F.count_if(F.col("outcome") == "search_error").alias("failed"),
    )
    q = search_log.select("query_id", "batch").join(links, "query_id", "left").join(rec, "query_id", "left")
    zero = F.lit(0).cast("long")
    return q.select(
        "query_id",
        "batch",
        F.coalesce("provider", F.lit("none")).alias("provider"),
        F.coalesce("links", zero).alias("links"),
        F.coalesce("discovered", zero).alias("discovered"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("failed", zero).alias("failed"),
    )


def next_tier(metrics: DataFrame, batch: int) -> DataFrame:
    """One-row frame: the role tier for ``batch`` from the batches before it."""
    weak = (
        (F.col("accepted_jobs") < config.ESCALATE_BELOW_ACCEPTED)
        & (F.col("discovered_urls") < config.ESCALATE_BELOW_DISCOVERED)
    ).cast("int")
    return metrics.where(F.col("batch") < batch).agg(
        F.least(F.coalesce(F.sum(weak), F.lit(0)), F.lit(len(config.ROLE_TIERS) - 1)).cast("int").alias("tier")
    )


def plan_next_batch(
    replies: DataFrame,
    search_log: DataFrame,
    outcomes: DataFrame,
    batch: int,
    tier: int | None = None,
    k: int | None = None,
) -> DataFrame:
    """Search items for ``batch``: valid untried model suggestions, else the next untried grid cells.

    The latest suggest reply for the batch wins when it yields rows (planned
    by 'model', page 0).  Otherwise the first k grid gaps of the tier, with
    tried keys and source ranking taken from earlier batches only; an
    exhausted tier steps up once.
    """
    k = config.QUERIES_PER_BATCH if k is None else k
    subject_batch = F.trim("subject").try_cast("int")
    latest = (
        replies.where((F.col("task") == rp.SUGGEST) & (subject_batch == batch))
        .groupBy()
        .agg(F.max_by("reply_id", F.struct("created_at", "reply_id")).alias("reply_id"))
    )
    chosen = replies.join(latest, "reply_id", "left_semi")
    model = rp.validate_suggestions(chosen, search_log, k).select(
        "rank", "source_domain", "role_keyword", "campus_keyword", F.lit(0).alias("page"), "query",
        F.lit("model").alias("planned_by"),
    )
    earlier_log = search_log.where(F.col("batch") < batch)
    earlier_outcomes = outcomes.where(F.col("batch") < batch)
    if tier is None:
        metrics = oc.batch_metrics(earlier_log, earlier_outcomes)
        tier_col = next_tier(metrics, batch).scalar()
    else:
        tier_col = F.lit(tier)
    tiers = []
    for t in range(len(config.ROLE_TIERS)):
        gaps = se.coverage_gaps(earlier_log, earlier_outcomes, tier=t, pages=1)
        tiers.append(gaps.withColumn("_tier", F.lit(t)))
    gaps = tiers[0]
    for g in tiers[1:]:
        gaps = gaps.unionByName(g)
    gaps = gaps.where((F.col("_tier") >= tier_col) & (F.col("_tier") <= tier_col + 1))
    use_tier = gaps.agg(F.min("_tier")).scalar()
    rules = (
        gaps.where((F.col("_tier") == use_tier) & (F.col("ordinal") <= k))
        .select(
            F.col("ordinal").alias("rank"),
            "source_domain",
            "role_keyword",
            "campus_keyword",
            "page",
            "query",
            F.lit("rules").alias("planned_by"),
        )
    )
    has_model = model.agg(F.count(F.lit(1)) > 0).scalar()
    return model.unionByName(rules.where(~has_model)).select(
        F.col("rank").cast("int"), "source_domain", "role_keyword", "campus_keyword",
        F.col("page").cast("int"), "query", "planned_by",
    )
