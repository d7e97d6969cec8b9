"""A collection run replayed over stored search results, as one declarative job.

The run's control flow (plan, search, resolve, classify, dedupe, reflect per
batch, stop at the target, the batch cap or idle batches) becomes an order
over arrivals and a few aggregations:

* Every search item of the log answers with the links of its first provider
  that has any (board feed, DuckDuckGo, Bing).  URLs visited earlier in the
  run are skipped and later links take their places, so board queries of one
  domain work through that domain's candidate list.
* Arrival order is (batch, query, provider, page, rank); a URL is visited
  once, at its first arrival.
* Each visited URL is resolved (feed record, else stored page), judged by a
  usable stored model verdict or the rules, and accepted jobs are enriched
  (model extraction or rules) and labelled by the arrival-order dedupe.
* Once the n-th distinct opening is accepted, later arrivals are 'skipped';
  batches after the first one whose loop state says stop are not run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift import config
from jobsift.operators import dedupe as dd
from jobsift.operators import outcomes as oc
from jobsift.operators import replies as rp
from jobsift.operators import scoring as sc
from jobsift.operators.search import canonical_domain, latest_per_url
from jobsift.plans import crawl as cr
from jobsift.plans.curate import JOB_COLUMNS, enrich
from jobsift.session import drop_scratch, materialize, scratch_table
from jobsift.sources import links as lk


@dataclass
class CollectionRun:
    """What a run did: one row per visited URL, and the descriptions of the postings by URL."""

    outcomes: DataFrame
    descriptions: DataFrame


def board_lists(candidates: DataFrame, visited: DataFrame, depth: int) -> DataFrame:
    """The first ``depth`` unvisited candidates of each source, with their place ``_r`` in its list."""
    fresh = latest_per_url(candidates).join(visited.select("job_url"), "job_url", "left_anti")
    # Rank each source's whole candidate list; a per-source window would put a
    # source's candidates on one task.
    order = [F.col("pre_score").desc(), F.col("feed_id"), F.col("pos")]
    ranked = dd.group_rank(fresh, ["source"], order, name="_r")
    return ranked.where(F.col("_r") <= depth).select("source", "_r", "job_url")


def _board_answers(board: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Candidates of each board list with the query they answer: each query of a source takes the next k.

    Candidates that were ``gone`` keep their place but count for none behind them.  The lists are
    no longer than the search log allows, so a window per source is small.
    """
    before = Window.partitionBy("source").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("_r") - F.coalesce(F.count_if("gone").over(before), F.lit(0))
    placed = board.withColumn("_place", place).withColumn("_slice", F.ceil(F.col("_place") / k).cast("int"))
    rank = (F.col("_place") - (F.col("_slice") - 1) * k).cast("int")
    return placed.join(queries, ["source", "_slice"], "left").select("source", "_r", "job_url", "gone", "query_id", "turn", rank.alias("rank"))


def answer_queries(links: DataFrame, board: DataFrame, search_log: DataFrame, k: int) -> DataFrame:
    """The links that each query returns, when no query returns what an earlier one already led to.

    A query's list skips URLs visited earlier in the run and is filled with later links.  What was
    visited depends on the lists of all queries before, so the lists are derived again and again,
    each time from the visits of the time before, until they stay the same.  After n
    times the first n queries are settled; in practice a few times settle all.
    """
    spark = links.sparkSession
    turns = search_log.select("query_id", canonical_domain("source_domain").alias("source"), F.struct("batch", "query_id").alias("turn"))
    order = Window.partitionBy("source").orderBy("turn")
    queries = turns.withColumn("_slice", F.row_number().over(order))
    links = links.join(turns.drop("source"), "query_id")
    board = board.withColumn("gone", F.lit(False))
    visits = spark.createDataFrame([], "job_url string, seen struct<batch: int, query_id: bigint>, by_web struct<batch: int, query_id: bigint>")
    paths, before = [], None
    while True:
        unseen = links.join(visits, "job_url", "left").where(F.col("seen").isNull() | (F.col("turn") <= F.col("seen")))
        placed, placed_path = scratch_table(_board_answers(board, queries, k), "run_board")
        offered = placed.where("not gone and query_id is not null").select(
            "query_id", F.lit("board").alias("provider"), F.lit(None).cast("long").alias("result_id"), "rank", "job_url"
        )
        answers, path = scratch_table(lk.first_provider(offered, lk.first_links(unseen, k)), "run_answers")
        state = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in (answers, placed)]
        if state == before:
            for old in (*paths, placed_path):
                drop_scratch(spark, old)
            return answers
        before = state
        visited = answers.join(turns.select("query_id", "turn"), "query_id").groupBy("job_url")
        visits = visited.agg(F.min("turn").alias("seen"), F.min(F.when(F.col("provider") != "board", F.col("turn"))).alias("by_web"))
        gone = F.coalesce(F.col("by_web") < F.col("turn"), F.lit(False))
        board = placed.join(visits, "job_url", "left").select("source", "_r", "job_url", gone.alias("gone"))
        paths += [placed_path, path]


def run_outcomes(
    search_log: DataFrame,
    results: DataFrame,
    candidates: DataFrame,
    pages: DataFrame,
    visited: DataFrame,
    replies: DataFrame,
    target: int | None = None,
    k: int | None = None,
) -> CollectionRun:
    """One row per visited URL of the run: batch, query, arrival, outcome and the judged posting."""
    target = config.TARGET_COUNT if target is None else target
    k = config.RESULTS_PER_QUERY if k is None else k
    links = materialize(lk.result_links(results, search_log, visited), "run_links")
    # At most k links of every query are visited, from the board or from the web.
    board = materialize(board_lists(candidates, visited, 2 * k * max(int(search_log.count()), 1)), "run_board_lists")
    answered = answer_queries(links, board, search_log, k)
    prio = F.array_position(F.array(*[F.lit(p) for p in lk.PROVIDER_PRIORITY]), F.col("provider"))
    log = search_log.select("query_id", "batch", F.col("source_domain").alias("plan_domain"))
    links = answered.join(log, "query_id").withColumn("_prio", prio)
    links = links.withColumn("_page", F.coalesce("result_id", F.lit(-1)))
    order = ["batch", "query_id", "_prio", "_page", "rank"]
    first = links.groupBy("job_url").agg(F.min(F.struct(*order, "provider", "plan_domain")).alias("_o"))
    first = first.select("job_url", "_o.*")
    arrivals = dd.global_rank(first, [F.col(c) for c in order] + [F.col("job_url")], name="arrival")
    arrivals = materialize(
        arrivals.withColumn("arrival", F.col("arrival").cast("long")).drop("_prio", "_page"), "run_arrivals"
    )

    # The texts are stored once, with all that the rules derive from them; the rest works on narrow rows.
    resolved = cr.resolve_postings(arrivals.select("job_url"), candidates, pages)
    postings = materialize(enrich(sc.with_verdict(resolved)).withColumn("_length", F.length("description")), "run_postings")
    details = rp.merge_model_verdicts(postings.drop("description"), replies)
    details = rp.merge_model_extractions(details, replies).withColumn("completeness", dd.completeness_expr(F.col("_length")))
    kept = F.col("accepted") & (F.col("origin") != "error")
    for_jobs = {c: F.when(kept, F.col(c)) for c in ("tech_tags", "requirements", "entity_key", "completeness")}
    judged = materialize(arrivals.join(details.withColumns(for_jobs).drop("_length"), "job_url"), "run_judged")
    accepted = judged.where(kept).withColumn("seq", F.col("arrival"))
    labels = dd.dedupe_audit(accepted.select("seq", "entity_key", "completeness")).select(
        F.col("seq").alias("arrival"), "label"
    )
    cutoff = dd.target_cutoff(accepted.select("seq", "entity_key"), target).scalar() if target > 0 else F.lit(-1)
    outcome = (
        F.when(F.col("arrival") > cutoff, F.lit("skipped"))
        .when(F.col("origin") == "error", F.lit("fetch_error"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .otherwise(F.col("label"))
    )
    out = materialize(judged.join(labels, "arrival", "left").withColumn("outcome", outcome), "run_outcomes")
    return CollectionRun(stop_after_loop_end(out, search_log), postings.select("job_url", "description"))


def stop_after_loop_end(outcomes: DataFrame, search_log: DataFrame) -> DataFrame:
    """Drop batches after the first one whose loop state says stop."""
    metrics = oc.batch_metrics(search_log, outcomes.select("batch", "outcome"))
    control = oc.loop_control(metrics)
    last = control.where("stop").agg(F.min("batch")).scalar()
    return outcomes.where(last.isNull() | (F.col("batch") <= last))


def execute_search_batch(outcomes: DataFrame, batch: int) -> DataFrame:
    """Outcomes of one batch of the run (earlier batches shape its visited set and dedupe state)."""
    return outcomes.where(F.col("batch") == batch)


def collected_jobs(outcomes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The run's curated jobs: accepted arrivals before the cut, deduplicated and ranked."""
    kept = outcomes.where(F.col("outcome").isin("added", "replaced", "duplicate")).withColumn("seq", F.col("arrival"))
    narrow = [c for c in JOB_COLUMNS if c != "description"]
    best = dd.dedupe_best(kept.select(*narrow, "entity_key", "completeness"))
    return dd.order_for_export(best).join(descriptions, "job_url").select("rank", *JOB_COLUMNS)


OUTCOME_COLUMNS = [
    "batch",
    "query_id",
    "plan_domain",
    "provider",
    "arrival",
    "job_url",
    "origin",
    "source",
    "outcome",
    "match_score",
    "entity_key",
]
