"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every function here reads the tables it needs from ``folder``, runs one
library operator or plan over the whole tables, and returns the result
DataFrame.  Jobs that write files write them to a fresh folder under the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import text as tx
from jobsift.operators import analytics as an
from jobsift.operators import dedupe as dd
from jobsift.operators import lifetimes as lt
from jobsift.operators import outcomes as oc
from jobsift.operators import phrases as ph
from jobsift.operators import replies as rp
from jobsift.operators import retrieval as rt
from jobsift.operators import search as se
from jobsift.operators import similarity as sm
from jobsift.operators import normalize as nz
from jobsift.operators import scoring as sc
from jobsift.operators import syndication as sy
from jobsift.plans import boards as bo
from jobsift.plans import catalog as ct
from jobsift.plans import collect as co
from jobsift.plans import crawl as cr
from jobsift.plans import curate as cu
from jobsift.session import drop_scratch, materialize, new_output_dir, scratch_table
from jobsift.sinks import export as ex
from jobsift.sources import feeds as fd
from jobsift.sources import links as lk
from jobsift.sources import pages as pg
from jobsift.sources.tables import one_per_seq, postings, raw_postings, read_table

DEFAULT_TARGET = config.TARGET_COUNT


def _report_time(spark: SparkSession, folder: str):
    """Deterministic report timestamp: the last search issued in the stored run."""
    log = read_table(spark, folder, "search_log")
    return log.agg(F.max("issued_at")).scalar()


# Postings: cleaning and keys ---------------------------------------------------


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return nz.clean_corpus(postings(spark, folder))


def explode_lines(spark: SparkSession, folder: str) -> DataFrame:
    return nz.explode_lines(postings(spark, folder))


def entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(nz.entity_keys(raw_postings(spark, folder)))


def extract_salaries(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(nz.extract_salaries(raw_postings(spark, folder)))


# Postings: rules ---------------------------------------------------------------


def score_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(sc.score_lexicon(raw_postings(spark, folder)))


def classify_postings(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(sc.classify_postings(raw_postings(spark, folder)))


def rejection_log(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(sc.rejection_log(sc.with_verdict(raw_postings(spark, folder))))


def tag_skills(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(sc.tag_skills(raw_postings(spark, folder)))


def summarize_requirements(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_seq(sc.summarize_requirements(raw_postings(spark, folder)))


# Curation ----------------------------------------------------------------------


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return cu.accepted_jobs(raw_postings(spark, folder))


def dedupe_best(spark: SparkSession, folder: str) -> DataFrame:
    return dd.dedupe_best(_accepted(spark, folder).select("seq", "entity_key", "job_url", "completeness"))


def dedupe_audit(spark: SparkSession, folder: str) -> DataFrame:
    # The audit reads its input twice (first arrivals, then the labels): write
    # the narrow key columns once rather than classifying every posting twice.
    keys = materialize(_accepted(spark, folder).select("seq", "entity_key", "completeness"), "accepted_keys")
    return dd.dedupe_audit(keys).select("seq", "entity_key", "completeness", "label")


def take_until_target(spark: SparkSession, folder: str, n: int = DEFAULT_TARGET) -> DataFrame:
    keys = materialize(_accepted(spark, folder).select("seq", "entity_key"), "accepted_keys")
    return dd.take_until_target(keys, n).select("seq", "entity_key")


def order_for_export(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["seq", "entity_key", "job_url", "completeness", "source", "company", "title"]
    best = dd.dedupe_best(_accepted(spark, folder).select(*keys))
    return dd.order_for_export(best).select("rank", "seq")


def _write_curation(spark: SparkSession, folder: str, run: cu.Curation, name: str) -> DataFrame:
    """Write CSV, JSON Lines, rejection log and run report of a curation; return its ranked jobs."""
    out = new_output_dir(spark, name)
    jobs = materialize(run.jobs)
    ex.export_csv(jobs, f"{out}/csv")
    ex.export_json(jobs, f"{out}/json")
    rejections = ex.write_table(run.rejections.drop("seq"), f"{out}/rejections")
    log = read_table(spark, folder, "search_log")
    ex.export_report(cu.run_summary(jobs, rejections, log, run.target, _report_time(spark, folder)), f"{out}/report")
    return jobs


def curate_postings(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Whole curation: writes CSV, JSON Lines, rejection log and run report; returns ranked jobs."""
    return _write_curation(spark, folder, cu.curate(raw_postings(spark, folder), target), "curate_postings")


def _curated(spark: SparkSession, folder: str) -> cu.Curation:
    return cu.curate(raw_postings(spark, folder))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    return ex.export_csv(_curated(spark, folder).jobs, f"{new_output_dir(spark, 'export_csv')}/csv")


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    return ex.export_json(_curated(spark, folder).jobs, f"{new_output_dir(spark, 'export_json')}/json")


def run_summary(spark: SparkSession, folder: str, target: int | None = DEFAULT_TARGET) -> DataFrame:
    run = cu.curate(raw_postings(spark, folder), target=target)
    log = read_table(spark, folder, "search_log")
    return cu.run_summary(run.unranked_jobs, run.rejections, log, target, _report_time(spark, folder))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    summary = run_summary(spark, folder)
    return ex.export_report(summary, f"{new_output_dir(spark, 'export_report')}/report")


def rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return cu.rejection_breakdown(one_per_seq(sc.rejection_log(sc.with_verdict(raw_postings(spark, folder)))))


# Crawl outcomes ----------------------------------------------------------------


def source_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return oc.source_funnel(read_table(spark, folder, "crawl_outcomes"))


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    m = oc.batch_metrics(read_table(spark, folder, "search_log"), read_table(spark, folder, "crawl_outcomes"))
    return m.drop("_added")


def rank_sources(spark: SparkSession, folder: str) -> DataFrame:
    return oc.rank_sources(read_table(spark, folder, "crawl_outcomes"))


def loop_control(spark: SparkSession, folder: str) -> DataFrame:
    m = oc.batch_metrics(read_table(spark, folder, "search_log"), read_table(spark, folder, "crawl_outcomes"))
    return oc.loop_control(m)


def exclude_visited(spark: SparkSession, folder: str) -> DataFrame:
    return oc.exclude_visited(read_table(spark, folder, "crawl_outcomes"), read_table(spark, folder, "visited"))


def coverage_gaps(spark: SparkSession, folder: str, tier: int = 2, pages: int = 1) -> DataFrame:
    return se.coverage_gaps(
        read_table(spark, folder, "search_log"), read_table(spark, folder, "crawl_outcomes"), tier, pages
    )


def visited_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where each attempted URL's result was stored: collected posting, board feed job, stored page or none."""
    feeds, boards = _feeds(spark, folder)
    return oc.visited_coverage(
        read_table(spark, folder, "visited"),
        raw_postings(spark, folder).select("job_url"),
        fd.ingest_feeds(feeds, boards).select("job_url"),
        read_table(spark, folder, "job_pages").select(F.col("url").alias("job_url")),
    )


# Board feeds -------------------------------------------------------------------


def _feeds(spark: SparkSession, folder: str):
    return read_table(spark, folder, "board_feeds"), read_table(spark, folder, "boards")


def ingest_lever(spark: SparkSession, folder: str) -> DataFrame:
    return fd.ingest_lever(*_feeds(spark, folder))


def ingest_greenhouse(spark: SparkSession, folder: str) -> DataFrame:
    return fd.ingest_greenhouse(_feeds(spark, folder)[0])


def attach_companies(spark: SparkSession, folder: str) -> DataFrame:
    feeds, boards = _feeds(spark, folder)
    return fd.attach_companies(feeds.select("board_token").distinct(), boards)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return fd.prefilter_candidates(fd.ingest_feeds(*_feeds(spark, folder)))


def prefilter_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _candidates(spark, folder).select("feed_id", "pos", "source", "job_url", "pre_score")


def ingest_board_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Validated candidate table of both formats; writes it and the quarantine of bad feeds."""
    feeds, boards = _feeds(spark, folder)
    out = new_output_dir(spark, "ingest_board_feeds")
    ex.write_table(fd.quarantine(feeds), f"{out}/quarantine")
    return ex.write_table(fd.prefilter_candidates(fd.ingest_feeds(feeds, boards)), f"{out}/candidates")


def top_candidates(spark: SparkSession, folder: str, k: int = config.RESULTS_PER_QUERY) -> DataFrame:
    top = se.top_candidates(_candidates(spark, folder), read_table(spark, folder, "visited"), k)
    return top.select("source", "rank", "job_url", "pre_score", "feed_id", "pos")


# Posting pages -----------------------------------------------------------------


def route_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.route_pages(read_table(spark, folder, "job_pages"))


def extract_jsonld(spark: SparkSession, folder: str) -> DataFrame:
    return pg.extract_jsonld(read_table(spark, folder, "job_pages"))


def structured_fields(spark: SparkSession, folder: str) -> DataFrame:
    return pg.structured_fields(read_table(spark, folder, "job_pages"))


def extract_dom_fields(spark: SparkSession, folder: str) -> DataFrame:
    return pg.extract_dom_fields(read_table(spark, folder, "job_pages"))


def assemble_postings(spark: SparkSession, folder: str) -> DataFrame:
    return pg.assemble_postings(read_table(spark, folder, "job_pages"))


def parse_posting_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Posting or error row per page; writes the parsed postings and the page errors."""
    pages = read_table(spark, folder, "job_pages")
    out = new_output_dir(spark, "parse_posting_pages")
    rows = ex.write_table(pg.parse_posting_pages(pages), f"{out}/rows")
    ex.write_table(rows.where(F.col("outcome") == "parsed"), f"{out}/postings")
    ex.write_table(pg.page_errors(pages), f"{out}/errors")
    return rows


def page_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return pg.page_field_coverage(read_table(spark, folder, "job_pages"))


# Search results ----------------------------------------------------------------


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return lk.extract_links(read_table(spark, folder, "search_results"))


def canonicalize_urls(spark: SparkSession, folder: str) -> DataFrame:
    return lk.canonicalize_urls(lk.extract_links(read_table(spark, folder, "search_results")))


def _web_links(spark: SparkSession, folder: str, k: int = config.RESULTS_PER_QUERY) -> DataFrame:
    return lk.filter_links(
        read_table(spark, folder, "search_results"),
        read_table(spark, folder, "search_log"),
        read_table(spark, folder, "visited"),
        k,
    )


def filter_links(spark: SparkSession, folder: str) -> DataFrame:
    return _web_links(spark, folder)


def _priority_rows(spark: SparkSession, folder: str) -> DataFrame:
    board = se.top_candidates(_candidates(spark, folder), read_table(spark, folder, "visited"))
    return lk.priority_union(board, _web_links(spark, folder), read_table(spark, folder, "search_log"))


def priority_union(spark: SparkSession, folder: str) -> DataFrame:
    return _priority_rows(spark, folder)


def query_yield(spark: SparkSession, folder: str) -> DataFrame:
    return cr.query_yield(
        read_table(spark, folder, "search_log"),
        _priority_rows(spark, folder),
        read_table(spark, folder, "crawl_outcomes"),
    )


# Crawl resolution --------------------------------------------------------------


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return cr.resolve_postings(
        read_table(spark, folder, "crawl_outcomes"),
        _candidates(spark, folder),
        read_table(spark, folder, "job_pages"),
    )


def resolve_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved(spark, folder)


def resolve_and_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per discovered URL; writes the rejection table and the fetch error table."""
    judged = materialize(cr.resolve_and_classify(_resolved(spark, folder)))
    out = new_output_dir(spark, "resolve_and_classify")
    ex.write_table(
        judged.where(F.col("status") == "rejected").select(
            "job_url", "title", "company", F.col("match_reason").alias("reason")
        ),
        f"{out}/rejections",
    )
    ex.write_table(judged.where(F.col("status") == "fetch_error").select("job_url", "origin"), f"{out}/fetch_errors")
    return judged.select("job_url", "origin", "status", "accepted", "match_score", "match_reason")


# Stored model replies ----------------------------------------------------------


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies")


def merge_model_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    classified = _verdicts_by_url(spark, folder)
    merged = rp.merge_model_verdicts(classified, _replies(spark, folder))
    return one_per_seq(merged.select("seq", "accepted", "match_score", "match_reason", "verdict_source"))


def merge_model_extractions(spark: SparkSession, folder: str) -> DataFrame:
    detailed = sc.with_details(raw_postings(spark, folder)).select("seq", tx.text("job_url").alias("job_url"), "tech_tags", "requirements")
    merged = rp.merge_model_extractions(detailed, _replies(spark, folder))
    return one_per_seq(merged.select("seq", "tech_tags", "requirements", "tags_source", "requirements_source"))


def validate_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return rp.validate_suggestions(_replies(spark, folder), read_table(spark, folder, "search_log"))


def reply_parse_health(spark: SparkSession, folder: str) -> DataFrame:
    return rp.reply_parse_health(
        _replies(spark, folder), read_table(spark, folder, "postings"), read_table(spark, folder, "search_log")
    )


def model_verdict_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return rp.model_verdict_agreement(_verdicts_by_url(spark, folder), _replies(spark, folder))


def _verdicts_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Rule verdict of every delivered posting (copies included) with its URL."""
    judged = sc.with_verdict(raw_postings(spark, folder))
    return judged.select("seq", tx.text("job_url").alias("job_url"), "accepted", "match_score", "match_reason")


def curate_with_model_replies(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Curation with usable stored model verdicts and extractions; writes the same outputs."""
    run = cu.curate(raw_postings(spark, folder), target, _replies(spark, folder))
    return _write_curation(spark, folder, run, "curate_with_model_replies")


def plan_next_batch(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Plan for ``batch`` (default: the batch after the last one in the search log)."""
    log = read_table(spark, folder, "search_log")
    if batch is None:
        batch = (log.agg(F.max("batch")).first()[0] or 0) + 1
    return cr.plan_next_batch(_replies(spark, folder), log, read_table(spark, folder, "crawl_outcomes"), batch)


# Collection run ----------------------------------------------------------------


def _collection_run(spark: SparkSession, folder: str, target: int | None = None) -> co.CollectionRun:
    return co.run_outcomes(
        read_table(spark, folder, "search_log"),
        read_table(spark, folder, "search_results"),
        _candidates(spark, folder),
        read_table(spark, folder, "job_pages"),
        read_table(spark, folder, "visited"),
        _replies(spark, folder),
        target=target,
    )


def execute_search_batch(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Outcome rows of one search batch (default: the first batch of the search log).

    Earlier batches of the run shape what the batch sees: URLs they visited
    are not visited again, and their accepted openings count toward the target.
    """
    log = read_table(spark, folder, "search_log")
    if batch is None:
        batch = log.agg(F.min("batch")).first()[0]
    return co.execute_search_batch(_collection_run(spark, folder).outcomes, batch).select(*co.OUTCOME_COLUMNS)


def collect_to_target(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Whole collection run replayed over the stored searches; returns the collected jobs in export order.

    Writes the run's outcome table, its per-batch metrics and loop state,
    the CSV and JSON Lines exports, the rejection log and the run report.
    """
    target = DEFAULT_TARGET if target is None else target
    out = new_output_dir(spark, "collect_to_target")
    run = _collection_run(spark, folder, target)
    outcomes = ex.write_table(run.outcomes, f"{out}/outcomes")
    log = read_table(spark, folder, "search_log")
    ran = log.join(outcomes.select("batch").distinct(), "batch", "left_semi")
    metrics = oc.batch_metrics(ran, outcomes)
    ex.write_table(oc.loop_control(metrics), f"{out}/loop_control")
    ex.write_table(metrics.drop("_added"), f"{out}/batch_metrics")
    jobs = materialize(co.collected_jobs(outcomes, run.descriptions))
    ex.export_csv(jobs, f"{out}/csv")
    ex.export_json(jobs, f"{out}/json")
    rejections = outcomes.where(F.col("outcome") == "rejected").select(
        "job_url", "title", "company", F.col("match_reason").alias("reason")
    )
    ex.write_table(rejections, f"{out}/rejections")
    ex.export_report(cu.run_summary(jobs, rejections, ran, target, _report_time(spark, folder)), f"{out}/report")
    return jobs


# Reports -----------------------------------------------------------------------


def approx_distinct_openings(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_distinct_openings(raw_postings(spark, folder))


def approx_description_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_description_length_quantiles(raw_postings(spark, folder))


def approx_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_top_companies(raw_postings(spark, folder))


def term_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.term_hit_counts(sc.with_verdict(raw_postings(spark, folder)))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: postings delivered after a posting collected later than them, and the worst lag."""
    posts = read_table(spark, folder, "postings").select("seq", "collected_at", "source")
    return an.late_arrivals(posts)


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return an.duplicate_clusters(raw_postings(spark, folder))


def skill_demand_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return an.skill_demand_by_source(_curated(spark, folder).unranked_jobs)


def pay_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """What curated jobs pay per skill tag and pay period, read from their salary texts."""
    run = _curated(spark, folder)
    return an.pay_by_skill(run.unranked_jobs.join(run.descriptions, "_row"))


def _feed_tables(spark: SparkSession, folder: str):
    feeds, boards = _feeds(spark, folder)
    flat = fd.ingest_feeds(feeds, boards)
    return fd.feed_status(feeds), flat


def board_yield(spark: SparkSession, folder: str) -> DataFrame:
    status, flat = _feed_tables(spark, folder)
    cands = sc.with_verdict(fd.prefilter_candidates(flat))
    return an.board_yield(status, flat, cands)


def latest_board_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    status, flat = _feed_tables(spark, folder)
    return an.latest_board_snapshot(status, flat)


def track_board_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every board opening, from first listing to closing; writes the history table."""
    status, flat = _feed_tables(spark, folder)
    flat, path = scratch_table(flat, "board_jobs")
    history = ex.write_table(ct.opening_history(status, flat), f"{new_output_dir(spark, 'track_board_openings')}/history")
    drop_scratch(spark, path)
    return history


def opening_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """How long accepted openings stay on their boards, per skill tag."""
    status, flat = _feed_tables(spark, folder)
    flat, flat_path = scratch_table(flat, "board_jobs")
    spells, spells_path = scratch_table(lt.accepted_spells(ct.opening_history(status, flat), status), "opening_spells")
    report = ex.write_table(lt.opening_lifetimes(spells), f"{new_output_dir(spark, 'opening_lifetimes')}/report")
    for path in (flat_path, spells_path):
        drop_scratch(spark, path)
    return report


def discover_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Boards met in postings, pages, crawl outcomes or search results that are not configured yet."""
    posts, pages = raw_postings(spark, folder), read_table(spark, folder, "job_pages")
    seen = [posts, read_table(spark, folder, "crawl_outcomes"), pages.withColumnRenamed("url", "job_url")]
    seen.append(canonicalize_urls(spark, folder).withColumnRenamed("target_url", "job_url"))
    urls = reduce(DataFrame.union, [df.select("job_url").where(F.col("job_url").isNotNull()) for df in seen])
    parsed = pg.parse_posting_pages(pages).where(F.col("outcome") == "parsed")
    openings = bo.accepted_openings(posts).union(bo.accepted_openings(parsed))
    return bo.discover_boards(urls, openings, read_table(spark, folder, "boards"))


def board_state_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a board listed each crawled URL when the crawler recorded it: explains outcomes by stale links."""
    status, flat = _feed_tables(spark, folder)
    return ct.board_state_at_visit(read_table(spark, folder, "crawl_outcomes"), status, materialize(flat, "board_jobs"))


def build_job_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog of early-career AI jobs from board feeds, posting pages and collected postings.

    Writes the catalog, the bad feeds and failed pages with their reasons, and the rejection log.
    """
    out = new_output_dir(spark, "build_job_catalog")
    feeds, pages = read_table(spark, folder, "board_feeds"), read_table(spark, folder, "job_pages")
    status, flat = _feed_tables(spark, folder)
    flat, flat_path = scratch_table(flat, "board_jobs")
    status, status_path = scratch_table(status, "feed_status")
    parsed = pg.parse_posting_pages(pages).where(F.col("outcome") == "parsed")
    posts = read_table(spark, folder, "postings")
    records = (
        ct.as_records(
            fd.prefilter_candidates(flat).join(feeds.select("feed_id", "fetched_at"), "feed_id"),
            ct.FEED, "feed_id", "fetched_at", "pos",
        )
        .unionByName(ct.as_records(parsed.join(pages.select("page_id", "fetched_at"), "page_id"), ct.PAGE, "page_id", "fetched_at"))
        .unionByName(ct.as_records(cu.prepare_postings(posts, "collected_at"), ct.POSTING, "seq", "collected_at"))
    )
    judged, judged_path = scratch_table(sc.with_verdict(records), "catalog_judged")
    rejected = judged.where(~F.col("accepted")).select(
        "origin", "id", "pos", "job_url", "title", "company", F.col("match_reason").alias("reason")
    )
    ex.write_table(rejected.distinct(), f"{out}/rejections")
    bad_feeds = status.where(F.col("quarantine").isNotNull()).select(
        F.lit("feed").alias("kind"), F.col("feed_id").alias("id"), F.col("board_token").alias("name"), F.col("quarantine").alias("reason")
    )
    bad_pages = pg.page_errors(pages).select(
        F.lit("page").alias("kind"), F.col("page_id").alias("id"), F.col("url").alias("name"), "reason"
    )
    ex.write_table(bad_feeds.unionByName(bad_pages), f"{out}/quarantine")
    accepted, accepted_path = scratch_table(ct.catalog_records(judged), "catalog_records")
    states = ct.url_states(flat, an.latest_board_snapshot(status, flat))
    catalog = ex.write_table(ct.build_catalog(accepted, states), f"{out}/catalog")
    for path in (flat_path, status_path, judged_path, accepted_path):
        drop_scratch(spark, path)
    return catalog


def search_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best curated jobs for each role and campus term that was searched for."""
    run = _curated(spark, folder)
    found = run.unranked_jobs.select("_row", "seq", "title", "job_url").join(run.descriptions, "_row")
    return rt.search_jobs(found, read_table(spark, folder, "search_log"))


def emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases typical of postings that the language model accepted, as candidates for the lexicons."""
    rules = {"accepted": F.lit(False), "match_score": F.lit(0), "match_reason": F.lit("")}
    urls = raw_postings(spark, folder).select("seq", tx.text("job_url").alias("job_url")).withColumns(rules)
    merged = rp.merge_model_verdicts(urls, _replies(spark, folder)).where(F.col("verdict_source") == "model")
    text = F.concat(tx.text("title"), F.lit(" "), tx.text("description"))
    words = postings(spark, folder).select("seq", text.alias("text")).join(one_per_seq(merged.select("seq", "accepted")), "seq")
    judged, path = scratch_table(words.select("accepted", tx.words("text").alias("words")), "judged_words")
    terms = ex.write_table(ph.emerging_terms(judged), f"{new_output_dir(spark, 'emerging_terms')}/terms")
    drop_scratch(spark, path)
    return terms


def near_duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The opening that each posting describes, however its title, company and location are spelled."""
    return sm.group_by_opening(raw_postings(spark, folder))


def link_syndicated_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The collected posting that each listing on another site was copied from, and how much of its text is copied."""
    return sy.link_syndicated(read_table(spark, folder, "syndicated_postings"), raw_postings(spark, folder))


def upsert_curated_jobs(spark: SparkSession, folder: str, boundary: int | None = None) -> DataFrame:
    """Build the stored table from arrivals before ``boundary``, merge the rest, merge it again.

    ``boundary`` defaults to the middle of the seq range.  The stored layer is
    written as a new table version per merge; the result is the curated view
    of the final version.
    """
    accepted = _accepted(spark, folder).select("seq", "entity_key", "job_url", "completeness")
    if boundary is None:
        lo, hi = accepted.agg(F.min("seq"), F.max("seq")).first()
        boundary = ((lo or 0) + (hi or 0)) // 2
    out = new_output_dir(spark, "upsert_curated_jobs")
    v0 = ex.write_table(dd.best_per_url(accepted.where(F.col("seq") < boundary)), f"{out}/v0")
    batch = accepted.where(F.col("seq") >= boundary)
    v1 = ex.write_table(dd.merge_batch(v0, batch), f"{out}/v1")
    v2 = ex.write_table(dd.merge_batch(v1, batch), f"{out}/v2")
    return dd.curated_view(v2).select("seq", "entity_key", "job_url", "completeness")
