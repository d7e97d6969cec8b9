"""Search planning, loop state and the replayed collection run."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from jobsift import config
from jobsift import jobs as J
from jobsift.operators import outcomes as oc
from jobsift.operators import search as se
from jobsift.plans import collect as co
from jobsift.plans import crawl as cr

LOG = (
    "query_id long, batch int, source_domain string, role_keyword string, campus_keyword string, query string,"
    " page int, planned_by string, issued_at timestamp"
)
OUTCOMES = (
    "outcome_id long, batch int, query_id long, plan_domain string, source string, job_url string, outcome string,"
    " recorded_at timestamp"
)
REPLIES = "reply_id long, task string, subject string, created_at timestamp, response string"
GH, LV = config.GREENHOUSE_SOURCE, config.LEVER_SOURCE


def log_rows(spark, rows):
    return spark.createDataFrame(
        [(i, b, d, r, t, f"site:{d} {r} {t}", p, "rules", datetime(2026, 1, 1)) for i, (b, d, r, t, p) in enumerate(rows)],
        LOG,
    )


def outcome_rows(spark, rows):
    return spark.createDataFrame(
        [(i, b, 0, d, s, u, o, datetime(2026, 1, 1)) for i, (b, d, s, u, o) in enumerate(rows)], OUTCOMES
    )


def test_grid_gaps_skip_tried_keys_and_keep_grid_order(spark):
    # Made-up search log: one tried cell, written with other letter case.
    log = log_rows(spark, [(1, GH, "ai engineer", "INTERN", 0)])
    outcomes = outcome_rows(spark, [(1, LV, LV, "https://jobs.lever.test/a/1", "added")])
    gaps = se.coverage_gaps(log, outcomes, tier=0, pages=1).orderBy("ordinal").collect()
    assert len(gaps) == 4 * 7 * 2 - 1
    assert all(g.query.startswith("site:") for g in gaps)
    # lever has yielded more, so it ranks first within each role and term
    first = [(g.source_domain, g.role_keyword, g.campus_keyword) for g in gaps[:3]]
    assert first == [(LV, "AI Engineer", "intern"), (LV, "AI Engineer", "internship"), (GH, "AI Engineer", "internship")]
    assert [g.ordinal for g in gaps] == list(range(1, len(gaps) + 1))


def test_rules_plan_when_no_usable_suggestion(spark):
    log = log_rows(spark, [(1, GH, "AI Engineer", "intern", 0), (1, LV, "AI Engineer", "intern", 0)])
    outcomes = outcome_rows(spark, [])
    replies = spark.createDataFrame([(0, "suggest", "2", datetime(2026, 1, 2), "no json here")], REPLIES)
    plan = cr.plan_next_batch(replies, log, outcomes, batch=2).orderBy("rank").collect()
    assert [p.planned_by for p in plan] == ["rules"] * 4
    assert all(p.query.startswith("site:") and p.page == 0 for p in plan)
    assert (plan[0].role_keyword, plan[0].campus_keyword) == ("AI Engineer", "internship")


def test_model_suggestions_are_used_in_order(spark):
    log = log_rows(spark, [(1, GH, "AI Engineer", "intern", 0)])
    outcomes = outcome_rows(spark, [])
    # Made-up model reply: two valid suggestions after an earlier, older reply.
    text = (
        '{"queries": [{"source_domain": "jobs.lever.test", "role_keyword": "LLM Engineer", "campus_keyword": "student"},'
        ' {"source_domain": "job-boards.greenhouse.test", "role_keyword": "NLP Engineer", "campus_keyword": "campus"}]}'
    )
    older = '{"queries": [{"source_domain": "jobs.lever.test", "role_keyword": "Old", "campus_keyword": "intern"}]}'
    replies = spark.createDataFrame(
        [(0, "suggest", "2", datetime(2026, 1, 1), older), (1, "suggest", "2", datetime(2026, 1, 2), text)], REPLIES
    )
    plan = cr.plan_next_batch(replies, log, outcomes, batch=2).orderBy("rank").collect()
    assert [(p.rank, p.query, p.planned_by) for p in plan] == [
        (1, "site:jobs.lever.test LLM Engineer student", "model"),
        (2, "site:job-boards.greenhouse.test NLP Engineer campus", "model"),
    ]


def test_loop_state_escalates_counts_idle_and_stops(spark):
    log = log_rows(spark, [(b, GH, "AI Engineer", "intern", 0) for b in range(1, 6)])
    rows = [(1, GH, GH, f"u{i}", "added") for i in range(3)]  # batch 1: 3 accepted
    rows += [(2, GH, None, f"v{i}", "fetch_error") for i in range(2)]  # batch 2: weak, idle
    rows += [(3, GH, GH, "w", "rejected")]  # batch 3: weak, idle
    rows += [(4, GH, GH, "x", "duplicate")]  # batch 4: idle (third in a row)
    metrics = oc.batch_metrics(log, outcome_rows(spark, rows))
    got = [(r.batch, r.tier, r.idle, r.collected, r.stop) for r in oc.loop_control(metrics).orderBy("batch").collect()]
    assert got == [(1, 0, 0, 3, False), (2, 0, 1, 3, False), (3, 1, 2, 3, False), (4, 2, 3, 3, True), (5, 2, 4, 3, True)]


def test_collection_run_visits_each_url_once_and_respects_the_target(spark, odd):
    run = J._collection_run(spark, odd).outcomes.cache()
    rows = run.collect()
    urls = [r.job_url for r in rows]
    assert rows and len(urls) == len(set(urls))
    assert {r.outcome for r in rows} <= {"skipped", "fetch_error", "rejected", "added", "replaced", "duplicate"}
    added = sorted(r.arrival for r in rows if r.outcome == "added")
    skipped = [r.arrival for r in rows if r.outcome == "skipped"]
    if len(added) >= config.TARGET_COUNT:
        assert min(skipped) > added[config.TARGET_COUNT - 1]
    else:
        assert not skipped
    jobs = J.collect_to_target(spark, odd).collect()
    kept = {r.job_url for r in rows if r.outcome in ("added", "replaced", "duplicate")}
    assert {j.job_url for j in jobs} <= kept
    assert len({j.job_url for j in jobs}) == len(jobs)


def test_target_zero_collects_nothing_but_writes_the_header(spark, odd):
    run = J._collection_run(spark, odd, target=0).outcomes
    assert run.where(F.col("outcome").isin("added", "replaced", "duplicate")).count() == 0
    assert J.collect_to_target(spark, odd, target=0).count() == 0
    summary = J.run_summary(spark, odd, target=0).first()
    assert (summary.target_count, summary.collected_count) == (0, 0)


def lists_py(queries, board, links, k):
    """Each query in turn takes the first k links, of the first provider with any, that no earlier query led to."""
    seen, answers = set(), {}
    for query, source in queries:
        lists = [("board", board[source]), *[(p, links.get((query, p), [])) for p in ("duckduckgo", "bing")]]
        for provider, urls in lists:
            fresh = [url for url in urls if url not in seen][:k]
            if fresh:
                answers[query] = [(provider, i, url) for i, url in enumerate(fresh, 1)]
                seen.update(fresh)
                break
    return answers


def test_link_lists_skip_what_earlier_queries_led_to(spark):
    """Made-up board lists and result pages that share URLs, so that most lists depend on earlier ones."""
    rng = random.Random(8)
    queries = [(q, rng.choice([GH, LV])) for q in range(24)]
    urls = [f"u{i}" for i in range(60)]
    board = {GH: [], LV: rng.sample(urls, 14)}
    links = {(q, p): rng.sample(urls, rng.randint(0, 12)) for q, _ in queries for p in ("duckduckgo", "bing")}
    log = log_rows(spark, [(1 + q // 6, source, "AI Engineer", "intern", 0) for q, source in queries])
    pages = [(q * 2 + (p == "bing"), q, p, url, pos) for (q, p), found in links.items() for pos, url in enumerate(found)]
    pages = spark.createDataFrame(pages, "result_id long, query_id long, provider string, job_url string, pos int")
    lists = [(source, i, url) for source, found in board.items() for i, url in enumerate(found, 1)]
    lists = spark.createDataFrame(lists, "source string, _r int, job_url string")
    got = {}
    for r in co.answer_queries(pages, lists, log, 3).collect():
        got.setdefault(r.query_id, []).append((r.provider, r["rank"], r.job_url))
    assert {q: sorted(found) for q, found in got.items()} == lists_py(queries, board, links, 3)
