"""Stored model replies and export round trips."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobsift import jobs
from jobsift.operators import replies as rp

REPLIES = "reply_id long, task string, subject string, created_at timestamp, response string"


def replies(spark, rows):
    return spark.createDataFrame(
        [(i, t, s, datetime(2026, 1, 1, 0, 0, i), r) for i, (t, s, r) in enumerate(rows)], REPLIES
    )


def test_verdict_parsing_rules(spark):
    # Made-up model replies covering the accepted and malformed shapes.
    texts = [
        '{"accepted": true, "score": 9, "reason": "fits"}',
        '{"accepted": " TRUE ", "score": "-3"}',
        "{}",
        '{"accepted": "yes", "score": 1}',
        '{"accepted": false, "score": 7.5}',
        '```json\n{"accepted": true}\n```',
        "Sure! {\"accepted\": true}",
        '{"accepted": null, "score": null}',
        "[1]",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "r string").select(rp.parse_verdict(F.col("r")).alias("v"))
    got = [(v.usable, v.accepted, v.score, v.reason) if v.usable else (False,) for (v,) in df.collect()]
    assert got == [
        (True, True, 9, "fits"),
        (True, True, -3, ""),
        (True, False, 0, ""),
        (False,),
        (False,),
        (False,),
        (False,),
        (False,),
        (False,),
        (False,),
    ]


def test_latest_usable_verdict_overrides_rules(spark):
    posts = spark.createDataFrame(
        [(1, "u1", True, 10, "r"), (2, "u2", True, 10, "r"), (3, "u3", False, 1, "r")],
        "seq long, job_url string, accepted boolean, match_score int, match_reason string",
    )
    reps = replies(
        spark,
        [
            ("classify", "u1", '{"accepted": true, "score": 1}'),
            ("classify", "u1", '{"accepted": false, "score": 2, "reason": "later"}'),
            ("classify", "u2", "not json"),
            ("extract", "u3", '{"accepted": true}'),
        ],
    )
    got = {r.seq: (r.accepted, r.match_score, r.match_reason, r.verdict_source) for r in rp.merge_model_verdicts(posts, reps).collect()}
    assert got == {1: (False, 2, "later", "model"), 2: (True, 10, "r", "rules"), 3: (False, 1, "r", "rules")}


def test_extraction_fields_override_separately(spark):
    posts = spark.createDataFrame(
        [(1, "u1", ["Python", "SQL"], "python sql"), (2, "u2", ["Python"], "python")],
        "seq long, job_url string, tech_tags array<string>, requirements string",
    )
    reps = replies(
        spark,
        [
            ("extract", "u1", '{"tech_tags": [" LLM ", "", 3, "LLM"], "requirements": "  "}'),
            ("extract", "u2", '{"tech_tags": "x", "requirements": " Python 3 "}'),
        ],
    )
    got = {r.seq: (r.tech_tags, r.requirements, r.tags_source, r.requirements_source) for r in rp.merge_model_extractions(posts, reps).collect()}
    assert got[1] == (["LLM", "3", "LLM"], "python sql", "model", "rules")
    assert got[2] == (["Python"], "Python 3", "rules", "model")


def test_suggestions_are_validated_and_untried(spark):
    log = spark.createDataFrame(
        [(0, 1, "jobs.lever.test", "AI Engineer", "intern", "q", 0, "rules", datetime(2026, 1, 1))],
        "query_id long, batch int, source_domain string, role_keyword string, campus_keyword string, query string, page int, planned_by string, issued_at timestamp",
    )
    text = (
        'Here: {"queries": [{"source_domain": " JOBS.LEVER.TEST ", "role_keyword": " ai engineer ", "campus_keyword": "Interns"},'
        ' {"source_domain": "jobs.lever.test", "role_keyword": "NLP Engineer", "campus_keyword": "new graduates"},'
        ' {"source_domain": "jobs.other.test", "role_keyword": "X", "campus_keyword": "intern"},'
        ' "junk", {"source_domain": "job-boards.greenhouse.test", "role_keyword": "", "campus_keyword": "campus"}]} thanks'
    )
    reps = replies(spark, [("suggest", "2", text)])
    got = [(r["rank"], r.query) for r in rp.validate_suggestions(reps, log).orderBy("rank").collect()]
    assert got == [(1, "site:jobs.lever.test NLP Engineer new grad")]


def test_reply_health_counts(spark, small):
    rows = {r.task: r for r in jobs.reply_parse_health(spark, small).collect()}
    assert set(rows) <= {"classify", "extract", "suggest"}
    for r in rows.values():
        assert 0 <= r.usable <= r.replies and r.null_responses <= r.replies and r.orphans <= r.subjects


@pytest.fixture(scope="module")
def curated(spark, small):
    return jobs.curate_postings(spark, small)
