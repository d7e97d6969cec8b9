"""Board feed validation and flattening on hand-made feeds, and against stored feeds."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from jobsift import jobs
from jobsift.sources import feeds as fd

FEEDS = "feed_id long, board_token string, provider string, fetched_at timestamp, status int, body string"


def feed_frame(spark, rows):
    from datetime import datetime

    return spark.createDataFrame([(i, t, p, datetime(2026, 1, 1), s, b) for i, (t, p, s, b) in enumerate(rows)], FEEDS)


def boards(spark):
    return spark.createDataFrame(
        [("acme-2", "lever", None), ("named", "lever", "Named Co")], "board_token string, provider string, company_name string"
    )


def test_quarantine_reasons(spark):
    rows = [
        ("a", "lever", 404, "<html>Not found</html>"),
        ("a", "lever", 200, None),
        ("a", "lever", 200, '[{"text": "x"'),
        ("a", "lever", 200, '{"jobs": []}'),
        ("a", "greenhouse", 200, "[]"),
        ("a", "lever", 200, "[]"),
        ("a", "greenhouse", 200, "{}"),
    ]
    q = {r.feed_id: r.reason for r in fd.quarantine(feed_frame(spark, rows)).collect()}
    assert q == {
        0: "http status 404",
        1: "empty body",
        2: "invalid json",
        3: "unexpected top-level shape",
        4: "unexpected top-level shape",
    }


def test_lever_elements_fields_and_company(spark):
    body = json.dumps(
        [
            {
                "text": "ML Intern &amp; Student",
                "hostedUrl": "https://jobs.lever.test/acme/1",
                "categories": {"location": "Remote, US"},
                "descriptionPlain": "Build models.",
                "salaryRange": {"min": 40, "max": 60},
            },
            7,
            {"text": "No URL", "salaryDescriptionPlain": None, "descriptionPlain": "Pay $50 - $60 / hour"},
        ],
        ensure_ascii=False,
    )
    df = fd.ingest_lever(feed_frame(spark, [("acme-2", "lever", 200, body), ("named", "lever", 200, body)]), boards(spark))
    rows = {(r.feed_id, r.pos): r for r in df.collect()}
    assert sorted(rows) == [(0, 0), (0, 2), (1, 0), (1, 2)]
    first = rows[(0, 0)]
    assert first.title == "ML Intern & Student"
    assert first.company == "Acme 2"
    assert first.location == "Remote, US"
    assert first.salary == '{"min": 40, "max": 60}'
    assert first.description == "ML Intern & Student Build models. Remote, US"
    assert rows[(1, 0)].company == "Named Co"
    assert rows[(0, 2)].job_url == "" and rows[(0, 2)].salary == "$50 - $60 / hour"


def test_greenhouse_metadata_is_folded_into_description(spark):
    body = json.dumps(
        {
            "jobs": [
                {
                    "title": "Intern",
                    "absolute_url": "https://job-boards.greenhouse.test/x/jobs/1",
                    "company_name": "X",
                    "location": {"name": "Berlin"},
                    "content": "&lt;p&gt;Pay $10.&lt;/p&gt;",
                    "metadata": [{"id": 1, "name": "Skills", "value": ["python", "sql"]}, {"id": 2, "name": "T", "value": None}, "junk"],
                }
            ],
            "meta": {"total": 1},
        }
    )
    row = fd.ingest_greenhouse(feed_frame(spark, [("x", "greenhouse", 200, body)])).first()
    assert row.description == 'Intern Berlin Pay $10. 1 Skills ["python", "sql"] 2 T'
    assert row.salary == "$10."
    assert row.location == "Berlin" and row.company == "X"


def test_escaped_and_raw_unicode_give_the_same_text(spark):
    job = {"text": "Ingénieur ML", "hostedUrl": "https://jobs.lever.test/a/1"}
    raw = json.dumps([job], ensure_ascii=False)
    escaped = json.dumps([job], ensure_ascii=True)
    df = fd.ingest_lever(feed_frame(spark, [("a", "lever", 200, raw), ("a", "lever", 200, escaped)]), boards(spark))
    assert {r.title for r in df.collect()} == {"Ingénieur ML"}


def test_prefilter_keeps_positive_http_rows(spark, small):
    cands = jobs.prefilter_candidates(spark, small).collect()
    assert cands and all(r.pre_score > 0 and r.job_url.startswith("http") for r in cands)


def test_top_candidates_are_ranked_per_source(spark, small):
    rows = jobs.top_candidates(spark, small).collect()
    for source in {r.source for r in rows}:
        ranked = sorted((r for r in rows if r.source == source), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        keys = [(-r.pre_score, r.feed_id, r.pos) for r in ranked]
        assert keys == sorted(keys) and len(ranked) <= 10


def test_feed_texts_stay_as_written_and_only_valid_json_counts(spark):
    job = '{"text": "A", "text": "B", "salaryRange": {"min":40.50,"max":60}, "descriptionPlain": 1.0}'
    meta = '[{"value_type": "x", "name": null, "value": ["a", "b"], "id": 7}, 5]'
    rows = [
        ("a", "lever", 200, f"\n [{job}] \n"),
        ("a", "lever", 200, f"[{job}] x [1]"),
        ("a", "greenhouse", 200, f'{{"jobs": [{{"title": "T", "metadata": {meta}}}]}}\n'),
        ("a", "lever", 200, "[" * 200_000),
    ]
    feeds = feed_frame(spark, rows)
    lever = fd.ingest_lever(feeds, boards(spark)).collect()
    assert [(r.feed_id, r.title, r.salary, r.description) for r in lever] == [(0, "B", '{"min":40.50,"max":60}', "B 1.0")]
    assert fd.ingest_greenhouse(feeds).first().description == 'T x ["a", "b"] 7'
    assert {r.feed_id: r.reason for r in fd.quarantine(feeds).collect()} == {1: "invalid json", 3: "invalid json"}


def test_feed_larger_than_a_variant_is_read(spark):
    body = F.concat(F.lit('[{"text": "Intern"}, "'), F.repeat(F.lit("x"), F.col("id").cast("int") + (140 << 20)), F.lit('"]'))
    feeds = spark.range(1).select(
        F.col("id").alias("feed_id"), F.lit("a").alias("board_token"), F.lit("lever").alias("provider"), F.lit(200).alias("status"), body.alias("body")
    )
    assert [r.title for r in fd.ingest_lever(feeds, boards(spark)).collect()] == ["Intern"]


def test_each_body_is_parsed_once(spark, small, capsys):
    jobs.ingest_lever(spark, small).explain()
    assert capsys.readouterr().out.count("BatchEvalPython [_parsed(") == 1
