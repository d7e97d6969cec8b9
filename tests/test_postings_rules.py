"""Cleaning, keys, salaries, scoring, tags and summaries on small hand-made postings."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from jobsift import jobs
from jobsift import config
from jobsift.operators import normalize as nz
from jobsift.operators import scoring as sc

SCHEMA = "seq long, title string, company string, location string, salary string, description string, source string, job_url string"


def frame(spark, rows):
    full = [(i + 1, *r) + (None,) * (7 - len(r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def one(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_clean_decodes_once_strips_tags_and_collapses_unicode_space(spark):
    texts = [
        "&lt;b&gt;x",
        "&amp;lt;b&amp;gt;x",
        "a < b and c > d",
        "<>",
        "x 　y\u0085z\x0b\x1cw",
        "caf&eacute; &copy &#x41;&#66;",
        None,
    ]
    df = nz.clean_corpus(frame(spark, [(t,) for t in texts]))
    assert one(df, "title") == ["x", "&lt;b&gt;x", "a d", "<>", "x y z w", "café © AB", ""]
    assert one(df, "job_url") == [""] * len(texts)


def test_clean_agrees_with_python_html_decoder(spark):
    # Made-up strings that exercise named, legacy, numeric and invalid references.
    texts = ["&notit; &notin; &AMP &amp;amp; &#0; &#x110000; &bogus; &lt&gt"]
    df = nz.clean_corpus(frame(spark, [(t,) for t in texts]))
    want = re.sub(r"\s+", " ", re.sub(r"<[^>]+>", " ", html.unescape(texts[0]))).strip()
    assert one(df, "title") == [want]


def test_explode_lines_splits_on_every_line_boundary(spark):
    desc = "a\r\nb\rc\x0bd\x0ce\x1cf\x85g h i\n\n  \n&lt;j&gt;"
    df = nz.explode_lines(frame(spark, [("t", "", "", "", desc), ("t", "", "", "", None), ("t", "", "", "", "x\nx")]))
    rows = [(r.seq, r.line_no, r.line) for r in df.orderBy("seq", "line_no").collect()]
    assert rows[:9] == [(1, i, c) for i, c in enumerate("abcdefghi")]
    # '&lt;j&gt;' decodes to a tag, which cleaning then removes: no line.
    assert rows[9:] == [(3, 0, "x"), (3, 1, "x")]


def test_entity_keys_examples(spark):
    rows = [
        ("T", "Acme, Inc.", "Remote - US"),
        ("T", "Co-op Labs LLC", "Remote, US"),
        ("T", "A Corp, B", ""),
        (None, None, None),
        ("ÉCOLE Co.", "Éco Ltd.", "x"),
    ]
    df = nz.entity_keys(frame(spark, rows))
    assert one(df, "norm_company") == ["acme", "op labs", "a , b", "", "éco"]
    assert one(df, "norm_location") == ["remote us", "remote us", "", "", "x"]
    assert one(df, "entity_key")[3] == "||"
    assert one(df, "norm_title")[4] == "école co."


def test_extract_salaries_examples(spark):
    descs = ["$120k", "Pay $50.", "$40–$60/hour", "$40 - $60 / HOUR", "none", None, "x $1,000 -$2 /yr y"]
    df = nz.extract_salaries(frame(spark, [("t", "", "", "", d) for d in descs]))
    assert one(df, "salary_found") == ["$120", "$50.", "$40", "$40 - $60 / HOUR", "", "", "$1,000 -$2 /yr"]


def test_overlapping_terms_stack_and_raw_substrings_count(spark):
    df = sc.score_lexicon(frame(spark, [("Internship", "", "", "", "")]))
    assert one(df, "campus_score") == [4]
    verdict = sc.classify_postings(frame(spark, [("Clerk", "", "", "", "International enrollment and storage.")]))
    row = verdict.first()
    assert row.accepted is True and row.match_score == 8
    assert row.match_reason == "ai_score=6, campus_score=2"  # llm in enrollment, rag in storage


def test_classify_reasons_and_negative_prefix(spark):
    rows = [
        ("Machine Learning Intern", "", "", "", "Build LLM models with PyTorch."),
        ("Senior Backend Engineer", "", "", "", "Work on servers."),
        ("Engineering Manager", "", "", "", "Machine learning team, intern mentoring."),
        ("Chef", "", "", "", "Cook."),
    ]
    got = [(r.accepted, r.match_score, r.match_reason) for r in sc.classify_postings(frame(spark, rows)).orderBy("seq").collect()]
    assert got[0] == (True, 14, "ai_score=8, campus_score=2, title_ai_bonus=2, title_campus_bonus=2")
    assert got[1] == (False, -7, "rejected due to negative role signals: negative_score=7")
    assert got[2][0] is False and got[2][2].startswith("rejected due to negative role signals: ")
    assert got[3] == (False, 0, "no strong signal found")


def test_rejection_log_is_the_complement_of_accepted(spark):
    rows = [("ML Intern", "Acme", "", "", "machine learning intern llm"), ("Chef", None, "", "", "")]
    df = frame(spark, rows)
    log = sc.rejection_log(sc.with_verdict(df)).collect()
    assert [(r.seq, r.company, r.reason) for r in log] == [(2, "", "no strong signal found")]


def test_tags_sorted_by_code_point_and_never_null(spark):
    rows = [("t", "", "", "", "Python, SQL, PyTorch and image ranking"), ("t", "", "", "", None)]
    df = sc.tag_skills(frame(spark, rows))
    assert one(df, "tech_tags") == [["CV", "DL", "Data", "Python", "Recommendation"], []]


def test_summary_lines_sentences_and_fallback(spark):
    rows = [
        ("t", "", "", "", 'Hello. <a class="python">Apply</a> now.'),
        ("t", "", "", "", "Intro\nExperience with SQL\nfoo\nKnowledge of NLP\nPython\nmore python"),
        ("t", "", "", "", "x" * 400),
        ("t", "", "", "", None),
    ]
    df = sc.summarize_requirements(frame(spark, rows))
    got = one(df, "requirements")
    assert got[0] == "Apply now."
    assert got[1] == "Experience with SQL Knowledge of NLP Python"
    assert got[2] == "x" * config.MAX_SUMMARY_CHARS
    assert got[3] == ""


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rules_ignore_partitioning(spark, small, partitions):
    from jobsift.sources.tables import postings

    base = sc.classify_postings(postings(spark, small))
    again = sc.classify_postings(postings(spark, small).repartition(partitions, F.rand(7)))
    assert sorted(base.collect()) == sorted(again.collect())


def test_cleaning_text_needs_neither_pandas_nor_arrow(spark, small, capsys):
    # Each step that decodes entities has a worker of its own, so they have to be small.
    jobs.dedupe_best(spark, small).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
