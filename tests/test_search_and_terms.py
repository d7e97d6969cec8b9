"""Word search over curated jobs and phrases typical of accepted postings, against plain-Python versions."""

from __future__ import annotations

import random
from collections import Counter
from math import log
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from jobsift import config
from jobsift.operators import phrases as ph


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def ranked(df):
    return sorted(tuple(r) for r in df.collect())


def terms_py(judged, top=100):
    """``judged``: (accepted, words)."""
    totals, counts = Counter(a for a, _ in judged), {True: Counter(), False: Counter()}
    for accepted, w in judged:
        counts[accepted].update({" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)})
    yes, no, known = totals[True], totals[False], [t for lexicon in config.LEXICONS.values() for t in lexicon]
    out = []
    for phrase, a in counts[True].items() if yes and no else ():
        r = counts[False][phrase]
        if a * no > r * yes and not any(t in phrase or phrase in t for t in known):
            held, total = a + r, yes + no
            cells = [(a, held * yes), (r, held * no), (yes - a, (total - held) * yes), (no - r, (total - held) * no)]
            out.append((-round(2 * sum(n * log(n * total / e) for n, e in cells if n), 6), phrase, a, r))
    return [(phrase, a, r, pytest.approx(-s, abs=2e-6)) for s, phrase, a, r in sorted(out)[:top]]


def test_emerging_terms_of_one_verdict_only(spark):
    """Made-up word lists: without both verdicts nothing stands out; short lists have short phrases only."""
    rows = [(True, ["rust", "wasm"]), (True, []), (False, ["rust"]), (False, ["cobol"]), (True, ["wasm", "wasm", "rust", "wasm"])]
    df = spark.createDataFrame(rows, "accepted boolean, words array<string>")
    assert [tuple(r) for r in ph.emerging_terms(df, top=3).collect()] == terms_py(rows, 3)
    assert ph.emerging_terms(df.where("accepted")).collect() == []


def test_scores_of_phrases_in_very_many_postings(spark):
    """The products of such counts don't fit into 32 bits."""
    score = ph.log_likelihood_ratio(F.col("accepted"), F.lit(0), 60_000, 70_000)
    got = spark.createDataFrame([(50_000,)], "accepted long").select(score).first()[0]
    cells = [(50_000, 50_000 * 60_000), (10_000, 80_000 * 60_000), (70_000, 80_000 * 70_000)]
    assert got == pytest.approx(2 * sum(n * log(n * 130_000 / e) for n, e in cells))
