import math
import re
from collections import Counter

import numpy as np

from jobsift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))


def plain_search(docs, queries, k=10):
    counted = [(key, plain_terms(text)) for key, text in docs]
    counted = [(key, x, x.total()) for key, x in counted if x]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    frequency = Counter(term for _, x, _ in counted for term in x)
    found = []
    for query, text in queries:
        scores = []
        for key, x, n in counted:
            m = 100 - 75 + (75 * n * n_docs) // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1))) * (10**9 * x[term] // (1000 * x[term] + 8 * m))
                for term, times in plain_terms(text).items()
                if x[term]
            )
            if score > 0:
                scores.append((-score, key))
        found += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


#: Made up for the tests: repeated terms, other scripts, signs, and a text without terms.
QUERIES = ["same text", "TEXT text twice", "café 12345", "\U0001f600 word", "--- ***", None, "word " * 5, "nowhere"]


def as_rows(found):
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect())


def test_odd_texts_match_plain_python(spark, odd_documents):
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    queries = list(enumerate(QUERIES))
    asked = spark.createDataFrame([(*x, "score") for x in queries], "item_id long, text string, rank string")
    want = plain_search(docs, queries)
    assert len(want) > 5
    assert as_rows(lexical_search.search(odd_documents, asked)) == want


def test_ties_over_many_tiles_and_blocks_of_queries(spark, monkeypatch):
    docs = [(i * 7 % 500, f"alpha beta{i % 3} gamma" + " delta" * (i % 5 == 0)) for i in range(500)]
    queries = [(i, f"alpha beta{i % 4} delta") for i in range(12)]
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(lexical_search, "_TILE_CELLS", 100)
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id long, text string"), k=7
    )
    assert as_rows(found) == plain_search(docs, queries, 7)


def test_terms_are_split_before_sums_lose_a_digit():
    weights = np.full((2, 5), 4e9)
    tiles = lexical_search._term_tiles(weights)
    assert len(tiles) == 3
    assert all(weights[:, some].sum(1).max() * 1_000_000 < 2**53 for some in tiles)
    assert sorted(i for some in tiles for i in range(5)[some]) == list(range(5))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(nothing, asked).collect() == []
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    assert lexical_search.search(docs, asked.where("item_id > 1")).collect() == []
    assert [r.doc_id for r in lexical_search.search(docs, asked).orderBy("rank").collect()] == [1, None]
