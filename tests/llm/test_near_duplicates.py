"""Signatures and near-duplicate classes against exact similarities."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobsift.llm import dart_minhash, near_duplicates


def jaccard(a: str, b: str) -> float:
    def shingles(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    x, y = shingles(a), shingles(b)
    return (x & y).total() / (x | y).total()


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 40, dtype=np.uint64)
    weights = rng.uniform(0.2, 6, (2, 40))
    weights[1, 10:] = weights[0, 10:]
    marks = dart_minhash.signatures(
        np.tile(elements, 2), weights.ravel(), np.repeat([0, 1], 40), n=3, size=8192
    )
    exact = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((marks[0] == marks[1]).mean() - exact) < 0.02
    assert np.isinf(marks[2]).all() and np.isfinite(marks[:2]).all()


def texts() -> list[str | None]:
    """Made-up families: a text, copies with a few words changed, and texts that share only a passage."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    passage = " ".join(rng.choices(words, k=60))
    out: list[str | None] = [None, "", "one two", "one  two", "one two three", passage * 40]
    for size in (2, 3, 40):
        base = rng.choices(words, k=200)
        for _ in range(size):
            copy = base.copy()
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(200)] = rng.choice(words)
            out.append(" ".join(copy))
    return out + [passage + " " + " ".join(rng.choices(words, k=150)) for _ in range(40)] + out[6:8]


def test_classes_hold_all_similar_texts_and_no_others(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "doc") for i, t in enumerate(rows)], "doc_id long, text string, doc string")
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs.repartition(4)).collect()}
    plain = [t or "" for t in rows]
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if plain[i] == plain[j] or plain[i] and plain[j] and jaccard(plain[i], plain[j]) >= 0.8:
            low, high = sorted((root[i], root[j]))
            root = [low if x == high else x for x in root]
    assert {i: r.class_id for i, r in got.items()} == dict(enumerate(root))
    assert all(r.class_size == root.count(r.class_id) for r in got.values())


def test_similar_pairs_among_texts_of_one_template(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    template = rng.choices(words, k=174)
    rows = []
    for _ in range(300):  # made-up pairs: an own end of 26 words, and the same with the last words changed
        own = rng.choices(words, k=26)
        rows += [" ".join(template + own), " ".join(template + own[:13] + rng.choices(words, k=13))]
    assert jaccard(rows[0], rows[2]) < 0.8 < jaccard(rows[0], rows[1])
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs.repartition(4)).collect()}
    assert got == {i: i - i % 2 for i in range(len(rows))}


def test_copies_of_copies_far_from_the_most_popular_text(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    rows, root = [], []
    for _ in range(150):  # made-up families: copies of one text, and a text that is like one of these copies only
        base = rng.choices(words, k=100)
        family = [base, *([*base[:-1], rng.choice(words)] for _ in range(5))]
        family.append([*rng.choices(words, k=10), *family[-1][10:]])
        root += [len(rows)] * len(family)
        rows += [" ".join(x) for x in family]
    assert all(jaccard(rows[6], x) < 0.8 for x in rows[:5]) and jaccard(rows[5], rows[6]) > 0.8
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs.repartition(4)).collect()}
    assert got == dict(enumerate(root))


def test_similarities_are_exact():
    rows = [t for t in texts() if t]
    pairs = [(a, b) for a in rows[:12] for b in rows[:12]]
    got = near_duplicates.similarities(*([x.encode() for x in side] for side in zip(*pairs, strict=True)))
    assert got == pytest.approx([jaccard(a, b) for a, b in pairs])


def test_no_documents(spark):
    assert near_duplicates.find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
