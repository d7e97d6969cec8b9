"""Removal of repeated passages against a brute-force search of all strings."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import repeated_passages
from jobsift.llm.suffix_order import order_strings


def brute_force(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and (not i or not gone[i - 1]))
        out.append((len(text), sum(gone), spans, bytes(c for c, x in zip(text, gone, strict=True) if not x)))
    return out


def passages(seed: int) -> list[str | None]:
    """Texts that share whole texts, passages of many lengths and periodic parts."""
    rng = random.Random(seed)
    stock = ["".join(rng.choices("abcdé \n", k=rng.choice([20, 39, 40, 41, 60, 200]))) for _ in range(12)]
    texts: list[str | None] = [None, "", "short", "ab" * 70, "ab" * 70 + "c", stock[0] * 3]
    for _ in range(60):
        parts = [rng.choice(stock) if rng.random() < 0.6 else "".join(rng.choices("abcdé ", k=rng.randrange(90))) for _ in range(5)]
        texts.append("".join(parts))
    return texts + texts[6:9] * 2


@pytest.mark.parametrize("large", [2_000, 2])
def test_equals_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", large)
    texts = passages(large)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, copies int")
    got = repeated_passages.remove_repeated(docs.repartition(5), length=40).collect()
    want = brute_force([(t or "").encode() for t in texts], 40)
    assert [tuple(r)[1:] for r in sorted(got)] == [(*w[:3], bytearray(w[3])) for w in want]


def test_no_documents(spark):
    assert repeated_passages.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.text("ab", min_size=30, max_size=400), st.integers(4, 30))
def test_strings_are_put_in_order(text, length):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(data) - length + 1)
    order, same = order_strings(data, starts, length)
    strings = [text[i : i + length] for i in order.tolist()]
    assert strings == sorted(strings)
    assert same.tolist() == [i > 0 and strings[i] == strings[i - 1] for i in range(len(strings))]
