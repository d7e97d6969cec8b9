"""Report jobs against plain-Python counts, and approximate reports against their error bounds."""

from __future__ import annotations

import math
import pytest


def as_rows(df) -> set:
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def grams(text, k=3):
    return {text[i:i + k] for i in range(max(len(text) - k + 1, 1))}


def test_texts_are_compared_by_their_hashed_shingles(spark):
    """Made-up shingle hashes: one pair is alike, one differs in size alone, one in content."""
    from jobsift.operators import similarity as sm

    texts = [(1, list(range(10))), (2, list(range(9))), (3, list(range(5))), (4, list(range(20, 30)))]
    stored = spark.createDataFrame(texts, "id long, shingles array<long>")
    buckets = spark.createDataFrame([(i, 7) for i, _ in texts], "id long, bucket long")
    assert as_rows(sm._links(stored, buckets, 0.8)) == {(1, 2)}
