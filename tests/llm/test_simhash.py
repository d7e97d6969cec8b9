import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobsift.llm import simhash, vantage_tree


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(x).encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def plain_groups(prints):
    """The least key that each fingerprint (by key) reaches over links of at most 3 bits."""
    group = {key: key for key in prints}
    while True:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            return group
        group = new


def test_odd_texts_match_plain_python(odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    groups = plain_groups(prints)
    got = simhash.group_by_fingerprint(odd_documents).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (key, f"{prints[key]:016x}", groups[key]) for key in texts
    )


def test_long_text_is_hashed_in_pieces_without_a_seam(monkeypatch):
    text = " ".join(f"w{i % 1000}" for i in range(5000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "_PIECE", 97)
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text).to_bytes(8, "big")


def crowded_prints(n):
    """Random fingerprints, many of them a few flipped bits away from one of a few."""
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    for i in range(0, n, 2):
        flips = np.uint64(sum({1 << int(bit) for bit in rng.integers(0, 64, rng.integers(1, 5))}))
        prints[i] = prints[rng.integers(0, 9) * 2 + 1] ^ flips
    return np.unique(prints)


def test_tree_finds_every_close_pair_once_over_all_shards():
    prints = crowded_prints(3000)
    tree, shards = vantage_tree.fit_tree(prints[::5], 4)
    assert shards > 8
    found = []
    for _, at, lives in vantage_tree.overlapped(tree, prints, 3):
        for left, right in vantage_tree.close_pairs(prints[at], lives, 3):
            found += {tuple(sorted(pair)) for pair in zip(at[left].tolist(), at[right].tolist(), strict=True)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    want = {(i, j) for i, j in zip(*(x.tolist() for x in np.nonzero(near)), strict=True) if i < j}
    assert set(found) == want
    assert len(want) > 100


def test_links_connect_what_is_close_however_many_shards(spark):
    prints = crowded_prints(2000)
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long")
    links = simhash.link_fingerprints(table, shard_prints=100).collect()
    group = np.arange(len(prints))
    place = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    simhash._merge(group, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    want = np.arange(len(prints))
    simhash._merge(want, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3))
    for x in (group, want):
        while not np.array_equal(x, x[x]):
            x[:] = x[x]
    assert np.array_equal(group, want)


@pytest.mark.parametrize("rows", [[], [(None, "a b c d"), (None, None), (3, "a b c d"), (3, "a b c d")]])
def test_missing_keys_and_empty_tables(spark, rows):
    got = simhash.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert got.count() == len(rows)
    assert got.where(F.col("doc_id") == 3).where("component_id <> 3").count() == 0
