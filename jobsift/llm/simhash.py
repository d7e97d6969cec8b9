"""SimHash fingerprints of texts, and the groups that close fingerprints form.

Distinct fingerprints are dealt to shards by a vantage-point tree; each also visits the
later shards that its neighbourhood touches.  Within a shard a finer tree finds all
close pairs, and the shard returns one link per fingerprint to the group it found, never
the pairs themselves.  Groups that reach over shards are joined as connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import arrow_text, vantage_tree
from jobsift.operators.components import connected_components
from jobsift.session import drop_scratch, scratch_table, ship_package

SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 3
#: Distinct fingerprints that live in a shard, about; and those that the tree of shards is fitted on, at most.
SHARD_PRINTS, SAMPLED_PRINTS = 1 << 15, 1 << 14
_PIECE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in pieces; each piece but the first begins with the last words of the one before."""
    start, before = 0, []
    while start < len(text):
        space = _SPACE.search(text, start + _PIECE)
        end = space.start() if space else len(text)
        words = before + text[start:end].split()
        yield words
        before, start = words[1 - SHINGLE_WORDS :], end


def fingerprint(text: bytes) -> bytes:
    """SimHash of the text's word shingles, most significant byte first; A-Z count as lower case.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, repeats
    included.  A text of fewer words has one shingle of them all; one without words gets zero.
    """
    from xxhash import xxh64_digest

    total, ones, rest = 0, np.zeros(64, np.int64), []
    for words in _word_pieces(text.lower()):
        rest = words
        windows = zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False)
        hashes = b"".join([xxh64_digest(b" ".join(window), SEED) for window in windows])
        total += len(hashes) // 8
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    if not total and rest:
        return xxh64_digest(b" ".join(rest), SEED)
    return np.packbits(2 * ones > total).tobytes()


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``print`` (the fingerprint as a signed 64-bit number) of every row. A null text has no words."""
    ship_package(docs.sparkSession)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            marks = b"".join(map(fingerprint, arrow_text.utf8_texts(part.column("text"))))
            yield pa.record_batch([part.column("key"), pa.array(np.frombuffer(marks, ">i8").astype(np.int64))], ["key", "print"])

    return rows.mapInArrow(mark, arrow_text.keyed(rows, "print long")).withColumnRenamed("key", key)


def _merge(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked members. ``group`` points from each member to a lower one of its group, or to itself."""

    def heads(members: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := group[members], members):
            members = up
        return members

    while len(left):
        left, right = heads(left), heads(right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, shard_prints: int = SHARD_PRINTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints ``print`` that differ in at most ``distance`` bits.

    The tree of shards is fitted on at most ``SAMPLED_PRINTS`` fingerprints.  It decides only where
    fingerprints meet, not which are linked.
    """
    ship_package(prints.sparkSession)
    depth = max(0, int(prints.count() - 1) // shard_prints).bit_length()
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLED_PRINTS if depth else 0).toPandas()
    tree, shards = vantage_tree.fit_tree(sample["print"].to_numpy(np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy()
            for shard, at, lives in vantage_tree.overlapped(tree, own.view(np.uint64), distance):
                columns = [pa.array(np.full(len(at), shard)), pa.array(own[at]), pa.array(lives)]
                yield pa.record_batch(columns, ["shard", "print", "lives"])

    def link(shard: pa.Table) -> pa.Table:
        own = shard.column("print").to_numpy()
        group = np.arange(len(own))
        for left, right in vantage_tree.close_pairs(own.view(np.uint64), shard.column("lives").to_numpy(), distance):
            _merge(group, left, right)
        linked = np.flatnonzero(group != np.arange(len(own)))
        return pa.table({"a": own[linked], "b": own[group[linked]]})

    dealt = prints.select("print").mapInArrow(deal, "shard long, print long, lives boolean")
    return dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(link, "a long, b long")


def group_by_fingerprint(docs: DataFrame, distance: int = DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    The component is the least key that is reached over links of at most ``distance`` differing
    bits; equal fingerprints are always linked, those of empty texts too.  Repeated rows
    stay, further columns are ignored, and null keys are left out of the least key.
    """
    spark = docs.sparkSession
    marked, marked_path = scratch_table(fingerprints(docs.select(docs[key].alias("key"), docs[text].alias("text")), "key"), "simhash-prints")
    distinct, distinct_path = scratch_table(marked.groupBy("print").agg(F.min("key").alias("first")), "simhash-distinct")
    links, links_path = scratch_table(link_fingerprints(distinct, distance), "simhash-links")
    groups = connected_components(links)
    named = distinct.join(groups, distinct["print"] == groups.node, "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found, found_path = scratch_table(named.join(least, "component").select("print", "component_id"), "simhash-groups")
    for path in (distinct_path, links_path):
        drop_scratch(spark, path)
    return marked.join(found, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
