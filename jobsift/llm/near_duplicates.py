"""Classes of near-duplicate texts by weighted five-word shingles.

Texts whose DartMinHash signatures agree in a whole band share a bucket.  In each
bucket every text is compared with the most popular one, the text that meets most
others over all bands, which in a family of edited copies is the one they stem
from.  Texts that turn out to differ from it go on with a next one, as long as each
settles at least half of the bucket.  Buckets whose texts are not of one class by then
mostly hold texts that share a template without being alike.  All their texts, also
those that were like a head, are compared with texts of other classes if they share one
of their rarest shingles, which similar texts always do and a template's shingles never are.
Links are confirmed on the whole texts, and linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import arrow_text
from jobsift.operators.components import connected_components
from jobsift.llm.dart_minhash import signatures
from jobsift.session import drop_scratch, scratch_table, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold shares a bucket with a probability of 0.999.
BANDS, BAND_SIZE = 40, 8
_SLICE = 1 << 20


def weighted_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash (salted by nothing but its words), count, and text."""
    data, offsets = arrow_text.joined(texts)
    starts, ends, text = arrow_text.words(data, offsets)
    hashes, text = arrow_text.shingles(arrow_text.RangeHasher(data)(starts, ends), text, SHINGLE_WORDS)
    if not len(hashes):
        return hashes, np.zeros(0), text
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
    return hashes[first], np.diff(np.r_[first, len(hashes)]).astype(float), text[first]


def similarities(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 1 for two texts without words."""
    n = len(left)
    hashes, counts, text = weighted_shingles([*left, *right])
    pair = text % n
    order = np.lexsort((hashes, pair))
    hashes, counts, pair = hashes[order], counts[order], pair[order]
    common = np.flatnonzero((hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])) if len(hashes) else np.zeros(0, np.int64)
    shared = np.bincount(pair[common], np.minimum(counts[common], counts[common + 1]), minlength=n)
    total = np.bincount(pair, counts, minlength=n)
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)


def _buckets(rows: DataFrame) -> DataFrame:
    """The bucket of every text in every band."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, limit=_SLICE):
            hashes, counts, text = weighted_shingles(arrow_text.utf8_texts(part.column("text")))
            marks = signatures(hashes, counts, text, part.num_rows, BANDS * BAND_SIZE)
            some = np.flatnonzero(np.isfinite(marks[:, 0]))
            bands = marks[some].view(np.uint64).reshape(len(some), BANDS, BAND_SIZE)
            bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
            for i in range(BAND_SIZE):
                bucket = arrow_text.mixed(bucket * np.uint64(3) + bands[:, :, i])
            doc = np.repeat(part.column("doc").to_numpy()[some], BANDS)
            yield pa.record_batch([pa.array(bucket.ravel().view(np.int64)), pa.array(doc)], ["bucket", "doc"])

    return rows.select("doc", "text").mapInArrow(place, "bucket long, doc long")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``doc``, ``head`` with whether their texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, limit=_SLICE):
            alike = similarities(*(arrow_text.utf8_texts(part.column(name)) for name in ("text", "other")))
            yield pa.record_batch(
                [part.column("doc"), part.column("head"), pa.array(alike >= similarity)], ["doc", "head", "alike"]
            )

    heads = texts.select(F.col("doc").alias("head"), F.col("text").alias("other"))
    return (
        pairs.join(texts, "doc")
        .join(heads, "head")
        .select("doc", "head", "text", "other")
        .mapInArrow(compare, "doc long, head long, alike boolean")
    )


def _rare_pairs(texts: DataFrame, similarity: float) -> tuple[DataFrame, str]:
    """Pairs ``doc``, ``head`` of texts that share a rare shingle, and the folder that holds them.

    All pairs that are similar enough are among them: with all shingles in one order,
    the rarest first, two similar texts have so many in common that the first common one
    is near the front of both.  It is nearest in the shorter text, and only those few
    shingles are looked up.  What comes before the first common one is in one text only,
    so pairs with too little left behind it are ruled out at once.  Texts that are in one
    ``component`` already are not paired.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, limit=_SLICE):
            hashes, counts, text = weighted_shingles(arrow_text.utf8_texts(part.column("text")))
            times = counts.astype(np.int64)  # each repeat of a shingle is one of its own
            again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            token = arrow_text.mixed(np.repeat(hashes, times) + arrow_text.mixed(again.astype(np.uint64)))
            text = np.repeat(text, times)
            size = np.bincount(text, minlength=part.num_rows)[text]
            columns = [pa.array(part.column("doc").to_numpy()[text]), pa.array(size), pa.array(token.view(np.int64))]
            yield pa.record_batch(columns, ["doc", "size", "token"])

    tokens = texts.select("doc", "text").mapInArrow(cut, "doc long, size long, token long")
    tokens, path = scratch_table(tokens, "near-tokens")
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (
        tokens.join(shared, "token")
        .groupBy("doc", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
        .join(texts.select("doc", "component"), "doc")
    )

    def front(share: float) -> DataFrame:
        # Shingles that no other text has come first, and are not in the list.
        n = F.size("tokens") - F.ceil(F.col("size") * share - 1e-6) + 1
        some = F.slice("tokens", 1, F.greatest(n, F.lit(0)).cast("int"))
        rest = F.col("size") - F.size("tokens")
        placed = ordered.select("doc", "component", "size", rest.alias("alone"), F.posexplode(some.getField("token")).alias("pos", "token"))
        return placed.select("doc", "component", "size", (F.col("size") - F.col("alone") - F.col("pos")).alias("left"), "token")

    short = front(2 * similarity / (1 + similarity))
    long = front(similarity).select("token", *(F.col(c).alias("head" if c == "doc" else f"head_{c}") for c in ("doc", "component", "size", "left")))
    enough = similarity / (1 + similarity) * (F.col("size") + F.col("head_size")) - 1e-6
    fits = (F.least("left", "head_left") >= enough) & (F.struct("size", "doc") < F.struct("head_size", "head"))
    apart = F.col("component") != F.col("head_component")
    pairs, pairs_path = scratch_table(short.join(long, "token").where(fits & apart).select("doc", "head").distinct(), "near-rare-pairs")
    drop_scratch(texts.sparkSession, path)
    return pairs, pairs_path


def find_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Class of every document: ``key``, ``class_id`` (the least key in the class) and ``class_size``.

    Equal texts are always of one class; a null text counts as empty.  Texts
    under five words have one shingle, of all their words.  Repeated rows count
    each, and further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[key].alias("key"), whole.alias("text"), F.xxhash64(whole, F.octet_length(whole)).alias("doc")
    )
    placed, placed_path = scratch_table(_buckets(rows), "near-buckets")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc").alias("low"), F.max("doc").alias("high"))
    members = placed.join(shared.where("low <> high").select("bucket", "n"), "bucket").groupBy("bucket", "doc").agg(F.max("n").alias("n"))
    members, members_path = scratch_table(members, "near-members")
    met = members.groupBy("doc").agg(F.sum("n").alias("met"))
    # One order of all texts: how many others they meet, then their hash.
    ranked = members.join(met, "doc").select("bucket", "doc", F.shiftleft("met", 16).bitwiseOR(F.col("doc").bitwiseAND(0xFFFF)).alias("rank"))

    one_each = rows.groupBy("doc").agg(F.min(F.xxhash64("key")).alias("first")).join(met.select("doc"), "doc")
    texts = rows.withColumn("first", F.xxhash64("key")).join(one_each, ["doc", "first"]).select("doc", "text")
    texts, texts_path = scratch_table(texts, "near-texts")

    paths = [placed_path, members_path, texts_path]
    links = []
    while not links or not ranked.isEmpty():
        heads = ranked.groupBy("bucket").agg(F.max_by("doc", "rank").alias("head"))
        headed, path = scratch_table(ranked.join(heads, "bucket").where("doc <> head"), "near-headed")
        judged, judged_path = scratch_table(_confirmed(headed.select("doc", "head").distinct(), texts, similarity), "near-judged")
        links.append(judged.where("alike"))
        compared = headed.join(judged, ["doc", "head"])
        unlike = F.count_if(~F.col("alike"))
        crowded = compared.groupBy("bucket").agg((2 * unlike <= F.count("*")).alias("settling"), unlike.alias("n")).where("n > 1")
        left, left_path = scratch_table(
            compared.where("not alike").join(crowded, "bucket").select("bucket", "doc", "rank", "settling"), "near-left"
        )
        paths += [path, judged_path, left_path]
        ranked = left.where("settling").drop("settling")
    classes = connected_components(reduce(DataFrame.union, links).select(F.col("doc").alias("a"), F.col("head").alias("b")))
    placed = members.join(classes.withColumnRenamed("node", "doc"), "doc", "left").select("bucket", "doc", F.coalesce("component", "doc").alias("component"))
    # Two texts alone in a bucket have been compared.
    apart = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    placed, placed_path = scratch_table(
        placed.join(apart.where("n > 2 and low <> high").select("bucket"), "bucket").select("doc", "component").distinct(), "near-rest"
    )
    paths.append(placed_path)
    if not placed.isEmpty():
        pairs, path = _rare_pairs(texts.join(placed, "doc"), similarity)
        judged, judged_path = scratch_table(_confirmed(pairs, texts, similarity), "near-judged")
        paths += [path, judged_path]
        ends = [placed.select(F.col("doc").alias(end), F.col("component").alias(name)) for end, name in (("doc", "a"), ("head", "b"))]
        merged = connected_components(judged.where("alike").join(ends[0], "doc").join(ends[1], "head").select("a", "b"))
        merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
        # Texts without a link so far stand for themselves.
        classes = classes.union(merged.select("component", "component")).distinct()
        classes = classes.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    for path in paths:
        drop_scratch(spark, path)

    named = rows.select("key", "doc").join(classes.withColumnRenamed("node", "doc"), "doc", "left")
    named = named.select("key", F.coalesce("component", "doc").alias("component"))
    sizes = named.groupBy("component").agg(F.min("key").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(sizes, "component").select(F.col("key").alias(key), "class_id", "class_size")
