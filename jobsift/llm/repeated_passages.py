"""Removal of passages that occur more than once in a corpus, to the byte.

Every string of ``length`` bytes picks an anchor: its leftmost run of
``ANCHOR_BYTES`` bytes with the least hash.  Equal strings pick equal anchors, so
only strings with a common anchor need comparing.  Neighbouring strings mostly
share their anchor and travel as one run.

Runs that recur as a whole are settled by counting.  The others of an anchor are
brought together as bytes and their strings are put in suffix order, where equal
strings are neighbours (see ``suffix_order``).  For anchors with very many
different runs, hashes of the strings are counted instead, so that no task has to
hold such a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import arrow_text
from jobsift.llm.suffix_order import order_strings
from jobsift.session import drop_scratch, materialize, scratch_table, ship_package

ANCHOR_BYTES = 128
#: Different runs of one anchor that one task may compare; beyond it strings are counted by hash.
GROUP_RUNS = 2_000
_SLICE = 2 << 20
_SPAN_BITS = 16


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def find_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: text, start, strings, anchor hash, hash of the whole run."""
    data, offsets = arrow_text.joined(texts)
    width = length - min(ANCHOR_BYTES, length // 2) + 1
    size = length - width + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hasher = arrow_text.RangeHasher(data)
    at = np.arange(len(data) - size + 1)
    hashes = hasher(at, at + size)
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)  # ties: the leftmost
    anchor = (_window_minimum(ranked, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = np.minimum(np.r_[first[1:], len(anchor)], np.maximum(offsets[text[first] + 1] - length + 1, 0))
    shape = ((anchor[first] - first) << _SPAN_BITS | (ends - first)).astype(np.uint64)
    whole = arrow_text.mixed(hasher(first, ends - 1 + length) + arrow_text.mixed(shape))
    return text[first], first - offsets[text[first]], ends - first, hashes[anchor[first]], whole


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _runs(rows: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, limit=_SLICE):
            text, start, n, anchor, whole = find_runs(arrow_text.utf8_texts(part.column("text")), length)
            doc = part.column("doc").to_numpy()[text]
            place = arrow_text.mixed(doc.view(np.uint64) + arrow_text.mixed(start.astype(np.uint64)))
            columns = [_signed(anchor), _signed(whole), _signed(place), pa.array(doc), pa.array(start << _SPAN_BITS | n)]
            yield pa.record_batch(columns, ["anchor", "run", "place", "doc", "span"])

    return rows.select("doc", "text").mapInArrow(find, "anchor long, run long, place long, doc long, span long")


def _cut_runs(asked: DataFrame, length: int) -> DataFrame:
    """Bytes of the runs that are asked for, from the texts they are in."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, limit=_SLICE):
            out: dict[str, list] = {name: [] for name in ("anchor", "doc", "span", "open", "large", "bytes")}
            texts = arrow_text.utf8_texts(part.column("text"))
            for doc, text, wanted in zip(part.column("doc").to_pylist(), texts, part.column("runs").to_pylist(), strict=True):
                for run in wanted:
                    start, n = run["span"] >> _SPAN_BITS, run["span"] & ((1 << _SPAN_BITS) - 1)
                    row = (run["anchor"], doc, run["span"], run["open"], run["large"], text[start : start + n - 1 + length])
                    for values, value in zip(out.values(), row, strict=True):
                        values.append(value)
            kinds = [*[pa.int64()] * 3, *[pa.bool_()] * 2, pa.binary()]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(out.values(), kinds, strict=True)], list(out))

    return asked.mapInArrow(cut, "anchor long, doc long, span long, open boolean, large boolean, bytes binary")


def _strings(part: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some runs; and of each string in them its offset there, its run, and its place in the run."""
    data, offsets = arrow_text.joined(part.column("bytes").to_pylist())
    n = part.column("span").to_numpy() & ((1 << _SPAN_BITS) - 1)
    run = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    return data, offsets[run] + within, run, within


def _spans(part: pa.RecordBatch | pa.Table, run: np.ndarray, within: np.ndarray) -> pa.RecordBatch:
    """Found strings as spans of neighbours."""
    new = np.r_[True, (run[1:] != run[:-1]) | (within[1:] != within[:-1] + 1)][: len(run)]
    first = np.flatnonzero(new)
    n = np.diff(np.r_[first, len(run)])
    run, within = run[first], within[first]
    start = (part.column("span").to_numpy()[run] >> _SPAN_BITS) + within
    return pa.record_batch([pa.array(part.column("doc").to_numpy()[run]), pa.array(start << _SPAN_BITS | n)], ["doc", "span"])


def _compare_runs(runs: DataFrame, length: int) -> DataFrame:
    """Spans of the strings in open runs that occur twice or more among the runs of their anchor."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        data, starts, run, within = _strings(table)
        order, same = order_strings(data, starts, length)
        twice = np.zeros(len(starts), bool)
        twice[order] = same | np.r_[same[1:], False]
        found = np.flatnonzero(twice & table.column("open").to_numpy()[run])
        return _spans(table, run[found], within[found])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_RUNS):
                held.append(batch.slice(at, GROUP_RUNS))
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if whole >= GROUP_RUNS:
                    yield judge(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield judge(pa.Table.from_batches(held))

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc long, span long")


def _count_strings(runs: DataFrame, length: int) -> DataFrame:
    """As ``_compare_runs``, by counting hashes of strings: nothing of an anchor has to be in one task."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_RUNS):
                part = batch.slice(at, GROUP_RUNS)
                data, starts, run, within = _strings(part)
                spans = (part.column("span").to_numpy()[run] >> _SPAN_BITS) + within << _SPAN_BITS | 1
                columns = [part.column("anchor").to_numpy()[run], part.column("doc").to_numpy()[run], spans]
                open_ = part.column("open").to_numpy(zero_copy_only=False)[run]
                strings = _signed(arrow_text.RangeHasher(data)(starts, starts + length)) if len(data) else pa.array([], pa.int64())
                yield pa.record_batch([*map(pa.array, columns), pa.array(open_), strings], ["anchor", "doc", "span", "open", "string"])

    strings = runs.mapInArrow(hashed, "anchor long, doc long, span long, open boolean, string long")
    twice = strings.groupBy("anchor", "string").count().where("count > 1")
    return strings.where("open").join(twice, ["anchor", "string"], "left_semi").select("doc", "span")


def remove_repeated(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the other bytes).  Texts are compared as UTF-8, strings
    never cross texts, and all are judged on the input.  A null text is empty;
    rows with equal texts are copies of each other, repeated rows too; further
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[key].alias("key"), whole.alias("text"), F.xxhash64(whole, F.octet_length(whole)).alias("doc")
    )
    copies = rows.groupBy("doc").agg(F.count("*").alias("copies"), F.min(F.xxhash64("key")).alias("first"))

    runs, runs_path = scratch_table(_runs(rows, length), "passage-runs")
    kinds = runs.groupBy("anchor", "run").agg(
        F.min_by("doc", "place").alias("doc"),
        F.min_by("span", "place").alias("span"),
        (F.min("place") == F.max("place")).alias("open"),
    )
    kinds, kinds_path = scratch_table(kinds, "passage-run-kinds")
    mixed = (
        kinds.groupBy("anchor")
        .agg(F.count("*").alias("kinds"), F.max("open").alias("any_open"))
        .where("kinds > 1 and any_open")
        .select("anchor", (F.col("kinds") > GROUP_RUNS).alias("large"))
    )
    asked = (
        kinds.join(mixed, "anchor")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "span", "open", "large")).alias("runs"))
        .join(copies, "doc")
    )
    # Of equal texts one serves.
    sources = rows.withColumn("first", F.xxhash64("key")).join(asked, ["doc", "first"]).select("doc", "text", "runs")
    bytes_, bytes_path = scratch_table(_cut_runs(sources, length), "passage-bytes")

    recurring = runs.join(kinds.where("not open"), ["anchor", "run"], "left_semi").select("doc", "span")
    found = (
        recurring.unionByName(_compare_runs(bytes_.where("not large"), length))
        .unionByName(_count_strings(bytes_.where("large"), length))
        .groupBy("doc")
        .agg(F.collect_set("span").alias("spans"))
    )
    found = materialize(found.join(copies, "doc", "full"), "passage-spans")
    for path in (runs_path, kinds_path, bytes_path):
        drop_scratch(spark, path)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            out = []
            texts, copied = arrow_text.utf8_texts(part.column("text")), part.column("copies").to_pylist()
            for value, n, spans in zip(texts, copied, part.column("spans"), strict=True):
                if n > 1 and len(value) >= length:
                    out.append((len(value), len(value), 1, b""))
                    continue
                spans = np.sort(spans.values.to_numpy()) if spans.is_valid else np.zeros(0, np.int64)
                starts = spans >> _SPAN_BITS
                ends = np.maximum.accumulate(starts + (spans & ((1 << _SPAN_BITS) - 1)) - 1 + length)
                apart = np.flatnonzero(starts[1:] > ends[:-1])
                starts, ends = starts[np.r_[0, apart + 1]] if len(spans) else starts, ends[np.r_[apart, -1]] if len(spans) else ends
                kept = b"".join(value[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), None], strict=True))
                out.append((len(value), len(value) - len(kept), len(starts), kept))
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.record_batch([part.column("key"), *arrays], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = arrow_text.keyed(rows, "n_bytes long, n_removed long, n_spans long, kept binary")
    judged = rows.join(found, "doc").select("key", "text", "copies", "spans")
    return judged.mapInArrow(remove, schema).withColumnRenamed("key", key)
