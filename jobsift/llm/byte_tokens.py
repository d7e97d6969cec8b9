"""Byte-level byte-pair encoding and decoding with the ``tiktoken`` library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm import arrow_text
from jobsift.session import ship_package

#: The split pattern that belongs to the rank files; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
#: No match of the split pattern goes from another character into white space, so a text can be cut here.
_SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text into pieces of about ``size`` characters that encode as the whole does."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _mapped(df: DataFrame, rank_path: str, convert, columns: str) -> DataFrame:
    """Run ``convert(encoding, slice)`` over slices of rows; executors get the rank file's content."""
    ship_package(df.sparkSession)
    with open(rank_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for rows in arrow_text.slices(batches, column="value"):
            yield convert(encoding, rows)

    return df.mapInArrow(run, arrow_text.keyed(df, columns))


def encode(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Special tokens are neither added nor recognised.  A null text counts as
    empty and has no ids, repeated rows are encoded each, and columns other than
    ``key`` and ``text`` are ignored.
    """

    def convert(encoding, rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = [
            b"".join(
                encoding.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes()
                for piece in pieces(text or "")
            )
            for text in rows.column("value").to_pylist()
        ]
        return pa.record_batch(
            [rows.column("key"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["key", "n_tokens", "ids"],
        )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("value"))
    return _mapped(rows, rank_path, convert, "n_tokens long, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, rank_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Bytes that packed token ids stand for: ``key``, ``n_tokens``, ``ids``, ``decoded``.

    The result is raw bytes, since ids may stop inside a character.  Null ids count as none.
    """

    def convert(encoding, rows: pa.RecordBatch) -> pa.RecordBatch:
        packed = [x or b"" for x in rows.column("value").to_pylist()]
        decoded = [encoding.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in packed]
        return pa.record_batch(
            [
                rows.column("key"),
                pa.array([len(x) // 4 for x in packed], pa.int64()),
                pa.array(packed, pa.binary()),
                pa.array(decoded, pa.binary()),
            ],
            ["key", "n_tokens", "ids", "decoded"],
        )

    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("value"))
    return _mapped(rows, rank_path, convert, "n_tokens long, ids binary, decoded binary").withColumnRenamed("key", key)
