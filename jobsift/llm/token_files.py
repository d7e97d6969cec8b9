"""Files of packed token ids in document order, and their reader.

The files are Parquet, so that Spark's commit protocol guards them.  A row is a
block of whole documents: their keys and token counts, the packed ids
(see ``word_packing``) and the word offset of each frame.  ``part`` and
``block`` give the order of the blocks; ``first`` counts the ids of the same
part before a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm import arrow_text, word_packing
from jobsift.llm.word_tokens import id_encoder
from jobsift.session import ship_package

#: Text per block of a file.
BLOCK_BYTES = 4 << 20
_FILE_COLUMNS = "part int, block int, first long, keys array<long>, counts array<long>, frames array<long>, words binary"


def _joined_ids(values: list[bytes], word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of an encoder's texts in a row, and where those of each text end."""
    sizes = np.array([len(x) // 4 for x in values], np.int64)
    own = np.cumsum(sizes) - sizes  # where the ids of each different word begin
    count = sizes[word]
    before = np.r_[0, np.cumsum(count)]
    at = np.repeat(own[word] - before[:-1], count) + np.arange(before[-1])
    return np.frombuffer(b"".join(values), "<u4")[at], before[offsets[1:]]


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending order of ``key``.

    ``key`` is an integer column; null keys come first, and rows with equal keys
    follow the order of their texts.  A null text counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a vocabulary file: a few MB

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = id_encoder(definition.value), 0
        part = TaskContext.get().partitionId()
        for block, rows in enumerate(arrow_text.slices(batches, limit=BLOCK_BYTES)):
            ids, ends = _joined_ids(*encoder(rows.column("text")))
            words, frames = word_packing.pack(np.insert(ids, ends, end_id))
            counts = np.diff(ends, prepend=0) + 1
            row = [part, block, first, rows.column("key").to_pylist(), counts, frames, words.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            yield pa.record_batch(
                [pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)],
                ["part", "block", "first", "keys", "counts", "frames", "words"],
            )
            first += int(counts.sum())

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(packed, _FILE_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of such files: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.schema(_FILE_COLUMNS).parquet(path)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counts = np.array(row["counts"].as_py(), np.int64)
                ends = np.cumsum(counts)
                words = np.frombuffer(row["words"].as_buffer(), "<u8")
                ids = word_packing.unpack(words, np.array(row["frames"].as_py(), np.int64), int(ends[-1])).astype("<u4")
                starts = ends - counts
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                before = row["first"].as_py() + row["before"].as_py()
                yield pa.record_batch(
                    [row["keys"].values, pa.array(starts + before), pa.array(counts), pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    # One row for each written file: a window over them stays small however large the files are.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(before, "part").mapInArrow(unpacked, "key long, start long, n_tokens long, ids_crc32 long")
