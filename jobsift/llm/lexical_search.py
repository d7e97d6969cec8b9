"""Best documents for each of many queries, by weighted terms in whole numbers.

One pass over the documents keeps their counts of the queries' terms; the counts give the
corpus statistics.  A second pass scores tiles of documents against all queries at once:
the matrix of query weights times the tile's dense matrix of term impacts.  Both hold
whole numbers in float64, and terms are split into tiles whose sums stay below 2**53, so the
products are exact in any order of summation.  Each task keeps the best of its tiles.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm import arrow_text
from jobsift.session import scratch_table, ship_package

BEST = 10
#: Queries, and bytes of their text, that are searched at once, about. Their weights go to every task.
BLOCK_QUERIES, BLOCK_BYTES = 512, 1 << 16
_TILE_CELLS = 1 << 21
_EXACT = 1 << 53
#: No term's share of a score exceeds its weight times this.
_MOST_IMPACT = 1_000_000
_NO_KEY = (1 << 63) - 1

_LETTERS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc``, its number of terms ``n``, and ``ids`` and ``times`` of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            sizes, ids, times = [], [], []
            for text in arrow_text.utf8_texts(part.column("text")):
                found = terms(text)
                sizes.append(len(found))
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                ids.append(list(known))
                times.append(list(known.values()))
            columns = [part.column("doc"), pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc", "n", "ids", "times"])

    return docs.mapInArrow(count, "doc long, n long, ids array<int>, times array<long>")


def _term_tiles(weights: np.ndarray) -> list[slice]:
    """Runs of terms over which no query's score can reach 2**53."""
    heaviest = weights.max(0, initial=0).astype(np.int64)
    tiles, start, total = [], 0, 0
    for term, weight in enumerate((heaviest * _MOST_IMPACT).tolist()):
        if total + weight >= _EXACT:
            tiles.append(slice(start, term))
            start, total = term, 0
        total += weight
    return [*tiles, slice(start, len(heaviest))]


def _best(scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores with their documents; of equal scores, those with the lowest documents."""
    order = np.lexsort((np.broadcast_to(docs, scores.shape), -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(np.broadcast_to(docs, scores.shape), order, 1)


def _score(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query (row of ``weights``) within each task: ``query``, ``doc``, ``score``."""
    tiles = _term_tiles(weights)
    width = max(1, _TILE_CELLS // max(weights.shape))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.zeros((len(weights), 0), np.int64)
        docs = np.zeros((len(weights), 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                part = batch.slice(start, width)
                column = part.column("ids")
                doc = np.repeat(np.arange(part.num_rows), np.diff(column.offsets.to_numpy()))
                term = column.flatten().to_numpy()
                times = part.column("times").flatten().to_numpy()
                length = 25 + 75 * part.column("n").to_numpy() * n_docs // n_terms
                impact = np.zeros((weights.shape[1], part.num_rows))
                impact[term, doc] = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                tile = sum((weights[:, some] @ impact[some]).astype(np.int64) for some in tiles)
                found = _best(tile, part.column("doc").to_numpy(), k)
                scores, docs = np.hstack((scores, found[0])), np.hstack((docs, found[1]))
                order = np.lexsort((docs, -scores), axis=-1)[:, :k]
                scores, docs = np.take_along_axis(scores, order, 1), np.take_along_axis(docs, order, 1)
        query, rank = np.nonzero(scores)
        yield pa.record_batch([pa.array(query), pa.array(docs[query, rank]), pa.array(scores[query, rank])], ["query", "doc", "score"])

    return counted.mapInArrow(rank, "query long, doc long, score long")


def _search_block(queries: list[tuple], docs: DataFrame, k: int) -> DataFrame:
    """The best documents for a block of queries (id, text), each of which has at least one term."""
    spark = docs.sparkSession
    wanted = [Counter(terms((text or "").encode())) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    counted, _ = scratch_table(_count_terms(docs, vocabulary), "search-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("ids").alias("id")).groupBy("id").count()
    frequency = dict(held.toPandas().itertuples(index=False))  # a row for each term of the block at most
    weights = np.zeros((len(queries), len(vocabulary)))
    for query, counts in enumerate(wanted):
        for term, times in counts.items():
            df = frequency.get(vocabulary[term], 0)
            weights[query, vocabulary[term]] = times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    best = _score(counted.where(F.size("ids") > 0), weights, n_docs, n_terms, k)
    ids = spark.createDataFrame([(i, query[0]) for i, query in enumerate(queries)], "query long, item long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item", "rank", "doc", "score")


def search(
    docs: DataFrame, queries: DataFrame, k: int = BEST, key: str = "doc_id", query_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query: ``query_key``, ``rank``, ``key``, ``score``.

    With N documents that have terms, L terms in all of them and n in one document, a term that
    df documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  Found tf times, it adds its
    weight times ``10**9 * tf // (1000 * tf + 8 * m)`` to the score, where ``m = 25 + 75 * n * N // L``.
    A term repeated in the query counts as often.  Equal scores are ranked by ascending key.

    Both keys are whole numbers.  A null text has no terms.  Every row is a document or a query of
    its own, repeated rows too; rows without a key rank last among equals.  Queries are searched in
    blocks (see ``BLOCK_QUERIES``), each in one pass over the documents.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(docs[key].cast("long"), F.lit(_NO_KEY)).alias("doc"), docs[text].alias("text"))
    asked = queries.select(queries[query_key].cast("long").alias("item"), queries[text].alias("text"))
    number, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(number // BLOCK_QUERIES, size // BLOCK_BYTES)
    found = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        some = [tuple(row) for row in some if terms((row["text"] or "").encode())]
        if some:
            found.append(_search_block(some, rows, k))
    if not found:
        found = [rows.sparkSession.createDataFrame([], "item long, rank int, doc long, score long")]
    return reduce(DataFrame.union, found).select(
        F.col("item").alias(query_key), "rank", F.nullif("doc", F.lit(_NO_KEY)).alias(key), "score"
    )
