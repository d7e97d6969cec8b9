"""Documents that leak benchmark passages, word for word or paraphrased.

Benchmark passages and windows of documents are TF-IDF vectors over the words of
the benchmark.  A randomised singular value decomposition of the passages gives a
latent space, in which each window is measured along all passages; passages longer than
a window are cut into overlapping parts for that.  Pairs with enough in common are checked on the words of the whole passage: by the longest common subsequence
and by whether the document also holds the passage's answer, its last words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import arrow_text
from jobsift.session import ship_package

#: Dimensions of the latent space, and further ones that the decomposition samples.
RANK, EXTRA = 128, 16
#: Words of half a window; windows overlap by half.
HALF_WINDOW = 24
#: Share of a part's own length in latent space that a window must have in common with it.
MIN_COVERED = 0.4
#: Shares of a passage's words in the common subsequence: enough alone, and enough with the answer.
VERBATIM, PARAPHRASED = 0.7, 0.5
ANSWER_WORDS = 6
#: The benchmark is held by every task; larger ones are to be searched in parts.
MAX_BENCHMARK_BYTES = 64 << 20

_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256)
)


@dataclass(frozen=True)
class Benchmark:
    """Parts of passages in latent space, and what it takes to bring documents there."""

    ids: list
    words: list[np.ndarray]  # hashes of the words of each passage
    vocabulary: np.ndarray  # sorted hashes
    axes: np.ndarray  # weight times latent vector of each word
    places: np.ndarray  # latent unit vector of each part
    sizes: np.ndarray  # length of each part's vector before that
    passages: np.ndarray  # number of the passage that each part is of


def _plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in lower case and without ASCII punctuation, and the text of each."""
    data, offsets = arrow_text.joined([x.translate(_PLAIN) for x in texts])
    starts, ends, text = arrow_text.words(data, offsets)
    return arrow_text.RangeHasher(data)(starts, ends), text


def _parts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a window's length that overlap by half: the word and part of each pair of them, and each part's text."""
    texts, first, own, lengths = np.unique(text, return_index=True, return_inverse=True, return_counts=True)
    half = (np.arange(len(text)) - first[own]) // HALF_WINDOW
    n_parts = np.maximum(-(-lengths // HALF_WINDOW) - 1, 1)
    base = np.cumsum(n_parts) - n_parts
    opens, closes = np.flatnonzero(half < n_parts[own]), np.flatnonzero(half > 0)
    word = np.r_[opens, closes]
    part = np.r_[(base[own] + half)[opens], (base[own] + half)[closes] - 1]
    order = np.argsort(part, kind="stable")
    return word[order], part[order], np.repeat(texts, n_parts)


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that the vocabulary has, and their numbers there."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == hashes)
    return found, at[found]


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How many documents have each word of the vocabulary, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(len(vocabulary), np.int64)
        for part in arrow_text.slices(batches):
            hashes, text = _plain_words(arrow_text.utf8_texts(part.column("text")))
            found, word = _known(hashes, vocabulary)
            pairs = np.sort(text[found] * len(vocabulary) + word)
            total += np.bincount(pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]] % len(vocabulary), minlength=len(total))
            n += part.num_rows
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.r_[-1, some]), pa.array(np.r_[n, total[some]])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    got = dict(map(tuple, counts.collect()))  # a row for each word of the benchmark at most
    return np.array([got.get(i, 0) for i in range(len(vocabulary))]), got.get(-1, 0)


def _gram_product(passages: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times the basis, for the matrix A of the unit TF-IDF vectors of all parts; each task adds up its passages."""
    sent = passages.sparkSession.sparkContext.broadcast((vocabulary, weights, basis))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, basis = sent.value
        total = np.zeros_like(basis)
        for part in arrow_text.slices(batches):
            for rows in _passage_vectors(arrow_text.utf8_texts(part.column("text")), vocabulary, weights):
                total += rows.T @ (rows @ basis)
        some = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(some), pa.array(list(total[some]), pa.list_(pa.float64()))], ["word", "sums"])

    out = np.zeros_like(basis)
    for word, sums in passages.select("text").mapInArrow(multiply, "word long, sums array<double>").toLocalIterator():
        out[word] += sums
    return out


def _passage_vectors(texts: list[bytes], vocabulary: np.ndarray, weights: np.ndarray, block: int = 256) -> Iterator[np.ndarray]:
    hashes, text = _plain_words(texts)
    place, part, _ = _parts(text)
    for at in range(0, part[-1] + 1 if len(part) else 0, block):
        own = slice(*np.searchsorted(part, [at, at + block]))
        found, word = _known(hashes[place[own]], vocabulary)
        rows = np.bincount((part[own][found] - at) * len(vocabulary) + word, weights[word], block * len(vocabulary))
        rows = rows.reshape(block, -1)
        yield rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_benchmark(benchmark: DataFrame, docs: DataFrame, key: str = "item_id") -> Benchmark | None:
    """Latent space of the benchmark's passages (``key``, ``text``), with word weights from all documents.

    Passages without words are left out; without any, the result is None.
    """
    ship_package(benchmark.sparkSession)
    passages = benchmark.select(benchmark[key].alias("key"), "text").dropna()
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search parts of {MAX_BENCHMARK_BYTES} bytes at most")
    rows = sorted(passages.collect())
    texts = [r.text.encode() for r in rows]
    hashes, text = _plain_words(texts)
    if not len(hashes):
        return None
    vocabulary = np.unique(hashes)
    counts, n = _document_counts(docs, vocabulary)
    # Words of a passage that most documents leak are common words, so these keep some weight.
    weights = np.log((1 + n) / (1 + counts)) + 1

    size = min(RANK + EXTRA, len(vocabulary))
    basis = np.random.default_rng(11).standard_normal((len(vocabulary), size))
    for _ in range(2):
        basis = np.linalg.qr(_gram_product(passages, vocabulary, weights, basis))[0]
    _, turn = np.linalg.eigh(basis.T @ _gram_product(passages, vocabulary, weights, basis))
    axes = basis @ turn[:, ::-1][:, :RANK]
    place, part, owner = _parts(text)
    places = np.zeros((len(owner), axes.shape[1]))
    np.add.at(places, part, (axes * weights[:, None])[np.searchsorted(vocabulary, hashes[place])])
    sizes = np.linalg.norm(places, axis=1)
    places /= np.maximum(sizes, 1e-12)[:, None]
    some = np.unique(text)
    return Benchmark(
        [rows[i].key for i in some],
        [hashes[text == i] for i in some],
        vocabulary,
        (axes * weights[:, None]).astype(np.float32),
        places.astype(np.float32),
        sizes.astype(np.float32),
        np.searchsorted(some, owner),
    )


def common_subsequence(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of the passage."""
    where: dict[int, int] = {}
    for i, word in enumerate(passage):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in words:
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return len(passage) - row.bit_count()


def _leaks(bench: Benchmark, texts: list[bytes]) -> list[tuple[int, int, float]]:
    """Text, passage and common share of every leak."""
    hashes, text = _plain_words(texts)
    found, word = _known(hashes, bench.vocabulary)
    useful = bench.axes.any(1)[word]
    found, word = found[useful], word[useful]
    if not len(found):
        return []
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    blocks = -(-np.diff(first) // HALF_WINDOW)
    base = np.cumsum(blocks) - blocks
    block = base[text[found]] + (found - first[text[found]]) // HALF_WINDOW
    heads = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    n_words = np.diff(np.r_[heads, len(word)])
    halves = bench.axes[word[heads]]
    for i in range(1, n_words.max()):  # no half window has more words than HALF_WINDOW
        more = np.flatnonzero(n_words > i)
        halves[more] += bench.axes[word[heads[more] + i]]
    block, owner = block[heads], text[found[heads]]
    joined = np.flatnonzero((block[1:] == block[:-1] + 1) & (owner[1:] == owner[:-1]))
    sums = halves.copy()
    sums[joined] += halves[joined + 1]
    best: dict[tuple[int, int], float] = {}
    for at in range(0, len(sums), 8192):
        common = sums[at : at + 8192] @ bench.places.T
        close = common >= MIN_COVERED * bench.sizes
        window, part = np.nonzero(close & (common > 0))
        for i, item in np.unique(np.column_stack([window, bench.passages[part]]), axis=0).tolist():
            own, passage = int(owner[at + i]), bench.words[item]
            if best.get((own, item)) == 1:
                continue
            start = first[own] + (block[at + i] - base[own]) * HALF_WINDOW
            near = hashes[max(first[own], start - len(passage)) : min(first[own + 1], start + 2 * HALF_WINDOW + len(passage))]
            # Only the stretch where the passage's words are densest counts, not words from far apart.
            hits = np.cumsum(np.r_[0, np.isin(near, passage)])
            span = min(len(near), len(passage) + len(passage) // 4 + 2)
            begin = int(np.argmax(hits[span:] - hits[: len(hits) - span]))
            if hits[begin + span] - hits[begin] < PARAPHRASED * len(passage):
                continue
            words, wanted = near[begin : begin + span].tolist(), passage.tolist()
            share = common_subsequence(wanted, words) / len(wanted)
            answer = wanted[-ANSWER_WORDS:]
            if share >= VERBATIM or share >= PARAPHRASED and common_subsequence(answer, words) == len(answer):
                best[own, item] = max(share, best.get((own, item), 0))
    return [(own, item, share) for (own, item), share in sorted(best.items())]


def find_leaks(docs: DataFrame, bench: Benchmark | None, key: str = "doc_id", text: str | None = "text") -> DataFrame:
    """Passages that each whole document leaks: ``key``, ``leaked``, ``items`` (their ids) and ``share``.

    ``share`` is the largest share of a passage's words found in order, 0 without
    a leak.  Null and empty texts leak nothing, repeated rows are searched each, and
    further columns are ignored.  If ``text`` is None, the texts are the field ``text`` of the key.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(bench)  # within MAX_BENCHMARK_BYTES and its latent space

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches):
            items: list[list] = [[] for _ in range(part.num_rows)]
            shares = np.zeros(part.num_rows)
            if sent.value:
                for own, item, share in _leaks(sent.value, arrow_text.utf8_texts(arrow_text.text_of(part))):
                    items[own].append(sent.value.ids[item])
                    shares[own] = max(share, shares[own])
            leaked = pa.array([bool(x) for x in items])
            yield pa.record_batch(
                [part.column("key"), leaked, pa.array(items, pa.list_(pa.int64())), pa.array(shares)],
                ["key", "leaked", "items", "share"],
            )

    rows = arrow_text.key_and_text(docs, key, text)
    columns = "leaked boolean, items array<long>, share double"
    return rows.mapInArrow(search, arrow_text.keyed(rows, columns)).withColumnRenamed("key", key)
