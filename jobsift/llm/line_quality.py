"""Document quality by labelling each line as content or boilerplate.

A linear-chain conditional random field scores every line by its form and every
pair of neighbouring lines by how well their labels go together.  Viterbi
decoding finds the best labels of a whole document, and the share of its words
in content lines decides whether the document is kept.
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

SYMBOLS = b"#*$%&|<>"
#: Labelled documents that the field is fitted on, at most.
TRAINING_DOCUMENTS = 1_000
_STRETCH = 16
MIN_CONTENT_SHARE = 0.5
BOILERPLATE, CONTENT = 0, 1
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineField:
    """Weights of a fitted field: line features by label, and label pairs (before, after)."""

    features: np.ndarray
    pairs: np.ndarray


def _count_in(data: np.ndarray, members: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each range belong to a set of bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    places = np.flatnonzero(np.take(table, data))
    return np.searchsorted(places, ends) - np.searchsorted(places, starts)


def _recurring(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def _later(values: np.ndarray) -> np.ndarray:
    """Whether each value has occurred before."""
    later = np.ones(len(values), bool)
    later[np.unique(values, return_index=True)[1]] = False
    return later


def measure(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text; and of all lines with a word: features, words, and the text each is in."""
    data, offsets = arrow_text.joined(texts)
    n = len(texts)
    hasher = arrow_text.RangeHasher(data)
    starts, ends, text = arrow_text.words(data, offsets)
    salt = arrow_text.mixed(np.arange(max(n, len(starts)), dtype=np.uint64) + np.uint64(1))
    hashes = hasher(starts, ends)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~space & (data & 0xC0 != 0x80), out=chars[1:])

    a, b, line_text, line_words = arrow_text.lines(data, offsets, starts)
    later = _later(hasher(a, b) ^ salt[line_text])

    def in_repeated_windows(within: np.ndarray) -> np.ndarray:
        """Words in three-word windows found twice or more, each window inside one ``within``."""
        at = np.flatnonzero(within[2:] == within[:-2])
        window = hashes[at] * np.uint64(3) + arrow_text.mixed(hashes[at + 1] * np.uint64(5) + hashes[at + 2])
        at = at[_recurring(arrow_text.mixed(window) ^ salt[within[at]])]
        found = np.zeros(len(within), bool)
        for i in range(3):
            found[at + i] = True
        return found

    def per_text(where: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(where, weights, minlength=n).astype(np.int64)

    counts = {
        "n_words": per_text(text),
        "word_chars": np.diff(chars[offsets]),
        "n_symbols": _count_in(data, SYMBOLS, offsets[:-1], offsets[1:]),
        "n_dup_lines": per_text(line_text, later),
        "n_repeat_words": per_text(text, in_repeated_windows(text)),
    }

    def share(members: bytes) -> np.ndarray:
        return _count_in(data, members, a, b) / np.maximum(chars[b] - chars[a], 1)

    line = np.repeat(np.arange(len(a)), line_words)
    again_share = np.bincount(line, in_repeated_windows(line), minlength=len(a)) / line_words
    final = data[np.maximum(ends[np.cumsum(line_words) - 1] - 1, 0)] if len(a) else data[:0]
    word_size = (chars[b] - chars[a]) / np.maximum(line_words, 1)
    features = np.column_stack(
        [
            np.ones(len(a)),
            np.minimum(share(SYMBOLS) * 5, 2),
            np.minimum(share(b"!|^~_=+{}[]\\@") * 5, 2),
            np.minimum(share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") * 3, 2),
            again_share,
            later,
            np.isin(final, list(b".!?:\"')")),
            np.minimum(np.log1p(line_words) / 4, 2),
            np.minimum(np.abs(word_size - 5) / 5, 2),
            line_words < 4,
        ]
    )
    return counts, features, line_words, line_text


def best_labels(field: LineField, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the most likely labels of each text's lines. All texts take a step at once."""
    labels = np.zeros(len(text), np.int64)
    if not len(text):
        return labels
    scores = features @ field.features
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    lengths = np.diff(np.r_[first, len(text)])
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    came_from = np.zeros((len(text), 2), np.int64)
    best = scores[first]
    for step in range(1, lengths[0]):
        n = np.searchsorted(-lengths, -step)  # texts with a line at this step come first
        options = best[:n, :, None] + field.pairs
        at = first[:n] + step
        came_from[at] = options.argmax(1)
        best[:n] = options.max(1) + scores[at]
    label = best.argmax(1)
    for step in range(lengths[0] - 1, -1, -1):
        n = np.searchsorted(-lengths, -step)
        at = first[:n] + step
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def _line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines with a word, and the text each is in. Texts are measured a slice at a time, to save memory."""
    features, owners, n = [], [], 0
    for part in arrow_text.slices([pa.record_batch([pa.array(texts, pa.binary())], ["text"])]):
        _, found, _, text = measure(arrow_text.utf8_texts(part.column("text")))
        features.append(found)
        owners.append(text + n)
        n += part.num_rows
    return (np.concatenate(features), np.concatenate(owners)) if n else measure([])[1::2]


def fit(texts: list[bytes], good: np.ndarray, rounds: int = 120, rate: float = 0.2) -> LineField:
    """Fit the field by gradient ascent on the likelihood; every line takes the label of its document.

    Long texts are cut into stretches of a few lines; all texts weigh the same.
    """
    features, text = _line_features(texts)
    stretch, place = np.divmod(np.arange(len(text)) - np.searchsorted(text, text), _STRETCH)
    first, row = np.unique(text * (stretch.max(initial=0) + 1) + stretch, return_index=True, return_inverse=True)[1:]
    owner = text[first]
    n, steps = len(owner), int(place.max(initial=0)) + 1
    weights, pairs = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    if not n:
        return LineField(weights, pairs)
    truth = good[owner].astype(int)
    x = np.zeros((n, steps, features.shape[1]))
    x[row, place] = features
    there = np.zeros((n, steps, 1), bool)
    there[row, place] = True
    present = np.unique(text)
    balance = (len(present) / 2 / np.maximum(np.bincount(good[present].astype(int), minlength=2), 1))[truth]  # both kinds count alike
    balance = (balance / np.bincount(text)[owner])[:, None, None]
    target = np.zeros((n, 1, 2))
    target[np.arange(n), 0, truth] = 1
    moments = [np.zeros_like(weights), np.zeros_like(pairs), np.zeros_like(weights), np.zeros_like(pairs)]

    def log_sum(z: np.ndarray, axis: int) -> np.ndarray:
        top = z.max(axis)
        return top + np.log(np.exp(z - np.expand_dims(top, axis)).sum(axis))

    for k in range(1, rounds + 1):
        score = x @ weights
        ahead, back = np.zeros((n, steps, 2)), np.zeros((n, steps, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, steps):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + pairs, 1) + score[:, t]
        for t in range(steps - 2, -1, -1):
            coming = log_sum(pairs + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(there[:, t + 1], coming, 0)
        joint = ahead + back
        odds = np.exp(joint - log_sum(joint, 2)[..., None])
        both = ahead[:, :-1, :, None] + pairs + (score + back)[:, 1:, None]
        both = np.exp(both - log_sum(log_sum(both, 3), 2)[..., None, None])
        wanted = target[:, :, :, None] * target[:, :, None]
        steps_up = [
            np.einsum("ntf,ntl->fl", x, (target - odds) * there * balance) / n - 1e-4 * weights,
            ((wanted - both) * (there[:, 1:] * balance)[..., None]).sum((0, 1)) / n - 1e-2 * pairs,
        ]
        for i, (value, up) in enumerate(zip((weights, pairs), steps_up, strict=True)):
            moments[i] += 0.1 * (up - moments[i])
            moments[i + 2] += 0.01 * (up**2 - moments[i + 2])
            value += rate * (moments[i] / (1 - 0.9**k)) / (np.sqrt(moments[i + 2] / (1 - 0.99**k)) + 1e-8)
    return LineField(weights, pairs)


def fit_on_labels(docs: DataFrame, labels: DataFrame, n: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit on at most ``n`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Only these documents
    reach the driver; without any, every line scores the same.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")), "quality")
    rows = sorted(sample.collect())
    return fit([r[1].encode() for r in rows], np.array([r[2] == 1 for r in rows], bool))


def judge_documents(docs: DataFrame, field: LineField, key: str = "doc_id", text: str | None = "text") -> DataFrame:
    """Counts and verdict of every whole text (None: the field ``text`` of the key).

    Returns ``key``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``; ``base_failed`` (under 50 words, or over half of them in
    repeated three-word windows); ``content_share`` (share of words in lines
    labelled content, 0 without words); and ``kept``.  A null text has no words,
    repeated rows are judged each, and further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrow_text.slices(batches):
            texts = arrow_text.utf8_texts(arrow_text.text_of(rows))
            counts, features, line_words, line_text = measure(texts)
            content = line_words * (best_labels(field, features, line_text) == CONTENT)
            n_words = counts["n_words"]
            share = np.bincount(line_text, content, minlength=len(texts)) / np.maximum(n_words, 1)
            yield pa.record_batch(
                [rows.column("key"), *(pa.array(counts[name]) for name in _COUNTS), pa.array(share)],
                ["key", *_COUNTS, "content_share"],
            )

    rows = arrow_text.key_and_text(docs, key, text)
    columns = ", ".join([*(f"{name} long" for name in _COUNTS), "content_share double"])
    judged = rows.mapInArrow(judge, arrow_text.keyed(rows, columns))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))
        .withColumnRenamed("key", key)
    )
