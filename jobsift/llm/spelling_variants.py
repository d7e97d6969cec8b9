"""Words that are spelled almost alike, each traced to its most frequent form.

Words of one length with equal counts in a few classes of letters form a block.  A single edit
changes few of these counts, so a word's neighbours stand in its own block and in a
known set of blocks next to it.  The matrix of letter counts of one block times that of another
gives the squared distances of all their pairs: 2 where one letter is replaced, 1 where one is
added.  Such pairs are then checked letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm import arrow_text
from jobsift.session import drop_scratch, scratch_table, ship_package

LEAST_LETTERS, LEAST_TIMES, LEAST_RATIO = 7, 2, 10
#: Words in a block, about; larger ones are split.
BLOCK_WORDS = 2048
_COUNTED_WORDS = 1 << 18
_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
#: What each class of letters adds to a block's number (modulo 2**64).
_STEPS = np.random.default_rng(11).integers(1, 1 << 63, 16, dtype=np.uint64)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, text: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs, for runs of Latin letters (A-Z in lower case) of at least that length."""
    ship_package(docs.sparkSession)
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            lower = [word.encode().lower() for word in counts]
            return pa.record_batch([pa.array(lower).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for part in arrow_text.slices(batches):
            for text in arrow_text.utf8_texts(part.column("text")):
                counts.update(run.findall(text.decode()))
            if len(counts) > _COUNTED_WORDS:
                yield counted()
                counts.clear()
        if counts:
            yield counted()

    return docs.select(docs[text].alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_classes(n: int) -> np.ndarray:
    """The class, of ``n``, of every Latin-1 letter, so that each class is about as frequent."""
    classes = np.arange(256) % n
    for i, letter in enumerate(_BY_FREQUENCY):
        classes[ord(letter)] = i % n if i // n % 2 == 0 else n - 1 - i % n
    return classes


def _blocks(words: DataFrame, n_classes: int) -> DataFrame:
    """Blocks of words: number ``block``, ``part`` of it, ``size`` of each word, ``letters`` of all in order, and their ``times``."""
    steps = _STEPS[:n_classes][letter_classes(n_classes)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_text.slices(batches, "word"):
            texts = [word.decode().encode("latin-1") for word in arrow_text.utf8_texts(part.column("word"))]
            data, offsets = arrow_text.joined(texts)
            sums = np.r_[np.uint64(0), np.cumsum(steps[data], dtype=np.uint64)]
            block = (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
            yield pa.record_batch([pa.array(block), pa.array(np.diff(offsets)), part.column("word"), part.column("n")], ["block", "size", "word", "n"])

    placed = words.mapInArrow(place, "block long, size long, word string, n long")
    sizes = placed.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    dealt = placed.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    packed = dealt.groupBy("block", "part", "size").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("words"))
    return packed.select(
        "block", "part", "size",
        F.encode(F.array_join("words.word", ""), "ISO-8859-1").alias("letters"), F.col("words.n").alias("times"),
    )


def _neighbours(n_classes: int) -> np.ndarray:
    """What to add to a block's number to get those of the blocks where words one edit away may stand, each pair of blocks once."""
    steps = _STEPS[:n_classes]
    gained, lost = np.tril_indices(n_classes, -1)
    return np.concatenate((np.zeros(1, np.uint64), steps, steps[gained] - steps[lost]))


def _letter_counts(words: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Matrix of how often each used letter stands in each word. Products stay exact: longer words get doubles."""
    cells = np.arange(len(words))[:, None] * len(used) + np.searchsorted(used, words)
    counts = np.bincount(cells.ravel(), minlength=len(words) * len(used)).reshape(len(words), len(used))
    return counts.astype(np.float32 if words.shape[1] < 4000 else np.float64)


def near_words(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of words one edit apart, given as rows of letters; those on the right are as long or one longer."""
    used = np.union1d(left, right)
    a, b = _letter_counts(left, used), _letter_counts(right, used)
    longer = right.shape[1] - left.shape[1]
    # The squared distance is 2 or 1: |a|^2 + |b|^2 - 2ab.
    squares = (a * a).sum(1)[:, None] + ((b * b).sum(1) - (1 if longer else 2))[None, :]
    i, j = np.nonzero(a @ b.T * 2 == squares)
    found = []
    step = max(1, (1 << 22) // right.shape[1])
    for start in range(0, len(i), step):
        some = slice(start, start + step)
        x, y = left[i[some]], right[j[some]]
        if longer:
            before = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(1)
            behind = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
            found.append(start + np.flatnonzero(before + behind >= x.shape[1]))
        else:
            found.append(start + np.flatnonzero((x != y).sum(1) == 1))
    kept = np.concatenate(found) if found else np.zeros(0, np.int64)
    return i[kept], j[kept]


def _best_near(own: np.ndarray, other: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its number of near words and the most frequent of them; of equals the first."""
    order = np.lexsort((other, -times[other], own))
    own, other = own[order], other[order]
    first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, np.int64)
    return own[first], np.diff(np.r_[first, len(own)]), other[first]


def find_forms(words: DataFrame, least_ratio: int = LEAST_RATIO, n_classes: int | None = None) -> DataFrame:
    """For each distinct ``word`` with a near word: ``n_near``, and ``form`` with ``form_n`` (null unless frequent enough)."""
    ship_package(words.sparkSession)
    if n_classes is None:  # one more for each tenfold vocabulary, so that blocks stay small
        n_classes = min(len(_STEPS), max(1, len(str(words.count())) - 2))
    blocks, _ = scratch_table(_blocks(words, n_classes), "spelling-blocks")
    near = _neighbours(n_classes)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = batch.column("block").to_numpy().view(np.uint64)
            visited = (home[:, None] + near[None, :]).view(np.int64)
            some = pa.array(np.repeat(np.arange(len(home)), len(near)))
            columns = [pa.array(visited.ravel()), batch.column("block").take(some), batch.column("part").take(some)]
            yield pa.record_batch(columns, ["visited", "own_block", "own_part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right = (np.frombuffer(row[x], np.uint8).reshape(-1, row[y]) for x, y in (("own_letters", "own_size"), ("letters", "size")))
                times = [np.array(row[x], np.int64) for x in ("own_times", "times")]
                i, j = near_words(left, right)
                sides = [(i, j, left, right, times[1]), (j, i, right, left, times[0])][: 1 if row["same"] else 2]
                for own, other, own_words, other_words, other_times in sides:
                    own, n_near, best = _best_near(own, other, other_times)
                    columns = [
                        pa.array([word.tobytes() for word in own_words[own]], pa.binary()),
                        pa.array(n_near, pa.int64()),
                        pa.array([word.tobytes() for word in other_words[best]], pa.binary()),
                        pa.array(other_times[best]),
                    ]
                    yield pa.record_batch(columns, ["word", "n_near", "form", "form_n"])

    own = blocks.select(*[F.col(x).alias(f"own_{x}") for x in blocks.columns])
    known = blocks.select("block").distinct()
    visits = blocks.select("block", "part").mapInArrow(visit, "visited long, own_block long, own_part long")
    visits = visits.join(known, visits.visited == known.block, "left_semi")
    same = (F.col("own_block") == F.col("block")) & (F.col("own_part") == F.col("part"))
    pairs = (
        visits.join(own, ["own_block", "own_part"])
        .join(blocks, F.col("visited") == blocks.block)
        .where((F.col("own_block") != F.col("block")) | (F.col("own_part") <= F.col("part")))
        .where(F.col("size").between(F.col("own_size"), F.col("own_size") + 1))
        .select("own_size", "own_letters", "own_times", "size", "letters", "times", same.alias("same"))
    )
    found = pairs.mapInArrow(compare, "word binary, n_near long, form binary, form_n long")
    best = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    )
    text = [F.decode(x, "ISO-8859-1").alias(y) for x, y in (("word", "word"), ("best.form", "form"))]
    named = best.select(*text, "n_near", (-F.col("best.rank")).alias("form_n")).join(words, "word")
    frequent = F.col("form_n") >= least_ratio * F.col("n")
    return named.select("word", "n_near", *[F.when(frequent, F.col(x)).alias(x) for x in ("form", "form_n")])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. A form is more frequent than its word, so chains end soon."""
    spark = forms.sparkSession
    chains, path = scratch_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        before, (chains, path) = path, scratch_table(longer, "spelling-roots")
        drop_scratch(spark, before)
        if chains.where("moved").isEmpty():
            return chains.select("word", "root")


def group_spellings(docs: DataFrame, least_ratio: int = LEAST_RATIO, text: str = "text") -> DataFrame:
    """Every word of at least 7 letters that occurs at least twice, with its more frequent spelling.

    ``n`` is how often it occurs and ``n_near`` how many words are one inserted, deleted or replaced
    letter away.  ``form`` is the most frequent of these (of equals the first in code-point order), if it is
    at least ``least_ratio`` times as frequent, with its count ``form_n``; else both are null.  ``root`` is
    where the forms of the forms end, or the word itself.  Null texts have no words; repeated rows count.
    """
    words, _ = scratch_table(count_words(docs, text=text).where(F.col("n") >= LEAST_TIMES), "spelling-words")
    forms, _ = scratch_table(find_forms(words, least_ratio), "spelling-forms")
    roots = _roots(forms.where("form is not null"))
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
