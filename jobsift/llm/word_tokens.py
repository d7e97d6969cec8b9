"""Token ids of texts by a vocabulary file of the ``tokenizers`` library.

Such vocabularies as the ones served here drop white space, so the tokens of a
text are those of its words one after the other.  White space is therefore a
safe boundary: long texts are cut there, and a word that recurs is encoded once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobsift.llm import arrow_text
from jobsift.session import ship_package

CACHED_BYTES = 16 << 20
_KNOWN_MARKS = 10_000
_LETTERS = "".join(chr(x) for x in range(256) if chr(x).isalpha() and chr(x) not in "ªµº")
#: Latin letters, then ASCII marks.
_LATIN_WORD = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class WordEncoder:
    """Keeps ``value(ids)`` of each word seen lately, within a bound on the words' bytes.

    Latin words, with or without marks behind them, go straight to the vocabulary's
    merges if its normalizer and splitter take letters one by one and leave the marks
    apart; the rest take the whole way.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], Any]) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value, self.known, self.held = value, {}, 0
        self.marks: dict[str, list[int] | None] = {"": []}
        self.letters = {ord(x): self._prepared(x) for x in _LETTERS}
        self.plain = self._whole("PROBE") == self._whole("probe") and all(
            self._whole(x) == self._merged(x) for x in ("probe", _LETTERS, _LETTERS[::-1])
        )

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _prepared(self, text: str) -> str:
        """The text as the vocabulary's merges get it."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in splitter.pre_tokenize_str(text)) if splitter else text

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def _after_letters(self, marks: str) -> list[int] | None:
        """Ids of the marks behind a word, or None if they change the word's own."""
        if marks not in self.marks:
            word, ids = self._whole("probe"), self._whole(f"probe{marks}")
            if len(self.marks) > _KNOWN_MARKS:
                self.marks = {"": []}
            self.marks[marks] = ids[len(word) :] if ids[: len(word)] == word else None
        return self.marks[marks]

    def _learn(self, words: list[bytes]) -> None:
        rest = []
        for word in words:
            parts = _LATIN_WORD.fullmatch(word.decode()) if self.plain else None
            behind = self._after_letters(parts[2]) if parts else None
            if behind is None:
                rest.append(word)
            else:
                self.known[word] = self.value(self._merged(parts[1]) + behind)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, self.value(e.ids)) for w, e in zip(rest, encoded, strict=True))

    def __call__(self, texts: pa.Array) -> tuple[list[Any], np.ndarray, np.ndarray]:
        """The values of all different words, which of them each word has, and the offset of each text's words plus the end.

        A null text has no words.
        """
        texts = pc.fill_null(texts, "")
        if self.plain:  # the vocabulary takes no notice of case, but for the names of special tokens
            texts = pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        # White space at either end leaves an empty word, which has no ids.
        coded = split.flatten().cast(pa.binary()).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.held > CACHED_BYTES:
            self.known, self.held = {}, 0
        unseen = [word for word in words if word not in self.known]
        self.held += sum(map(len, unseen))
        self._learn(unseen)
        offsets = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]
        return [self.known[word] for word in words], coded.indices.to_numpy(), offsets


@lru_cache(maxsize=1)
def length_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition, len)


@lru_cache(maxsize=1)
def id_encoder(definition: str) -> WordEncoder:
    """Values are ids as little-endian unsigned 32-bit integers."""
    return WordEncoder(definition, lambda ids: struct.pack(f"<{len(ids)}I", *ids))


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size and token count of every whole text: ``key``, ``n_bytes``, ``n_tokens``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file on the machine that
    plans the job; executors get its content.  No special tokens are added.
    A null text counts as empty, repeated rows are counted each, and columns
    other than ``key`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = length_encoder(definition.value)
        for rows in arrow_text.slices(batches):
            lengths, word, offsets = encoder(rows.column("text"))
            before = np.r_[0, np.cumsum(np.array(lengths, np.int64)[word])]
            n_bytes = pc.fill_null(pc.binary_length(rows.column("text")), 0).cast(pa.int64())
            yield pa.record_batch(
                [rows.column("key"), n_bytes, pa.array(np.diff(before[offsets]))],
                ["key", "n_bytes", "n_tokens"],
            )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = arrow_text.keyed(rows, "n_bytes long, n_tokens long")
    return rows.mapInArrow(count, schema).withColumnRenamed("key", key)
