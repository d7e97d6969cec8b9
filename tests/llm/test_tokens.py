"""Token counts, ids and token files against the tokenizer libraries on whole texts."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobsift.llm import byte_tokens, token_files, word_packing, word_tokens


@pytest.fixture(params=["odd_documents", "sample_texts"])
def docs(request):
    return request.getfixturevalue(request.param)


def test_token_counts_equal_the_library_on_whole_texts(docs, tokenizer_folder):
    path = f"{tokenizer_folder}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in word_tokens.count_tokens(docs, path).collect()}
    for row in docs.collect():
        text = row.text or ""
        assert got[row.doc_id] == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_byte_ids_equal_the_library_and_decode_to_the_text(docs, tokenizer_folder):
    path = f"{tokenizer_folder}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        encoding = byte_tokens._encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    rows = byte_tokens.decode(byte_tokens.encode(docs, path), path).collect()
    got = {r.doc_id: r for r in rows}
    for row in docs.collect():
        text, result = row.text or "", got[row.doc_id]
        assert np.frombuffer(result.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert result.decoded == text.encode()
        assert result.n_tokens == len(result.ids) // 4


def test_long_texts_are_cut_only_where_encoding_is_unchanged(tokenizer_folder):
    with open(f"{tokenizer_folder}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        encoding = byte_tokens._encoding(file.read())
    text = "don't  stop\n\n now, 12 a  b\x1c c   d!\n" * 30
    cut = list(byte_tokens.pieces(text, size=7))
    assert len(cut) > 50 and "".join(cut) == text
    assert [i for piece in cut for i in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)


def test_token_files_round_trip(spark, docs, tokenizer_folder, tmp_path):
    path, files = f"{tokenizer_folder}/word_bpe_49k.json", str(tmp_path / "ids")
    token_files.write_token_files(docs, files, path, end_id=1)
    got = token_files.read_token_files(spark, files).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    ids = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in rows]
    starts = [0, *accumulate(map(len, ids))]
    assert [tuple(r) for r in got] == [
        (r.doc_id, start, len(x), zlib.crc32(np.array(x, "<u4").tobytes()))
        for r, start, x in zip(rows, starts, ids, strict=False)
    ]


def test_latin_words_with_marks_go_straight_to_the_merges(tokenizer_folder):
    with open(f"{tokenizer_folder}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    encoder, whole = word_tokens.WordEncoder(definition, tuple), Tokenizer.from_str(definition)
    text = " Été*** naïve ÇA,*** STRASSE\u2003Straße%%% don't l'été\x1f œuf e\u0301t 4x (a) it;;; <|endoftext|> a<|ENDOFTEXT|> x<<"
    seen, encode = [], encoder.tokenizer.encode_batch_fast

    class Spy:
        def __getattr__(self, name):
            return getattr(whole, name)

        def encode_batch_fast(self, words, **options):
            seen.extend(words)
            return encode(words, **options)

    encoder.tokenizer = Spy()
    values, word, offsets = encoder(pa.array([text, None, "", text.upper()]))
    ids = [[i for w in word[a:b] for i in values[w]] for a, b in zip(offsets, offsets[1:], strict=False)]
    assert ids == [whole.encode(x, add_special_tokens=False).ids for x in (text, "", "", text.upper())]
    assert "naïve" not in seen and not [w for w in seen if w.endswith(("***", "%%%")) and "\u2003" not in w]


def test_last_values_share_a_word():
    values = np.full(11, 7, np.uint64)
    words, frames = word_packing.pack(values)
    assert frames.tolist() == [0, 1]
    assert word_packing.unpack(words, frames, len(values)).tolist() == values.tolist()


def test_no_documents_give_no_rows(spark, odd_documents, tokenizer_folder, tmp_path):
    none, files = odd_documents.limit(0), str(tmp_path / "ids")
    path = f"{tokenizer_folder}/word_bpe_49k.json"
    assert word_tokens.count_tokens(none, path).count() == 0
    assert byte_tokens.encode(none, f"{tokenizer_folder}/byte_bpe_50k.tiktoken").count() == 0
    token_files.write_token_files(none, files, path, end_id=1)
    assert token_files.read_token_files(spark, files).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3000))
def test_packing_round_trip(values):
    values = np.array(values, np.uint64)
    words, frames = word_packing.pack(values)
    assert (word_packing.unpack(words, frames, len(values)) == values).all()
    if len(values) > word_packing.FRAME:  # a frame can be read by itself
        own = word_packing.unpack(words[frames[1] : frames[2]], frames[1:3] - frames[1], len(values[1024:2048]))
        assert (own == values[1024:2048]).all()
