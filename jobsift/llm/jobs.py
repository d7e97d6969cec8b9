"""Jobs over a folder of stored tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes a session and the folder that holds ``<table>.parquet``, and returns a
DataFrame.  Tokenizer files are read from ``tokenizer_folder``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import (
    byte_tokens,
    decontamination,
    lexical_search,
    line_dedup,
    line_quality,
    main_text,
    near_duplicates,
    repeated_passages,
    simhash,
    token_files,
    url_rules,
    word_tokens,
)
from jobsift.session import new_output_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 2048
END_ID = 1
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it is over the context limit."""
    vocabulary = _tokenizer_file(tokenizer_folder, WORD_VOCABULARY)
    counted = word_tokens.count_tokens(_table(spark, folder, "documents"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def remove_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the repeats of boilerplate lines."""
    cleaned = line_dedup.remove_boilerplate_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "lines_removed", "near_lines", "text")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document, by a line field fitted on the labelled ones."""
    docs = _table(spark, folder, "documents")
    return line_quality.judge_documents(docs, line_quality.fit_on_labels(docs, _table(spark, folder, "labels")))


def find_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that each document leaks."""
    docs = _table(spark, folder, "documents")
    bench = decontamination.fit_benchmark(_table(spark, folder, "benchmark"), docs)
    return decontamination.find_leaks(docs, bench)


def encode_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of the byte-level token ids of every document and of the bytes they decode to."""
    ranks = _tokenizer_file(tokenizer_folder, BYTE_RANKS)
    decoded = byte_tokens.decode(byte_tokens.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that recur in the corpus."""
    removed = repeated_passages.remove_repeated(_table(spark, folder, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def write_document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, and read place and checksum of each back from the files."""
    path = new_output_dir(spark, "token-files")
    vocabulary = _tokenizer_file(tokenizer_folder, WORD_VOCABULARY)
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary, END_ID)
    return token_files.read_token_files(spark, path).withColumnRenamed("key", "doc_id")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    texts = main_text.extract_main_text(pages, keep=["url"], weights=main_text.fit_on_pages(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of close fingerprints it belongs to."""
    return simhash.group_by_fingerprint(_table(spark, folder, "documents"))


def rank_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word by word."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
