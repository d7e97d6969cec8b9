"""Prepare the documents of a folder as training data: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before kept and returns the
same columns; the last returns the token ids.  ``run`` writes each stage's result
as Parquet under the shared checkpoint folder, so a lost executor costs at most
the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import byte_tokens, decontamination, line_dedup, line_quality, near_duplicates
from jobsift.llm.jobs import BYTE_RANKS
from jobsift.session import new_output_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column, from which the operators read the text, so that it goes to Python once."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. The rules are fitted on the labelled documents of the folder."""
    stored = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")]
    judged = line_quality.judge_documents(_whole_rows(docs), line_quality.fit_on_labels(*stored), key="row", text=None)
    return judged.where("kept").select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeats of boilerplate lines out of the texts. All documents stay."""
    cleaned = line_dedup.remove_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each near-duplicate class; of repeated rows one."""
    classes = near_duplicates.find_near_duplicates(docs)
    heads = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("head"))
    return docs.join(heads, docs.doc_id.eqNullSafe(heads["head"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a passage of the folder's benchmark."""
    bench = decontamination.fit_benchmark(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), docs)
    return decontamination.find_leaks(_whole_rows(docs), bench, key="row", text=None).where("not leaked").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    decoded = byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
