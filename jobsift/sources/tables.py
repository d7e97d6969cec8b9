"""Readers of the stored tables of a collection run.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import materialize, ship_package

POSTING_TEXT_COLUMNS = ["title", "company", "location", "salary", "description", "source", "job_url"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per posting: re-delivered copies share ``seq`` and are all equal.

    Because copies are equal in every column, every per-row result is equal
    across copies too.  So jobs compute on delivered rows and apply this to
    their narrow results (verdicts, keys, tags), shuffling a few bytes per
    posting instead of whole descriptions.
    """
    return df.dropDuplicates(["seq"])


def raw_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered posting row of a folder (copies included): seq and the seven text fields."""
    return read_table(spark, folder, "postings").select("seq", *POSTING_TEXT_COLUMNS)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings of a folder, columns seq and the seven text fields.

    Few postings are delivered again.  Their ``seq`` values are found from that
    column alone and stored, so Spark knows how few they are and only the copies'
    texts are shuffled.
    """
    rows = raw_postings(spark, folder)
    repeated = materialize(rows.groupBy("seq").count().where("count > 1").select("seq"), "repeated")
    return rows.join(repeated, "seq", "left_anti").unionByName(one_per_seq(rows.join(repeated, "seq", "left_semi")))


def as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Read null text as ''."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in cols})
