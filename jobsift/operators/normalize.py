"""Column normalization jobs over postings: cleaning, lines, identity keys, salaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import text as tx

CLEANED_COLUMNS = ["title", "company", "location", "salary", "description", "source"]


def clean_corpus(postings: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Clean the text fields of each posting; job_url stays as given, null as ''.

    Entity decoding is the only Python step and runs once per value that
    holds an ``&``; everything else is JVM expressions in one projection.
    """
    cols = CLEANED_COLUMNS if cols is None else cols
    return postings.select(
        "seq",
        *[tx.clean(c).alias(c) for c in cols],
        tx.text("job_url").alias("job_url"),
    )


def cleaned_lines(col) -> Column:
    """Array of the non-empty cleaned lines of a text column."""
    return F.filter(tx.clean_items(tx.split_lines(col)), lambda s: s != "")


def explode_lines(postings: DataFrame, col: str = "description") -> DataFrame:
    """One row per non-empty cleaned line with its 0-based position among kept lines."""
    return postings.select(
        "seq", F.posexplode(cleaned_lines(col)).alias("line_no", "line")
    ).select("seq", F.col("line_no").cast("int"), "line")


# Legal-form words removed from company names: whole words with an optional dot.
_SUFFIX_RE = r"(?U)\b(?:" + "|".join(config.COMPANY_SUFFIXES) + r")\b\.?"
_KEY_STRIP = " -_,"


def norm_title(col) -> Column:
    return F.lower(tx.clean(col))


def norm_company(col) -> Column:
    c = F.regexp_replace(F.lower(tx.clean(col)), _SUFFIX_RE, "")
    return F.btrim(F.regexp_replace(c, tx.WS_RUN, " "), F.lit(_KEY_STRIP))


def norm_location(col) -> Column:
    c = F.lower(tx.clean(col))
    c = F.replace(c, F.lit("remote - "), F.lit("remote "))
    c = F.replace(c, F.lit("remote,"), F.lit("remote "))
    return F.btrim(F.regexp_replace(c, tx.WS_RUN, " "), F.lit(_KEY_STRIP))


def entity_key(title="title", company="company", location="location") -> Column:
    """Identity key of an opening: normalized title, company and location joined by '|'."""
    return F.concat_ws("|", norm_title(title), norm_company(company), norm_location(location))


def entity_keys(postings: DataFrame) -> DataFrame:
    """Normalized company and location and the identity key per posting."""
    df = postings.select(
        "seq",
        norm_title("title").alias("norm_title"),
        norm_company("company").alias("norm_company"),
        norm_location("location").alias("norm_location"),
    )
    return df.withColumn(
        "entity_key", F.concat_ws("|", "norm_title", "norm_company", "norm_location")
    )


def extract_salaries(postings: DataFrame, col: str = "description") -> DataFrame:
    """First dollar amount or range in the text, kept as text ('' if none)."""
    return postings.select("seq", tx.salary_in(col).alias("salary_found"))
