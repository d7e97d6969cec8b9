"""Board feeds: validate stored API responses and flatten them into postings.

Two formats exist: format L (a top-level JSON array of job objects) and
format G (an object whose ``jobs`` array holds the job objects).  Each body is
parsed once, in a Python UDF that returns the reason for a quarantine or
the texts of every job.  Nested values and numbers keep the text they have in the
body.  Cleaning the texts stays with JVM expressions.

A feed is quarantined (and yields no rows) when its status is not 200, its
body is null or not valid JSON, or its top level has the wrong shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import config
from jobsift.functions import text as tx
from jobsift.functions.json_text import members, parts, written
from jobsift.operators import scoring as sc

LEVER = "lever"
GREENHOUSE = "greenhouse"

_TEXTS = ("title", "company", "location", "description", "salary", "job_url")
JOB = T.StructType([T.StructField("pos", T.IntegerType()), *(T.StructField(name, T.StringType()) for name in _TEXTS)])
FEED = T.StructType([T.StructField("reason", T.StringType()), T.StructField("jobs", T.ArrayType(JOB))])

CANDIDATE_COLUMNS = [
    "feed_id",
    "pos",
    "board_token",
    "title",
    "company",
    "location",
    "salary",
    "description",
    "source",
    "job_url",
]


def _lever_job(job: dict[str, str]) -> tuple[str, ...]:
    location = written(members(job.get("categories")).get("location"))
    names = ("text", "descriptionPlain", "additionalPlain", "openingPlain", "salaryDescriptionPlain")
    description = " ".join([*(written(job.get(name)) for name in names), location])
    salary = " ".join(written(job.get(name)) for name in ("salaryDescriptionPlain", "salaryDescription", "salaryRange"))
    return written(job.get("text")), "", location, description, salary, written(job.get("hostedUrl"))


def _greenhouse_job(job: dict[str, str]) -> tuple[str, ...]:
    location = written(members(job.get("location")).get("name"))
    metadata = job.get("metadata", "")
    items = [item for _, item in parts(metadata) if item.startswith("{")] if metadata.startswith("[") else []
    values = [written(value) for item in items for _, value in parts(item) if value != "null"]
    title = written(job.get("title"))
    description = " ".join([title, location, written(job.get("content")), *values])
    return title, written(job.get("company_name")), location, description, "", written(job.get("absolute_url"))


def _read_feed(provider: str, body: str) -> tuple[str | None, list]:
    """Why the body can't be used, or the texts of every job object with its place in the array."""
    opening, read = {LEVER: ("[", _lever_job), GREENHOUSE: ("{", _greenhouse_job)}[provider]
    try:
        top = list(parts(body))
        if body.lstrip()[0] != opening:
            return "unexpected top-level shape", []
        if provider == GREENHOUSE:
            listed = dict(top).get("jobs", "")
            top = list(parts(listed)) if listed.startswith("[") else []
        return None, [(i, *read(members(job))) for i, (_, job) in enumerate(top) if job.startswith("{")]
    except (ValueError, RecursionError):
        return "invalid json", []


@F.udf(FEED, useArrow=False)
def _parsed(provider: str, body: str | None) -> tuple[str | None, list]:
    return _read_feed(provider, body) if body is not None else (None, [])


# Otherwise Spark parses each body once more, in further Python workers, for every filter on the result.
_parsed = _parsed.asNondeterministic()


def read_feeds(feeds: DataFrame) -> DataFrame:
    """Each feed's ``quarantine`` (why it yields no rows, or null) and its ``jobs``, without the body."""
    known = F.col("provider").isin(LEVER, GREENHOUSE)
    usable = (F.col("status") == 200) & known
    parsed = feeds.withColumn("_feed", _parsed("provider", F.when(usable, F.col("body"))))
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty body"))
        .when(~known, F.lit("unknown provider"))
        .otherwise(F.col("_feed.reason"))
    )
    return parsed.withColumns({"quarantine": reason, "jobs": F.col("_feed.jobs")}).drop("_feed", "body")


def feed_status(feeds: DataFrame) -> DataFrame:
    """Add ``quarantine``: why a feed yields no rows, or null for a good feed."""
    return read_feeds(feeds).drop("jobs")


def _jobs(feeds: DataFrame, provider: str) -> DataFrame:
    """One row per job object of the provider's good feeds."""
    good = read_feeds(feeds.where(F.col("provider") == provider)).where(F.col("quarantine").isNull())
    return good.select("feed_id", "board_token", F.inline("jobs"))


def attach_companies(tokens: DataFrame, boards: DataFrame) -> DataFrame:
    """Company display name per board token: configured name, else the title-cased token."""
    default = tx.title_case(F.replace(F.col("board_token"), F.lit("-"), F.lit(" ")))
    named = boards.select("board_token", F.col("company_name").alias("_name"))
    return (
        tokens.join(named, "board_token", "left")
        .withColumn("company", F.coalesce(F.col("_name"), default))
        .drop("_name")
    )


def ingest_lever(feeds: DataFrame, boards: DataFrame) -> DataFrame:
    """One posting per object element of each good format-L feed."""
    cleaned = {name: tx.clean(name) for name in ("title", "location", "description", "salary")}
    out = _jobs(feeds, LEVER).drop("company").withColumns(cleaned)
    out = out.withColumn("salary", F.when(F.col("salary") != "", F.col("salary")).otherwise(tx.salary_in("description")))
    return attach_companies(out.withColumn("source", F.lit(config.LEVER_SOURCE)), boards).select(*CANDIDATE_COLUMNS)


def ingest_greenhouse(feeds: DataFrame) -> DataFrame:
    """One posting per object element of ``jobs`` of each good format-G feed."""
    cleaned = {name: tx.clean(name) for name in ("title", "company", "location", "description")}
    out = _jobs(feeds, GREENHOUSE).withColumns(cleaned).withColumn("salary", tx.salary_in("description"))
    return out.withColumn("source", F.lit(config.GREENHOUSE_SOURCE)).select(*CANDIDATE_COLUMNS)


def ingest_feeds(feeds: DataFrame, boards: DataFrame) -> DataFrame:
    """Flattened postings of both formats, one row per job element of each good feed."""
    return ingest_lever(feeds, boards).unionByName(ingest_greenhouse(feeds))


def prefilter_candidates(flat: DataFrame) -> DataFrame:
    """Keep postings with a positive pre-score and an http URL; adds ``pre_score``."""
    scored = flat.withColumn("pre_score", sc.prescore(F.col("title"), F.col("description")))
    return scored.where((F.col("pre_score") > 0) & F.col("job_url").startswith("http"))


def quarantine(feeds: DataFrame) -> DataFrame:
    """Bad feeds with their reason."""
    return feed_status(feeds).where(F.col("quarantine").isNotNull()).select(
        "feed_id", "board_token", F.col("quarantine").alias("reason")
    )
