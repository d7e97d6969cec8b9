"""The curation job: postings in, ranked early-career AI jobs and audit tables out.

Pipeline: clean -> classify -> (rejection log | tag, summarize, key) ->
arrival cut -> dedupe -> export order.  All that depends on a posting's text is
computed once and stored; model replies, deduplication and ranking then work on
narrow rows, and descriptions are fetched for the jobs that remain.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators import dedupe as dd
from jobsift.operators import replies as rp
from jobsift.operators import scoring as sc
from jobsift.operators.normalize import entity_key
from jobsift.session import materialize
from jobsift.sources.tables import one_per_seq

JOB_COLUMNS = [
    "seq",
    "title",
    "company",
    "location",
    "salary",
    "tech_tags",
    "requirements",
    "source",
    "job_url",
    "match_score",
    "match_reason",
    "description",
]


def prepare_postings(postings: DataFrame, *keep: str) -> DataFrame:
    """Title, company, location, salary and source cleaned; description and job_url as given, null as ''."""
    return postings.select(
        "seq",
        *[tx.clean(c).alias(c) for c in ["title", "company", "location", "salary", "source"]],
        tx.text("description").alias("description"),
        tx.text("job_url").alias("job_url"),
        *keep,
    )


def enrich(jobs: DataFrame) -> DataFrame:
    """Add tech_tags, requirements, entity_key and completeness by the rules."""
    return sc.with_details(jobs).withColumn("entity_key", entity_key()).withColumn("completeness", dd.completeness_expr())


def accepted_jobs(postings: DataFrame) -> DataFrame:
    """Accepted postings, enriched, each once; nothing is stored."""
    judged = sc.with_verdict(prepare_postings(postings))
    return one_per_seq(enrich(judged.where(F.col("accepted"))))


@dataclass
class Curation:
    """Results of one curation run, derived from stored tables when they are used."""

    details: DataFrame  # every posting as delivered: verdict, tags, summary, key, completeness; no description
    descriptions: DataFrame  # by the same row number
    target: int | None = None

    @cached_property
    def rejections(self) -> DataFrame:
        """Rejection log (cleaned title and company)."""
        return one_per_seq(sc.rejection_log(self.details))

    @cached_property
    def unranked_jobs(self) -> DataFrame:
        """The jobs that remain after cut and deduplication, without rank and description."""
        accepted = self.details.where(F.col("accepted"))
        keys = one_per_seq(accepted.select("seq", "job_url", "entity_key", "completeness", "_row"))
        best = dd.dedupe_best(dd.take_until_target(keys, self.target))
        return self.details.join(best.select("_row"), "_row", "left_semi")

    @cached_property
    def jobs(self) -> DataFrame:
        """The remaining jobs with rank and description."""
        ranked = dd.order_for_export(self.unranked_jobs.select("_row", *[c for c in JOB_COLUMNS if c != "description"]))
        return ranked.join(self.descriptions, "_row").select("rank", *JOB_COLUMNS)


def curate(postings: DataFrame, target: int | None = None, replies: DataFrame | None = None) -> Curation:
    """Classify, tag, summarize, cut at the target, dedupe and rank.

    ``replies`` are stored model replies, whose usable verdicts and extractions replace those of the
    rules.  A model may accept what the rules reject, so with replies all postings are tagged and
    summarized; without, only accepted ones are, and only their descriptions are stored.
    """
    judged = sc.with_verdict(prepare_postings(postings))
    if replies is None:
        judged = judged.withColumn("description", F.when(F.col("accepted"), F.col("description")))
    numbered = enrich(judged).withColumns({"_row": F.monotonically_increasing_id(), "_length": F.length("description")})
    stored = materialize(numbered, "curated_details")
    details, descriptions = stored.drop("description"), stored.select("_row", "description")
    if replies is not None:
        details = rp.merge_model_extractions(rp.merge_model_verdicts(details, replies), replies)
        details = details.withColumn("completeness", dd.completeness_expr(F.col("_length")))
        details = materialize(details, "curated_with_replies")
    return Curation(details, descriptions, target)


def run_summary(
    jobs: DataFrame,
    rejections: DataFrame,
    search_log: DataFrame,
    target: int | None,
    generated_at,
) -> DataFrame:
    """One-row run report: target, collected count, batches, query history, sources and reason counts.

    Each figure is a global aggregate used as a scalar subquery, so the
    report is one row even for empty inputs.
    """
    spark = jobs.sparkSession
    collected = jobs.agg(F.count(F.lit(1))).scalar()
    iterations = search_log.agg(F.count_distinct("batch")).scalar()
    history = search_log.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("batch", "query_id", "query"))), lambda s: s["query"]
        )
    ).scalar()
    sources = jobs.agg(F.array_sort(F.collect_set("source"))).scalar()
    reasons = (
        rejections.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("reason", "n")))).cast(
                "map<string,bigint>"
            )
        )
        .scalar()
    )
    if isinstance(generated_at, Column):
        ts = generated_at
    elif isinstance(generated_at, str):
        ts = F.to_timestamp(F.lit(generated_at))
    else:
        ts = F.lit(generated_at)
    return spark.range(1).select(
        F.lit(target).cast("int").alias("target_count"),
        collected.cast("bigint").alias("collected_count"),
        iterations.cast("bigint").alias("iterations"),
        F.coalesce(history, F.array().cast("array<string>")).alias("queries_used"),
        F.coalesce(sources, F.array().cast("array<string>")).alias("sources_used"),
        F.coalesce(reasons, F.create_map().cast("map<string,bigint>")).alias("rejection_breakdown"),
        ts.cast("timestamp").alias("generated_at"),
    )


def rejection_breakdown(rejections: DataFrame) -> DataFrame:
    """Count of rejected postings per full reason string."""
    return rejections.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB dialect) for ``rejection_breakdown``: the rule verdict
# query with rejected postings counted per reason.
def _rejection_breakdown_sql() -> str:
    from jobsift.operators.scoring import _SQL_VERDICT

    return _SQL_VERDICT + (
        "\nSELECT match_reason AS reason, CAST(count(*) AS BIGINT) AS n FROM verdicts"
        " WHERE NOT accepted GROUP BY match_reason\n"
    )


REJECTION_BREAKDOWN_SQL = _rejection_breakdown_sql()
