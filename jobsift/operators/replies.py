"""Stored model replies: verdicts, extractions and query suggestions.

Replies are parsed JVM-side with ``try_parse_json`` into variants, and each
field is checked by its JSON type (``schema_of_variant``), so a malformed
reply falls back to the rules instead of failing the job.  The latest reply
per subject is a ``max_by`` aggregation; model values override rule values
through left joins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobsift import config
from jobsift.functions import text as tx
from jobsift.sources.tables import one_per_seq

CLASSIFY = "classify"
EXTRACT = "extract"
SUGGEST = "suggest"


def latest_replies(replies: DataFrame, task: str) -> DataFrame:
    """Latest reply per subject of a task (greatest created_at, then reply_id)."""
    r = replies.where(F.col("task") == task)
    return r.groupBy("subject").agg(
        F.max_by(F.struct("reply_id", "response"), F.struct("created_at", "reply_id")).alias("_r")
    ).select("subject", "_r.reply_id", "_r.response")


@F.udf(StringType(), useArrow=False)
def _without_repeated_names(text: str | None) -> str | None:
    """A JSON object with the last of repeated names; null for any other text."""
    try:
        value = json.loads(text) if text else None
        return json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        return None


def json_object(text: Column) -> Column:
    """The text as a variant when, trimmed, it is exactly one JSON object; else null.

    The JSON reader of the JVM ignores what follows a value, so it is given the
    text as an array, which must then have one item.  It also refuses repeated
    names; only texts that it refuses are rewritten in Python.
    """
    t = tx.strip(text)

    def only_item(value: Column) -> Column:
        items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))), "$", "array<variant>")
        return F.when(F.size(items) == 1, F.get(items, F.lit(0)))

    framed = F.when(t.startswith("{") & t.endswith("}"), t)
    first = only_item(framed)
    return F.coalesce(first, only_item(_without_repeated_names(F.when(first.isNull(), framed))))


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings as themselves, anything else as JSON."""
    return F.when(_type(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def parse_verdict(response: Column) -> Column:
    """Struct(usable, accepted, score, reason) of a classify reply."""
    v = json_object(response)
    acc = _field(v, "accepted")
    acc_t = _type(acc)
    acc_s = F.lower(tx.strip(F.try_variant_get(acc, "$", "string")))
    accepted = (
        F.when(acc.isNull() | (acc_t == "VOID"), F.lit(False))
        .when(acc_t == "BOOLEAN", F.try_variant_get(acc, "$", "boolean"))
        .when((acc_t == "STRING") & acc_s.isin("true", "false"), acc_s == "true")
    )
    score = _field(v, "score")
    score_t = _type(score)
    score_s = tx.strip(F.try_variant_get(score, "$", "string"))
    score_v = (
        F.when(score.isNull(), F.lit(0))
        .when(score_t == "BIGINT", F.try_variant_get(score, "$", "int"))
        .when((score_t == "STRING") & score_s.rlike(r"^[+-]?[0-9]+$"), score_s.try_cast("int"))
    )
    reason = _field(v, "reason")
    reason_v = F.when(reason.isNull() | (_type(reason) == "VOID"), F.lit("")).otherwise(variant_text(reason))
    usable = v.isNotNull() & accepted.isNotNull() & score_v.isNotNull()
    return F.struct(
        usable.alias("usable"), accepted.alias("accepted"), score_v.alias("score"), reason_v.alias("reason")
    )


def merge_model_verdicts(classified: DataFrame, replies: DataFrame) -> DataFrame:
    """Replace the rule verdict by a usable stored model verdict; adds ``verdict_source``.

    ``classified`` carries job_url, accepted, match_score and match_reason.
    """
    latest = latest_replies(replies, CLASSIFY).select(
        F.col("subject").alias("job_url"), parse_verdict(F.col("response")).alias("_v")
    )
    joined = classified.join(latest, "job_url", "left")
    use = F.coalesce(F.col("_v.usable"), F.lit(False))
    return joined.withColumns(
        {
            "accepted": tx.fence(F.when(use, F.col("_v.accepted")).otherwise(F.col("accepted"))),
            "match_score": F.when(use, F.col("_v.score")).otherwise(F.col("match_score")),
            "match_reason": F.when(use, F.col("_v.reason")).otherwise(F.col("match_reason")),
            "verdict_source": F.when(use, F.lit("model")).otherwise(F.lit("rules")),
        }
    ).drop("_v")


def parse_extraction(response: Column) -> Column:
    """Struct(usable, tags, requirements) of an extract reply."""
    v = json_object(response)
    items = F.try_variant_get(v, "$.tech_tags", "array<variant>")
    tags = F.filter(F.transform(items, lambda x: tx.strip(variant_text(x))), lambda s: s != "")
    req = _field(v, "requirements")
    req_v = F.when(req.isNull() | (_type(req) == "VOID"), F.lit("")).otherwise(tx.strip(variant_text(req)))
    return F.struct(
        v.isNotNull().alias("usable"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("tags"),
        req_v.alias("requirements"),
    )


def merge_model_extractions(jobs: DataFrame, replies: DataFrame) -> DataFrame:
    """Replace tech_tags and requirements by non-empty model values; adds where each comes from.

    ``jobs`` carries job_url and the values of the rules.  Leave the descriptions out of it: its rows
    are shuffled by URL.
    """
    latest = latest_replies(replies, EXTRACT).select(
        F.col("subject").alias("job_url"), parse_extraction(F.col("response")).alias("_e")
    )
    joined = jobs.join(latest, "job_url", "left")
    use = F.coalesce(F.col("_e.usable"), F.lit(False))
    model_tags = F.when(use & (F.size("_e.tags") > 0), F.col("_e.tags"))
    model_req = F.when(use & (F.col("_e.requirements") != ""), F.col("_e.requirements"))
    return joined.withColumns(
        {
            "tech_tags": F.coalesce(model_tags, "tech_tags"),
            "requirements": F.coalesce(model_req, "requirements"),
            "tags_source": F.when(model_tags.isNotNull(), F.lit("model")).otherwise(F.lit("rules")),
            "requirements_source": F.when(model_req.isNotNull(), F.lit("model")).otherwise(F.lit("rules")),
        }
    ).drop("_e")


def suggestion_payload(response: Column) -> Column:
    """The reply's JSON object: the whole text, else the span from the first '{' to the last '}'."""
    whole = json_object(response)
    start = F.instr(response, "{")
    end = F.length(response) - F.instr(F.reverse(response), "}") + 1
    span = F.when((start > 0) & (end > start), F.substring(response, start, end - start + 1))
    return F.coalesce(whole, json_object(span))


def _alias_term(term: Column) -> Column:
    out = term
    for alias, canonical in config.CAMPUS_ALIASES.items():
        out = F.when(term == alias, F.lit(canonical)).otherwise(out)
    return out


def suggested_items(replies: DataFrame) -> DataFrame:
    """Every object item of each suggest reply's ``queries`` array, normalized, with validity."""
    r = replies.where(F.col("task") == SUGGEST).select(
        "reply_id", tx.strip("subject").try_cast("int").alias("batch"), suggestion_payload(F.col("response")).alias("_p")
    )
    items = r.select(
        "reply_id", "batch", F.posexplode(F.try_variant_get("_p", "$.queries", "array<variant>")).alias("pos", "_i")
    ).where(F.schema_of_variant("_i").startswith("OBJECT"))

    def text_of(name):
        f = _field(F.col("_i"), name)
        return F.when(f.isNull() | (_type(f) == "VOID"), F.lit("")).otherwise(variant_text(f))

    items = items.select(
        "reply_id",
        "batch",
        "pos",
        F.lower(tx.strip(text_of("source_domain"))).alias("source_domain"),
        tx.strip(text_of("role_keyword")).alias("role_keyword"),
        _alias_term(F.lower(tx.strip(text_of("campus_keyword")))).alias("campus_keyword"),
    )
    valid = (
        F.col("source_domain").isin(config.SOURCE_DOMAINS)
        & F.col("campus_keyword").isin(config.CAMPUS_KEYWORDS)
        & (F.col("role_keyword") != "")
    )
    return items.withColumn("valid", valid)


def validate_suggestions(replies: DataFrame, search_log: DataFrame, k: int | None = None) -> DataFrame:
    """First k valid suggestions per reply that no earlier batch tried, numbered by rank."""
    k = config.QUERIES_PER_BATCH if k is None else k
    items = suggested_items(replies).where("valid")
    w = Window.partitionBy("reply_id").orderBy("pos")
    first = items.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2 * k)
    tried = search_log.select(
        F.col("batch").alias("_b"),
        F.col("source_domain").alias("_d"),
        F.lower("role_keyword").alias("_r"),
        F.lower("campus_keyword").alias("_t"),
        F.col("page").alias("_p"),
    )
    cond = (
        (F.col("source_domain") == F.col("_d"))
        & (F.lower("role_keyword") == F.col("_r"))
        & (F.col("campus_keyword") == F.col("_t"))
        & (F.col("_p") == 0)
        & (F.col("_b") < F.col("batch"))
    )
    fresh = first.join(tried, cond, "left_anti")
    ranked = fresh.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "reply_id",
        "batch",
        "rank",
        "source_domain",
        "role_keyword",
        "campus_keyword",
        F.concat(F.lit("site:"), "source_domain", F.lit(" "), "role_keyword", F.lit(" "), "campus_keyword").alias(
            "query"
        ),
    )


def reply_parse_health(replies: DataFrame, posting_urls: DataFrame, search_log: DataFrame) -> DataFrame:
    """Per task: replies, usable replies, null replies, distinct subjects and orphan subjects."""
    usable = (
        F.when(F.col("task") == CLASSIFY, parse_verdict(F.col("response"))["usable"])
        .when(F.col("task") == EXTRACT, json_object(F.col("response")).isNotNull())
        .when(
            F.col("task") == SUGGEST,
            F.coalesce(
                F.try_variant_get(suggestion_payload(F.col("response")), "$.queries", "array<variant>").isNotNull(),
                F.lit(False),
            ),
        )
        .otherwise(F.lit(False))
    )
    counts = replies.groupBy("task").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.coalesce(usable, F.lit(False))).alias("usable"),
        F.count_if(F.col("response").isNull()).alias("null_responses"),
        F.count_distinct("subject").alias("subjects"),
    )
    subjects = replies.select("task", "subject").distinct()
    urls = posting_urls.select(F.col("job_url").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    batches = search_log.select(F.col("batch").cast("string").alias("_s")).distinct()
    known = urls.select(F.lit(True).alias("_url"), "_s").unionByName(batches.select(F.lit(False).alias("_url"), "_s"))
    is_url_task = F.col("task").isin(CLASSIFY, EXTRACT)
    subj = F.when(is_url_task, F.col("subject")).otherwise(tx.strip("subject").try_cast("int").cast("string"))
    orphans = (
        subjects.withColumn("_s", subj)
        .withColumn("_url", is_url_task)
        .join(known, ["_s", "_url"], "left_anti")
        .groupBy("task")
        .agg(F.count(F.lit(1)).alias("orphans"))
    )
    return counts.join(orphans, "task", "left").select(
        "task", "replies", "usable", "null_responses", "subjects", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans")
    )


def model_verdict_agreement(classified: DataFrame, replies: DataFrame) -> DataFrame:
    """Counts of (rule verdict, model verdict) among postings with a usable classify reply."""
    latest = latest_replies(replies, CLASSIFY).select(
        F.col("subject").alias("job_url"), parse_verdict(F.col("response")).alias("_v")
    )
    both = classified.join(latest.where("_v.usable"), "job_url").select(
        "seq", F.col("accepted").alias("rule_accepted"), F.col("_v.accepted").alias("model_accepted")
    )
    return one_per_seq(both).groupBy("rule_accepted", "model_accepted").agg(F.count(F.lit(1)).alias("n"))
