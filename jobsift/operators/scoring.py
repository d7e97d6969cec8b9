"""Keyword scoring, rule classification, skill tags and requirement summaries.

All rules are plain JVM expressions (``contains`` tests folded into sums), so
they run inside whole-stage codegen with no Python hop.  Lexicons, catalogs
and thresholds are arguments defaulting to ``jobsift.config``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import text as tx
from jobsift.operators.normalize import cleaned_lines


def lexicon_score(col, lexicon: dict[str, int]) -> Column:
    """Sum of the weights of the lexicon terms found in the text, each term once."""
    c = tx._col(col)
    parts = [F.when(c.contains(term), F.lit(w)).otherwise(F.lit(0)) for term, w in lexicon.items()]
    return reduce(lambda a, b: a + b, parts, F.lit(0)).cast("int")


def classify_text(title: Column, description: Column) -> Column:
    """The text the classifier reads: lower(title) + LF + lower(description)."""
    return F.concat(F.lower(title), F.lit("\n"), F.lower(description))


def score_lexicon(postings: DataFrame, lexicons: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """AI, campus and negative keyword scores of each posting."""
    lexicons = config.LEXICONS if lexicons is None else lexicons
    x = postings.select("seq", classify_text(tx.text("title"), tx.text("description")).alias("_x"))
    return x.select(
        "seq", *[lexicon_score("_x", lex).alias(f"{name}_score") for name, lex in lexicons.items()]
    )


def with_verdict(
    df: DataFrame,
    title: str = "title",
    description: str = "description",
    lexicons: dict[str, dict[str, int]] | None = None,
) -> DataFrame:
    """Add accepted, match_score and match_reason from the rule classifier.

    The two text columns are read as given (null as '').
    """
    lex = config.LEXICONS if lexicons is None else lexicons
    ai_t, campus_t, neg_t = lex["ai"], lex["campus"], lex["negative"]
    t = F.lower(tx.text(title))
    x = F.concat(t, F.lit("\n"), F.lower(tx.text(description)))
    staged = df.withColumns({"_t": tx.fence(t), "_x": tx.fence(x)})
    scored = staged.withColumns(
        {
            "_ai": lexicon_score("_x", ai_t),
            "_campus": lexicon_score("_x", campus_t),
            "_neg": lexicon_score("_x", neg_t),
            "_tai": F.when(tx.contains_any("_t", ai_t), F.lit(config.CLASSIFY_TITLE_AI_BONUS)).otherwise(0),
            "_tcampus": F.when(
                tx.contains_any("_t", campus_t), F.lit(config.CLASSIFY_TITLE_CAMPUS_BONUS)
            ).otherwise(0),
        }
    )
    score = (F.col("_ai") + F.col("_campus") + F.col("_tai") + F.col("_tcampus") - F.col("_neg")).cast("int")
    accepted = (
        (F.col("_ai") >= config.CLASSIFY_MIN_AI)
        & (F.col("_campus") > 0)
        & (F.col("_campus") + F.col("_tcampus") >= config.CLASSIFY_MIN_CAMPUS_WITH_BONUS)
        & (F.col("_neg") <= config.CLASSIFY_MAX_NEGATIVE)
        & (score >= config.CLASSIFY_MIN_SCORE)
    )

    def part(name, c):
        return F.when(F.col(c) != 0, F.concat(F.lit(name + "="), F.col(c).cast("string")))

    reasons = F.concat_ws(
        ", ",
        part("ai_score", "_ai"),
        part("campus_score", "_campus"),
        part("title_ai_bonus", "_tai"),
        part("title_campus_bonus", "_tcampus"),
        part("negative_score", "_neg"),
    )
    reason = F.when(reasons == "", F.lit(config.NO_SIGNAL_REASON)).otherwise(reasons)
    out = scored.withColumns({"accepted": tx.fence(accepted), "match_score": score})
    out = out.withColumn(
        "match_reason",
        F.when(
            ~F.col("accepted") & (F.col("_neg") >= 3), F.concat(F.lit(config.NEGATIVE_REASON_PREFIX), reason)
        ).otherwise(reason),
    )
    return out.drop("_t", "_x", "_ai", "_campus", "_neg", "_tai", "_tcampus")


def classify_postings(postings: DataFrame) -> DataFrame:
    """Rule verdict, score and explanation for each posting."""
    return with_verdict(postings).select("seq", "accepted", "match_score", "match_reason")


def rejection_log(classified: DataFrame) -> DataFrame:
    """Rejected rows with their rule reason (title, company and URL as given, null as '')."""
    return classified.where(~F.col("accepted")).select(
        "seq",
        tx.text("job_url").alias("job_url"),
        tx.text("title").alias("title"),
        tx.text("company").alias("company"),
        F.col("match_reason").alias("reason"),
    )


def prescore(title: Column, description: Column, lexicons: dict[str, dict[str, int]] | None = None) -> Column:
    """Recall-oriented feed pre-score: 0 unless both AI and campus terms occur."""
    lex = config.LEXICONS if lexicons is None else lexicons
    d = F.lower(description)
    t = F.lower(title)
    ai = lexicon_score(d, lex["ai"])
    campus = lexicon_score(d, lex["campus"])
    neg = lexicon_score(t, lex["negative"])
    bonus = F.when(tx.contains_any(t, lex["ai"]), F.lit(config.PREFILTER_TITLE_AI_BONUS)).otherwise(0) + F.when(
        tx.contains_any(t, lex["campus"]), F.lit(config.PREFILTER_TITLE_CAMPUS_BONUS)
    ).otherwise(0)
    raw = F.greatest(F.lit(0), ai + campus + bonus - neg)
    return tx.fence(F.when((ai == 0) | (campus == 0), F.lit(0)).otherwise(raw).cast("int"))


def tag_expr(lower_text, catalog: dict[str, list[str]] | None = None) -> Column:
    """Sorted skill tags whose keywords occur in a lower-cased description."""
    catalog = config.TECH_TAG_CATALOG if catalog is None else catalog
    hits = [F.when(tx.contains_any(lower_text, kws), F.lit(tag)) for tag, kws in catalog.items()]
    return F.array_sort(F.array_compact(F.array(*hits)))


def tag_skills(postings: DataFrame) -> DataFrame:
    """Skill tags of each posting description (empty array when none apply)."""
    return postings.select("seq", tag_expr(F.lower(tx.text("description"))).alias("tech_tags"))


def _with_hint(items: str, lower: Column, hints: list[str]) -> Column:
    """The items of an array column whose lower-cased form holds one of the hints."""
    found = F.zip_with(F.col(items), lower, lambda item, low: F.when(tx.contains_any(low, hints), item))
    return F.array_compact(found)


def with_details(
    df: DataFrame, description: str = "description", hints: list[str] | None = None, max_chars: int | None = None
) -> DataFrame:
    """Add ``tech_tags`` and ``requirements``, the skill tags and extractive summary of a description.

    The summary is the first three cleaned lines with a hint; else the first three cleaned
    sentences (split on the raw text) with one; else the cleaned text; cut to ``max_chars`` code
    points.  Only lines that can hold a hint are cleaned: cleaning decodes entities and puts spaces for
    tags, so without an entity every word of a hint already stands in the raw line.  Each step is fenced,
    or Spark would repeat it wherever the next ones refer to it.
    """
    hints = config.REQUIREMENT_HINTS if hints is None else hints
    max_chars = config.MAX_SUMMARY_CHARS if max_chars is None else max_chars
    possible = ["&", *dict.fromkeys(hint.split()[0] for hint in hints)]
    raw = tx.text(description)
    rest = F.when(F.size("_found") == 0, raw)
    summary = F.when(F.size("_found") > 0, F.array_join("_found", " ")).otherwise(tx.clean("_rest"))
    steps = [
        {"_lines": tx.split_lines(description), "_lower": F.lower(raw)},
        {"_lines": _with_hint("_lines", tx.split_lines("_lower"), possible)},
        {"_lines": tx.clean_items("_lines")},
        # The tags wait for the step in Python, which ends the first piece of generated code before it gets too long.
        {"_found": F.slice(_with_hint("_lines", F.transform("_lines", F.lower), hints), 1, 3), "tech_tags": tag_expr("_lower")},
        {"_rest": rest, "_lines": F.split(rest, tx.SENTENCE_BREAK)},
        {"_lines": _with_hint("_lines", F.transform("_lines", F.lower), hints)},
        {"_lines": F.slice(F.filter(tx.clean_items("_lines"), lambda sentence: sentence != ""), 1, 3)},
        {"_found": F.coalesce("_lines", "_found")},
        {"requirements": F.substring(summary, 1, max_chars)},
    ]
    for step in steps:
        df = df.withColumns({name: tx.fence(value) for name, value in step.items()})
    return df.drop("_lines", "_lower", "_found", "_rest")


def summarize_requirements(postings: DataFrame) -> DataFrame:
    """Requirements summary of each posting, at most 320 characters."""
    return with_details(postings).select("seq", "requirements")


# Reference SQL (DuckDB dialect) over the stored tables, built from the default
# lexicons and catalog so that the SQL and the jobs share one list of terms.


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_score(col: str, lexicon: dict[str, int]) -> str:
    return "(" + " + ".join(f"CASE WHEN contains({col}, {_sql_str(t)}) THEN {w} ELSE 0 END" for t, w in lexicon.items()) + ")"


def _sql_any(col: str, terms) -> str:
    return "(" + " OR ".join(f"contains({col}, {_sql_str(t)})" for t in terms) + ")"


_SQL_POSTINGS = """
WITH p AS (SELECT DISTINCT seq, title, description FROM postings),
x AS (
    SELECT seq, lower(coalesce(title, '')) AS t,
           lower(coalesce(title, '')) || chr(10) || lower(coalesce(description, '')) AS x,
           lower(coalesce(description, '')) AS d
    FROM p
)"""

SCORE_LEXICON_SQL = (
    _SQL_POSTINGS
    + "\nSELECT seq, "
    + ", ".join(
        f"CAST({_sql_score('x', lex)} AS INTEGER) AS {name}_score" for name, lex in config.LEXICONS.items()
    )
    + "\nFROM x\n"
)

_SQL_VERDICT = (
    _SQL_POSTINGS
    + """,
s AS (
    SELECT seq, """
    + f"{_sql_score('x', config.AI_TERMS)} AS ai, {_sql_score('x', config.CAMPUS_TERMS)} AS campus, "
    + f"{_sql_score('x', config.NEGATIVE_TERMS)} AS neg, "
    + f"CASE WHEN {_sql_any('t', config.AI_TERMS)} THEN 2 ELSE 0 END AS tai, "
    + f"CASE WHEN {_sql_any('t', config.CAMPUS_TERMS)} THEN 2 ELSE 0 END AS tcampus"
    + """
    FROM x
), v AS (
    SELECT seq, ai, campus, neg, tai, tcampus,
           ai + campus + tai + tcampus - neg AS score,
           ai >= 3 AND campus > 0 AND campus + tcampus >= 2 AND neg <= 2 AND ai + campus + tai + tcampus - neg >= 6
               AS accepted,
           concat_ws(', ',
               CASE WHEN ai <> 0 THEN 'ai_score=' || ai END,
               CASE WHEN campus <> 0 THEN 'campus_score=' || campus END,
               CASE WHEN tai <> 0 THEN 'title_ai_bonus=' || tai END,
               CASE WHEN tcampus <> 0 THEN 'title_campus_bonus=' || tcampus END,
               CASE WHEN neg <> 0 THEN 'negative_score=' || neg END) AS parts
    FROM s
), verdicts AS (
    SELECT seq, accepted, CAST(score AS INTEGER) AS match_score,
           CASE WHEN NOT accepted AND neg >= 3 THEN 'rejected due to negative role signals: ' ELSE '' END
           || CASE WHEN parts = '' THEN 'no strong signal found' ELSE parts END AS match_reason
    FROM v
)"""
)

CLASSIFY_POSTINGS_SQL = _SQL_VERDICT + "\nSELECT seq, accepted, match_score, match_reason FROM verdicts\n"

TAG_SKILLS_SQL = (
    _SQL_POSTINGS
    + "\nSELECT seq, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {_sql_any('d', kws)} THEN {_sql_str(tag)} END" for tag, kws in config.TECH_TAG_CATALOG.items())
    + "], lambda tag: tag IS NOT NULL)) AS tech_tags\nFROM x\n"
)
