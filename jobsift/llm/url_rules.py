"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, _UPPER, _LOWER), F.substr(rest, F.length(host) + 1)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Verdict on each URL: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Of the rules that fit, the longest host plus path wins, then the
    longer host, then ``block``.  Where none fits, ``rule`` is null and the
    verdict is ``otherwise``.

    Every URL is expanded only into expressions of the shapes that rules have
    (labels in the host, length of the path).  Expressions meet rules on a short
    hash prefix and are confirmed by the full digest.  Each distinct host and
    path is judged once, so repeated URLs cost no more.  Null URLs are judged as
    empty, repeated rows stay, and further columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(pages[key].alias("key"), pages[url].alias("url")).select(
        "key", host.alias("host"), path.alias("path")
    )
    rules = rules.select("host", "path", "verdict").dropna().withColumns(
        {"rule": F.concat("host", "path"), "labels": F.size(F.split("host", r"\."))}
    )
    # As many shapes as there are host depths times path lengths, however many rules there are.
    shapes = rules.select("labels", F.length("path").alias("chars")).distinct().collect()
    if not shapes:
        return urls.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    expressions = F.array(
        *(
            F.when(
                (F.size("parts") >= s.labels) & (F.length("path") >= s.chars),
                F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)),
            )
            for s in shapes
        )
    )
    expanded = (
        urls.select("host", "path")
        .distinct()
        .withColumn("parts", F.split("host", r"\."))
        .select("host", "path", F.explode(F.array_distinct(F.array_compact(expressions))).alias("expression"))
        .select("host", "path", _digest(F.col("expression")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    )
    listed = rules.select(
        F.substring(_digest(F.col("rule")), 1, HASH_PREFIX).alias("short"),
        _digest(F.col("rule")).alias("rule_digest"),
        F.struct(
            F.length("rule").alias("size"), F.length("host").alias("host_size"), "verdict", "rule"
        ).alias("match"),  # "block" sorts after "allow"
    )
    best = (
        expanded.join(listed, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(otherwise)).alias("verdict"),
    )
