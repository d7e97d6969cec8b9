"""Search result pages: anchors, canonical link targets, accepted links per page.

Anchor extraction is the only Python step (one parse per stored result
page); unwrapping redirects, domain tests, the visited anti-join and the
per-page first-k are Spark expressions, joins and a per-page window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import config
from jobsift.functions import html as hp
from jobsift.functions import urls
from jobsift.operators.search import canonical_domain

PROVIDER_PRIORITY = ["board", "duckduckgo", "bing"]


@F.udf(T.ArrayType(T.StringType()), useArrow=False)
def page_anchors(markup: str | None) -> list[str]:
    """href of every anchor of a page, in document order."""
    return hp.anchors(hp.parse(markup)) if markup is not None else []


def extract_links(results: DataFrame) -> DataFrame:
    """One row per anchor with an href, with its 0-based position in the page."""
    pages = results.where(F.col("html").isNotNull())
    return pages.select(
        "result_id", "query_id", "provider", F.posexplode(page_anchors(F.col("html"))).alias("pos", "href")
    ).withColumn("pos", F.col("pos").cast("int"))


def canonicalize(links: DataFrame, col: str = "href") -> DataFrame:
    """Add target_url, domain, source and company_hint of a link column."""
    df = links.withColumn("target_url", urls.target_url(F.col(col)))
    return df.withColumns(
        {
            "domain": urls.domain("target_url"),
            "company_hint": urls.company_hint("target_url"),
        }
    ).withColumn("source", urls.canonical_source(F.col("domain")))


def canonicalize_urls(links: DataFrame) -> DataFrame:
    """Canonical form of every distinct href."""
    return canonicalize(links.select("href").distinct()).select(
        "href", "target_url", "domain", "source", "company_hint"
    )


def result_links(results: DataFrame, search_log: DataFrame, visited: DataFrame) -> DataFrame:
    """Distinct, on-domain, unvisited links of each successful result page, with their position.

    DuckDuckGo links are unwrapped to their targets; Bing links stay as given.
    """
    links = extract_links(results.where(F.col("status").between(200, 299)))
    domains = search_log.select("query_id", "source_domain")
    url = F.when(F.col("provider") == "duckduckgo", urls.target_url(F.col("href"))).otherwise(F.col("href"))
    cand = (
        links.join(domains, "query_id")
        .withColumn("job_url", url)
        .where(F.col("job_url").startswith("http") & F.col("job_url").contains(F.col("source_domain")))
        .join(visited.select("job_url"), "job_url", "left_anti")
    )
    return cand.groupBy("result_id", "query_id", "provider", "job_url").agg(F.min("pos").alias("pos"))


def first_links(links: DataFrame, k: int) -> DataFrame:
    """The first k links of each result page, ranked."""
    w = Window.partitionBy("result_id").orderBy("pos")
    ranked = links.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("result_id", "query_id", "provider", "rank", "job_url")


def filter_links(results: DataFrame, search_log: DataFrame, visited: DataFrame, k: int | None = None) -> DataFrame:
    """First k distinct, on-domain, unvisited links of each successful result page."""
    return first_links(result_links(results, search_log, visited), config.RESULTS_PER_QUERY if k is None else k)


def board_rows(board: DataFrame, search_log: DataFrame) -> DataFrame:
    """Board answer rows of each query: the top candidates of its canonical domain.

    ``board`` holds per-source top candidates (source, rank, job_url).  A
    query's role, term and page do not change the board answer.
    """
    queries = search_log.select("query_id", canonical_domain("source_domain").alias("source"))
    return queries.join(board.select("source", "rank", "job_url"), "source").select(
        "query_id",
        F.lit("board").alias("provider"),
        F.lit(None).cast("long").alias("result_id"),
        "rank",
        "job_url",
    )


def first_provider(board_per_query: DataFrame, web: DataFrame) -> DataFrame:
    """Per query, the rows of the first provider with any: board feed, DuckDuckGo, Bing.

    ``board_per_query`` holds board rows already assigned to queries;
    ``web`` holds filter_links rows.  A failed or missing provider is empty.
    """
    cols = ["query_id", "provider", "result_id", "rank", "job_url"]
    rows = board_per_query.select(*cols).unionByName(web.select(*cols))
    prio = F.array_position(F.array(*[F.lit(p) for p in PROVIDER_PRIORITY]), F.col("provider"))
    # A query has at most a few links per result page, so its rows fit in one window.
    first = F.min(prio).over(Window.partitionBy("query_id"))
    return rows.withColumn("_first", first).where(prio == F.col("_first")).drop("_first")


def priority_union(board: DataFrame, web: DataFrame, search_log: DataFrame) -> DataFrame:
    """Per query, the rows of the first provider with any: board feed, DuckDuckGo, Bing.

    ``board`` holds per-source top candidates (source, rank, job_url); each
    query takes those of its canonical domain.  ``web`` holds filter_links rows.
    """
    return first_provider(board_rows(board, search_log), web)
