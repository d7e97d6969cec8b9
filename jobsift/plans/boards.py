"""Company boards that the crawl has come across but that are not configured yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import urls
from jobsift.operators import scoring as sc
from jobsift.operators.dedupe import global_rank
from jobsift.operators.normalize import entity_key
from jobsift.sources.feeds import GREENHOUSE, LEVER

BOARD = ["provider", "board_token"]


def with_board(df: DataFrame, url: str = "job_url") -> DataFrame:
    """Add the provider and token of the board that a URL belongs to; rows of no known provider go."""
    host = urls.domain(url)
    provider = F.when(host.endswith(config.GREENHOUSE_SUFFIX), GREENHOUSE).when(
        (host == config.LEVER_SOURCE) | host.endswith("." + config.LEVER_SOURCE), LEVER
    )
    token = F.get(F.filter(F.split(urls.path(url), "/"), lambda segment: segment != ""), 0)
    return df.withColumns({"provider": provider, "board_token": token}).dropna(subset=BOARD)


def accepted_openings(postings: DataFrame) -> DataFrame:
    """URL and entity key of the postings that the rules accept."""
    return sc.with_verdict(postings).where(F.col("accepted")).select("job_url", entity_key().alias("entity_key"))


def discover_boards(seen: DataFrame, openings: DataFrame, boards: DataFrame) -> DataFrame:
    """Boards without a row in ``boards``, ranked by the accepted openings seen on them, then by their URLs.

    ``seen`` holds every ``job_url`` met anywhere, ``openings`` the rows of ``accepted_openings``; repeats in
    either change nothing.  Tokens are compared as written.
    """
    known = boards.select(*BOARD)
    found = with_board(seen.select("job_url").distinct()).join(known, BOARD, "left_anti")
    found = found.groupBy(*BOARD).agg(F.count("*").alias("urls"))
    distinct = with_board(openings).select(*BOARD, "entity_key").distinct()
    counts = found.join(distinct.groupBy(*BOARD).agg(F.count("*").alias("openings")), BOARD, "left")
    order = [F.desc("openings"), F.desc("urls"), *[F.col(c) for c in BOARD]]
    return global_rank(counts.fillna(0, ["openings"]), order).select(*BOARD, "urls", "openings", "rank")
