"""Listings traced to their originals, and what boards listed at each visit, against plain Python over whole tables."""

from __future__ import annotations

import re
from datetime import datetime
import pyarrow.parquet as pq
import pytest
from jobsift.plans import catalog


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_state_follows_the_last_good_feed_by_the_time_of_the_visit(spark):
    """Made-up feeds: listed on days 2 and 3, gone on day 5 (an empty feed), back on day 9; day 7 failed."""

    def day(n, hour=0):
        return datetime(2026, 3, n, hour)

    feeds = [("b", 1, day(1), None), ("b", 2, day(2), None), ("b", 3, day(3), None), ("b", 5, day(5), None), ("b", 7, day(7), "status 500"), ("b", 9, day(9), None)]
    flat = [("b", n, 0, "u", title, "", "", "", "") for n, title in ((2, "Old"), (3, "New"), (9, "Back"))] + [("b", 1, 0, "v", "Other", "", "", "", "")]
    columns = ", ".join(f"{name} string" for name in catalog.VERSION_COLUMNS)
    visits = [(0, "u", day(1, 5)), (1, "u", day(2)), (2, "u", day(4)), (3, "u", day(8)), (4, "u", day(20)), (5, "v", day(1)), (6, "w", day(4)), (7, None, day(4)), (8, "v", datetime(2026, 2, 1))]
    got = catalog.board_state_at_visit(
        spark.createDataFrame([(i, url, "added", at) for i, url, at in visits], "outcome_id long, job_url string, outcome string, recorded_at timestamp"),
        spark.createDataFrame(feeds, "board_token string, feed_id long, fetched_at timestamp, quarantine string"),
        spark.createDataFrame(flat, f"board_token string, feed_id long, pos int, job_url string, {columns}"),
    )
    assert {r.outcome_id: (r.feed_id, r.state, r.last_listed_at, r.title) for r in got.collect()} == {
        0: (1, "not_yet", None, None),
        1: (2, "listed", day(2), "Old"),
        2: (3, "listed", day(3), "New"),
        3: (5, "closed", day(3), "New"),
        4: (9, "listed", day(9), "Back"),
        5: (1, "listed", day(1), "Other"),
        8: (None, "not_yet", None, None),
    }
