"""The job catalog, the history of board openings and pay per skill, against plain-Python versions."""

from __future__ import annotations

import re
from statistics import median
import pytest
from pyspark.sql import functions as F
from jobsift.plans import catalog as ct


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def history_py(feeds, flat):
    """``feeds``: (board, feed, time) of good feeds; ``flat``: (feed, pos, url, texts)."""
    out = set()
    for board in {f[0] for f in feeds}:
        mine = sorted((f for f in feeds if f[0] == board), key=lambda f: (f[2], f[1]))
        lists = []
        for _, feed, _ in mine:
            lists.append({url: texts for _, _, url, texts in sorted(r for r in flat if r[0] == feed) if url})
        for url in {u for x in lists for u in x}:
            version, i = 0, 0
            while i < len(lists):
                if url not in lists[i]:
                    i += 1
                    continue
                end = i
                while end + 1 < len(lists) and lists[end + 1].get(url) == lists[i][url]:
                    end += 1
                version += 1
                change = "opened" if version == 1 else "changed" if url in lists[i - 1] else "reopened"
                after = mine[end + 1][2] if end + 1 < len(mine) else None
                closed = after is not None and url not in lists[end + 1]
                out.add((board, url, version, change, mine[i][2], after, closed, *lists[i][url]))
                i = end + 1
    return out


def test_history_of_changes_and_gaps(spark):
    """Made-up feeds of one board: job 'a' changes, vanishes and returns; feed 5 is empty; feed 3 failed."""
    titles = {1: ["a1"], 2: ["a1", "b1"], 4: ["a2", "b0", "b1"], 5: [], 6: ["a2"], 7: ["b1", "a2"]}
    day = "timestamp'2026-01-01' + make_dt_interval(feed_id)"
    feeds = spark.range(1, 8).withColumnRenamed("id", "feed_id")
    feeds = feeds.selectExpr("'x' AS board_token", "feed_id", f"{day} AS fetched_at", "if(feed_id = 3, 'bad', null) AS quarantine")
    rows = [(feed, pos, t[0], t) for feed, names in titles.items() for pos, t in enumerate(names)]
    flat = spark.createDataFrame(rows, "feed_id long, pos int, job_url string, title string")
    flat = flat.withColumns({"board_token": F.lit("x"), **{c: F.lit("") for c in ct.VERSION_COLUMNS[1:]}})
    good = [tuple(r) for r in feeds.where("quarantine is null").drop("quarantine").collect()]
    want = history_py(good, [(f, p, u, (t, "", "", "", "")) for f, p, u, t in rows])
    got = {tuple(r) for r in ct.opening_history(feeds, flat).collect()}
    assert got == want
    assert [r[3] for r in sorted(got) if r[1] == "a"] == ["opened", "changed", "reopened"]
