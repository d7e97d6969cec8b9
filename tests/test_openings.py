"""Stays of openings on their boards, boards not configured yet, and openings reported as closed by a stream."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import prod
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from jobsift.operators import lifetimes as lt
from jobsift.streaming import openings as so


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def lifetimes_py(spells):
    """``spells``: (tags, length, closed)."""
    out = {}
    for tag in {t for tags, _, _ in spells for t in tags} | ({"all"} if spells else set()):
        own = [(length, closed) for tags, length, closed in spells if tag == "all" or tag in tags]
        ends = sorted({length for length, closed in own if closed})
        shares = [
            prod(1 - own.count((u, True)) / sum(length >= u for length, _ in own) for u in ends if u <= timedelta(days=d))
            for d in (7, 14, 30)
        ]
        out[tag] = (len(own), sum(closed for _, closed in own), *(pytest.approx(s) for s in shares))
    return out


def test_lifetimes_of_many_lengths(spark):
    """Made-up stays: equal lengths, lengths within one hour, stays beyond the last horizon, and none at all."""
    hours = [0, 0, 1, 1.2, 1.2, 1.7, 100, 168, 168.5, 336, 500, 720, 721, 900, 900]
    spells = [(["ML"] if i % 3 else [], timedelta(hours=h), i % 2 == 0) for i, h in enumerate(hours)]
    rows = [(tags, length // timedelta(microseconds=1), closed) for tags, length, closed in spells]
    df = spark.createDataFrame(rows, "tags array<string>, length long, closed boolean")
    assert {r[0]: tuple(r)[1:] for r in lt.opening_lifetimes(df).collect()} == lifetimes_py(spells)
    assert lt.opening_lifetimes(df.limit(0)).collect() == []


def closings_py(feeds, listed, grace=timedelta(days=14)):
    """``feeds``: (board, feed, time) of good feeds; ``listed``: feed -> {url: title}."""
    clock, periods, out = {}, {}, set()
    for board, feed, at in sorted(feeds, key=lambda f: f[1]):
        if at < clock.get(board, at):
            continue
        clock[board] = at
        for key, (first, last, title) in list(periods.items()):
            if key[0] == board and at - last >= grace:
                out.add((*key, first, last, last + grace, title))
                del periods[key]
        for url, title in listed.get(feed, {}).items():
            periods[board, url] = (periods.get((board, url), (at,))[0], at, title)
    return out


@pytest.mark.parametrize("size", [2, 5, 12])
def test_closings_do_not_depend_on_micro_batches(spark, tmp_path, size, monkeypatch):
    """Made-up feeds of two boards: late ones, equal times, gaps of exactly the grace time, a board that stops."""
    monkeypatch.setattr("jobsift.streaming.jobs.MERGE_EVERY", 2)
    days = [("x", 1, "ab"), ("y", 1, "a"), ("x", 5, "a"), ("x", 3, "b"), ("x", 15, "c"), ("x", 15, "ad"), ("x", 29, "a"),
            ("x", 30, ""), ("y", 2, "b"), ("x", 43, "ab"), ("x", 80, ""), ("y", 15, "b")]
    feeds = [(board, i, datetime(2026, 3, 1) + timedelta(days=day)) for i, (board, day, _) in enumerate(days)]
    listed = {i: {url: f"{url}{i}" for url in urls} for i, (_, _, urls) in enumerate(days)}
    log = so.StateLog(str(tmp_path), so.PERIODS, so.open_periods)
    got = []
    for batch, start in enumerate(range(0, len(days), size)):
        rows = [(*f, [(0, u, t) for u, t in listed[f[1]].items()]) for f in feeds[start : start + size]]
        schema = "board_token string, feed_id long, fetched_at timestamp, jobs array<struct<pos: int, job_url: string, title: string>>"
        closed, changed = so.advance(spark.createDataFrame(rows, schema), log.before(spark, batch))
        got += [tuple(r) for r in closed.collect()]
        log.append(changed, batch)
    want = closings_py(feeds, listed)
    assert sorted(got) == sorted(want) and len(want) >= 5
    assert log.latest(spark).where(F.col("job_url").isNotNull()).count() <= 1
