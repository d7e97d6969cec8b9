"""Openings reported as closed while board feeds arrive.

A board's clock is the time of its newest good feed.  An opening is closed once the
clock is ``grace`` past its last listing.  State is a log (see ``StateLog``) of open
periods and clocks; a period leaves it when it closes.  Openings are never
gathered by board, so a board that lists very many is spread over all tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import text as tx
from jobsift.session import drop_scratch, scratch_table
from jobsift.sources import feeds as fd
from jobsift.streaming.jobs import StateLog, _append_batch, _start

GRACE = timedelta(days=14)

#: Open periods, and the clock of each board as a row without URL.
PERIODS = T.StructType(
    [
        T.StructField("board_token", T.StringType()),
        T.StructField("job_url", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)
_COLUMNS = PERIODS.fieldNames()


def _closing(grace: timedelta) -> Column:
    """When a period closes unless it is listed again; plain elapsed time, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros("last_seen") + grace // timedelta(microseconds=1))


def _clocks(state: DataFrame) -> DataFrame:
    return state.where(F.col("job_url").isNull()).select("board_token", F.col("last_seen").alias("clock"))


def open_periods(rows: DataFrame, grace: timedelta = GRACE) -> DataFrame:
    """The newest row per opening and board, without the periods that have closed."""
    newest = rows.groupBy("board_token", "job_url").agg(
        F.max_by(F.struct(*_COLUMNS[2:]), F.struct("last_seen", "feed_id")).alias("_r")
    )
    newest = newest.select("board_token", "job_url", "_r.*")
    still_open = F.col("job_url").isNull() | (_closing(grace) > F.col("clock"))
    return newest.join(_clocks(newest), "board_token").where(still_open).select(*_COLUMNS)


def good_feeds(feeds: DataFrame) -> DataFrame:
    """Good feeds with the title of each URL they list, the last one where a URL is listed twice."""
    good = fd.read_feeds(feeds).where(F.col("quarantine").isNull())
    return good.select("board_token", "feed_id", "fetched_at", F.transform("jobs", lambda j: F.struct(j.pos, j.job_url, j.title)).alias("jobs"))


def on_time(feeds: DataFrame, clocks: DataFrame) -> DataFrame:
    """The feeds that are not older than an earlier one of their board."""
    earlier = Window.partitionBy("board_token").orderBy("feed_id").rowsBetween(Window.unboundedPreceding, -1)
    times = feeds.select("board_token", "feed_id", "fetched_at").join(clocks, "board_token", "left")
    newest = F.greatest("clock", F.max("fetched_at").over(earlier))
    return times.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("fetched_at") >= F.col("_newest")))


def advance(feeds: DataFrame, state: DataFrame, grace: timedelta = GRACE) -> tuple[DataFrame, DataFrame]:
    """What stored ``good_feeds`` rows change: the periods they close, and new rows for the state."""
    timely = on_time(feeds, _clocks(state)).select("board_token", "feed_id", "fetched_at")
    ticks = timely.groupBy("board_token").agg(F.max(F.struct("fetched_at", "feed_id")).alias("_t"))
    ticks = ticks.select("board_token", F.col("_t.fetched_at").alias("clock"), F.col("_t.feed_id").alias("feed_id"))
    listed = feeds.join(timely.select("feed_id"), "feed_id").select("board_token", "feed_id", "fetched_at", F.inline("jobs"))
    listed = (
        listed.where(F.col("job_url") != "")
        .groupBy("board_token", "job_url", "feed_id", "fetched_at")
        .agg(F.max_by("title", "pos").alias("title"))
        .withColumns({"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at"), "title": tx.clean("title")})
    )
    # Boards without a timely feed here can't close anything.
    before = state.where(F.col("job_url").isNotNull()).join(ticks.select("board_token"), "board_token", "left_semi")
    rows = listed.select(*_COLUMNS, F.lit(True).alias("new")).unionByName(before.withColumn("new", F.lit(False)))

    in_order = Window.partitionBy("board_token", "job_url").orderBy("last_seen", "feed_id")
    gap = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_order))
    begins = gap >= grace // timedelta(microseconds=1)
    periods = (
        rows.withColumn("begins", begins)
        .withColumn("period", F.count_if("begins").over(in_order))
        .groupBy("board_token", "job_url", "period")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max_by(F.struct("last_seen", "feed_id", "title"), F.struct("last_seen", "feed_id")).alias("_last"),
            F.max("new").alias("new"),
        )
        .select("board_token", "job_url", "first_seen", "_last.*", "new")
        .join(ticks.select("board_token", "clock"), "board_token")
        .withColumn("closed_at", _closing(grace))
    )
    closed = periods.where(F.col("closed_at") <= F.col("clock"))
    clocks = ticks.select(
        "board_token", F.lit(None).cast("string").alias("job_url"), F.col("clock").alias("first_seen"),
        F.col("clock").alias("last_seen"), "feed_id", F.lit(None).cast("string").alias("title"),
    )
    changed = periods.where(F.col("new") & (F.col("closed_at") > F.col("clock"))).select(*_COLUMNS).unionByName(clocks)
    return closed.select("board_token", "job_url", "first_seen", "last_seen", "closed_at", "title"), changed


def stream_close_openings(feeds: DataFrame, out: str, checkpoint: str, grace: timedelta = GRACE, trigger=None):
    """Report each listing period of an opening once its board has not listed it for ``grace``.

    Feeds must arrive in the order of ``feed_id``.  A feed older than an earlier one of its board is ignored, and
    feeds that failed close nothing.  An opening listed again after it closed begins a new period.  Results go to
    ``out/closed``.  Keep ``grace`` the same for the life of a checkpoint.
    """
    log = StateLog(f"{out}/state", PERIODS, lambda rows: open_periods(rows, grace))

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        arrived, arrived_path = scratch_table(good_feeds(df), "arrived_feeds")
        state, state_path = scratch_table(log.before(spark, batch_id), "open_periods")
        closed, changed = advance(arrived, state, grace)
        _append_batch(closed, f"{out}/closed", batch_id)
        log.append(changed, batch_id)
        for path in (arrived_path, state_path):
            drop_scratch(spark, path)

    return _start(feeds, "close_openings", checkpoint, handle, trigger)
