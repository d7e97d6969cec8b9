"""How long openings stay listed, estimated so that those still open count fairly.

Leaving open ones out would favour short stays, and taking their age so far as
their length would too.  So the share still open is a product over the lengths at
which openings closed, each time among all that lasted as long (a product-limit
estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators import scoring as sc

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
HORIZONS = (7, 14, 30)  # days
ALL = "all"


def accepted_spells(history: DataFrame, feeds: DataFrame) -> DataFrame:
    """Unbroken stays of accepted openings on their boards: ``tags``, ``length`` (microseconds) and ``closed``.

    ``history`` holds the versions of ``opening_history``.  The first version of a stay decides whether it
    is accepted and gives its tags.  A stay that has not ended lasts until the board's last good feed.
    """
    begins = F.col("change") != "changed"
    judged = sc.with_verdict(history.withColumn("description", F.when(begins, F.col("description"))))
    tags = F.when(begins & F.col("accepted"), sc.tag_expr(F.lower(tx.text("description"))))
    versions = judged.select("board_token", "job_url", "version", "change", "valid_from", "valid_to", "closed", tags.alias("tags"))
    so_far = Window.partitionBy("board_token", "job_url").orderBy("version")
    stays = (
        versions.withColumn("spell", F.count(F.when(begins, 1)).over(so_far))
        .groupBy("board_token", "job_url", "spell")
        .agg(
            F.min("valid_from").alias("start"),
            F.max_by(F.struct("closed", "valid_to"), "version").alias("last"),
            F.first("tags", ignorenulls=True).alias("tags"),
        )
        .where(F.col("tags").isNotNull())
    )
    good = feeds.where(F.col("quarantine").isNull()).groupBy("board_token").agg(F.max("fetched_at").alias("seen"))
    end = F.when(F.col("last.closed"), F.col("last.valid_to")).otherwise(F.col("seen"))
    length = F.unix_micros(end) - F.unix_micros("start")
    return stays.join(good, "board_token").select("tags", length.alias("length"), F.col("last.closed").alias("closed"))


def opening_lifetimes(spells: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per tag, and for all spells together: how many, how many closed, and the share still open after each horizon.

    ``spells`` is read twice, so store it first.  Lengths are counted in two steps, by hour and within the hour, so no
    task holds all lengths of a tag.  Those beyond the last horizon share one row, since only their number matters.
    """
    tagged = spells.select(F.explode(F.array_union(F.array(F.lit(ALL)), "tags")).alias("tag"), "length", "closed")
    beyond = F.lit(max(horizons) * DAY + 1)
    lengths = (
        tagged.groupBy("tag", F.least("length", beyond).alias("length"))
        .agg(F.count("*").alias("n"), F.count_if("closed").alias("ended"))
        .withColumn("hour", F.floor(F.col("length") / HOUR))
    )
    longer = Window.partitionBy("tag").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = lengths.groupBy("tag", "hour").agg(F.sum("n").alias("_n"))
    hours = hours.select("tag", "hour", F.coalesce(F.sum("_n").over(longer), F.lit(0)).alias("later"))
    within = Window.partitionBy("tag", "hour").orderBy(F.desc("length"))
    at_risk = lengths.join(hours, ["tag", "hour"]).withColumn("at_risk", F.col("later") + F.sum("n").over(within))
    stay = 1 - F.col("ended") / F.col("at_risk")

    def still_open(days: int):
        share = F.product(F.when(F.col("length") <= days * DAY, stay))
        return F.coalesce(share, F.lit(1.0)).alias(f"open_{days}d")

    return at_risk.groupBy("tag").agg(
        F.sum("n").alias("spells"), F.sum("ended").alias("closed"), *[still_open(days) for days in horizons]
    )
