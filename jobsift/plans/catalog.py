"""Jobs across stored sources: one catalog of all that was seen, and the history of board openings.

Descriptions are long and only needed to judge a record, so they are dropped
before anything is shuffled by URL or opening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators.dedupe import group_rank
from jobsift.plans.curate import enrich
from jobsift.session import materialize

FEED, PAGE, POSTING = range(3)
RECORD_COLUMNS = ["origin", "id", "pos", "seen", "title", "company", "location", "salary", "description", "source", "job_url"]
VERSION_COLUMNS = ["title", "company", "location", "salary", "description"]


def as_records(rows: DataFrame, origin: int, key: str, seen: str, pos: str | None = None) -> DataFrame:
    """Jobs of one source as catalog records: where they come from, when they were seen, and their texts."""
    place = F.col(pos) if pos else F.lit(0)
    return rows.select(
        F.lit(origin).alias("origin"), F.col(key).alias("id"), place.alias("pos"), F.col(seen).alias("seen"), *RECORD_COLUMNS[4:]
    )


def catalog_records(classified: DataFrame) -> DataFrame:
    """Accepted records with tags, requirements, key and completeness, without description; each record once."""
    accepted = enrich(classified.where(F.col("accepted"))).drop("description", "accepted", "match_reason")
    return accepted.dropDuplicates(["origin", "id", "pos"])


def _best(records: DataFrame, key: str) -> DataFrame:
    """Per key the most complete record; among equals the earliest seen, then feeds, pages, postings in stored order."""
    order = F.struct("completeness", -F.unix_micros("seen"), -F.col("origin"), -F.col("id"), -F.col("pos"))
    return records.groupBy(key).agg(F.max_by(F.struct(*records.columns), order).alias("_best")).select("_best.*")


def url_states(flat: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every URL of the good feeds, and whether some board's latest good feed lists it."""
    latest = snapshots.select(F.col("snapshot_feed_id").alias("feed_id"), F.lit(True).alias("_latest"))
    listed = flat.where(F.col("job_url") != "").select("feed_id", "job_url").join(latest, "feed_id", "left")
    return listed.groupBy("job_url").agg(F.max(F.coalesce("_latest", F.lit(False))).alias("is_open"))


def build_catalog(records: DataFrame, states: DataFrame) -> DataFrame:
    """One row per opening: its best record, how often, where and when it was seen, and whether it is open.

    ``records`` come from ``catalog_records`` and should be stored, as they are read
    three times.  An opening is open if any of its URLs is, closed if they are
    listed in older feeds only, and null if no board ever listed them.
    """
    seen = records.groupBy("entity_key").agg(
        F.count("*").alias("records"),
        F.array_sort(F.collect_set(tx.nonempty("source"))).alias("sources"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    urls = records.select("entity_key", "job_url").distinct()
    state = urls.join(states, "job_url").groupBy("entity_key").agg(F.max("is_open").alias("is_open"))
    best = _best(_best(records, "job_url"), "entity_key")
    return best.join(seen, "entity_key").join(state, "entity_key", "left").select(
        "entity_key",
        *["title", "company", "location", "salary", "tech_tags", "requirements", "source", "job_url", "match_score"],
        *["records", "sources", "first_seen", "last_seen", "is_open"],
    )


def _numbered_fetches(feeds: DataFrame) -> DataFrame:
    """The good feeds of each board, numbered ``n`` in order."""
    good = feeds.where(F.col("quarantine").isNull()).select("board_token", "feed_id", "fetched_at")
    return group_rank(good, ["board_token"], [F.col("fetched_at"), F.col("feed_id")], name="n")


def _listed(flat: DataFrame, fetches: DataFrame) -> DataFrame:
    """Which feeds list which URL, with the place and a digest of its last row there."""
    return (
        flat.where(F.col("job_url") != "")
        .select("board_token", "feed_id", "job_url", "pos", F.xxhash64(*VERSION_COLUMNS).alias("texts"))
        .groupBy("board_token", "feed_id", "job_url")
        .agg(F.max("pos").alias("pos"), F.max_by("texts", "pos").alias("texts"))
        .join(fetches.select("feed_id", "n"), "feed_id")
    )


def board_state_at_visit(outcomes: DataFrame, feeds: DataFrame, flat: DataFrame) -> DataFrame:
    """What each board that ever lists a crawled URL said about it when the crawler recorded it.

    One row per outcome and board: the board's last good feed by then (``feed_id``); ``state`` (``listed`` in it,
    ``closed`` if only in earlier ones, else ``not_yet``); and when and by which title it was last listed by then.
    ``feeds`` and ``flat`` are as for ``opening_history``.

    Every feed holds until the next one.  Its span is cut into days, so a visit meets only the feeds of its
    own day, and runs of feeds that list a URL stand for the feeds themselves.
    """
    fetches = materialize(_numbered_fetches(feeds), "numbered_fetches")
    listed = materialize(_listed(flat, fetches), "listed_urls")
    following = fetches.select("board_token", (F.col("n") - 1).alias("n"), F.col("fetched_at").alias("until"))
    end = F.greatest(outcomes.agg(F.max("recorded_at")).scalar(), F.col("fetched_at"))
    spans = fetches.join(following, ["board_token", "n"], "left").withColumn("_end", F.coalesce("until", end))
    days = F.sequence(F.to_date("fetched_at"), F.to_date("_end"))
    spans = spans.select("board_token", "n", "feed_id", "fetched_at", "until", F.explode(days).alias("day"))

    boards = listed.select("board_token", "job_url").distinct()
    visits = outcomes.select("outcome_id", "job_url", "outcome", "recorded_at").join(boards, "job_url")
    during = (F.col("fetched_at") <= F.col("recorded_at")) & (F.col("until").isNull() | (F.col("recorded_at") < F.col("until")))
    then = visits.withColumn("day", F.to_date("recorded_at")).join(spans, ["board_token", "day"]).where(during)
    visits = visits.join(then.select("outcome_id", "board_token", "feed_id", "n"), ["outcome_id", "board_token"], "left")

    by_fetch = Window.partitionBy("board_token", "job_url").orderBy("n")
    runs = listed.withColumn("run", F.col("n") - F.row_number().over(by_fetch)).groupBy("board_token", "job_url", "run")
    runs = runs.agg(F.min("n").alias("first"), F.max("n").alias("last")).drop("run")
    begun = F.when(F.col("first") <= F.col("n"), F.least("last", "n"))
    states = visits.join(runs, ["board_token", "job_url"]).groupBy(*visits.columns).agg(F.max(begun).alias("shown"))
    shown = (
        listed.join(fetches.select("feed_id", "fetched_at"), "feed_id")
        .join(flat.select("feed_id", "pos", "title"), ["feed_id", "pos"])
        .select("board_token", "job_url", F.col("n").alias("shown"), F.col("fetched_at").alias("last_listed_at"), "title")
    )
    state = F.when(F.col("shown") == F.col("n"), "listed").when(F.col("shown").isNotNull(), "closed").otherwise("not_yet")
    return states.join(shown, ["board_token", "job_url", "shown"], "left").select(
        "outcome_id", "board_token", "outcome", "feed_id", state.alias("state"), "last_listed_at", "title"
    )


def opening_history(feeds: DataFrame, flat: DataFrame) -> DataFrame:
    """Versions of every opening of a board: when it appeared, changed, closed and came back.

    ``feeds`` carries ``quarantine``; ``flat`` holds the jobs of the good feeds and
    should be stored.  A version lasts as long as consecutive good feeds of the
    board list the URL with equal texts.  Versions are found on hashes of the texts;
    the texts themselves are fetched once per version.
    """
    fetches = _numbered_fetches(feeds)
    listed = _listed(flat, fetches)
    by_fetch = Window.partitionBy("board_token", "job_url").orderBy("n")
    before = F.lag("n").over(by_fetch)
    change = (
        F.when(before.isNull(), "opened")
        .when(before < F.col("n") - 1, "reopened")
        .when(F.lag("texts").over(by_fetch) != F.col("texts"), "changed")
    )
    versions = (
        listed.withColumns({"change": change, "again": F.lead("n").over(by_fetch)})
        .withColumn("version", F.count("change").over(by_fetch).cast("int"))
        .groupBy("board_token", "job_url", "version")
        .agg(
            F.max("change").alias("change"),
            F.min("n").alias("first"),
            F.max("n").alias("last"),
            F.max_by("again", "n").alias("again"),
            F.max_by("feed_id", "n").alias("feed_id"),
            F.max_by("pos", "n").alias("pos"),
        )
    )
    starts = fetches.select("board_token", F.col("n").alias("first"), F.col("fetched_at").alias("valid_from"))
    ends = fetches.select("board_token", (F.col("n") - 1).alias("last"), F.col("fetched_at").alias("valid_to"))
    dated = versions.join(starts, ["board_token", "first"]).join(ends, ["board_token", "last"], "left")
    still_listed = F.coalesce(F.col("again") == F.col("last") + 1, F.lit(False))
    dated = dated.withColumn("closed", F.col("valid_to").isNotNull() & ~still_listed)
    texts = flat.select("feed_id", "pos", *VERSION_COLUMNS)
    return dated.join(texts, ["feed_id", "pos"]).select(
        "board_token", "job_url", "version", "change", "valid_from", "valid_to", "closed", *VERSION_COLUMNS
    )
