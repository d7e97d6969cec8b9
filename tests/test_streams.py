"""Streams against their batch jobs.

Each test stages a stored table as files in key order, runs the stream over
the first files with ``availableNow`` (one file per micro-batch), stops,
stages the rest, restarts from the same checkpoint, and compares the final
output with the batch job over the whole table.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobsift import jobs as J
from jobsift.operators import outcomes as oc
from jobsift.sources import feeds as fd
from jobsift.sources.tables import read_table
from jobsift.streaming import jobs as sj

CHUNKS = 4


def staged_run(spark, folder, table, key, start):
    """Run ``start(stream, base)`` twice over a table staged in key-ordered chunks; return base."""
    df = read_table(spark, folder, table)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // CHUNKS + 1
    base = tempfile.mkdtemp(prefix="stream-test-")
    staging = f"{base}/incoming"

    def write_chunk(i):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(staging)

    def run():
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(staging)
        start(stream, base).awaitTermination()

    for i in range(CHUNKS // 2):
        write_chunk(i)
    run()
    for i in range(CHUNKS // 2, CHUNKS):
        write_chunk(i)
    run()
    return base


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_new_urls_once_across_restart(spark, odd):
    base = staged_run(spark, odd, "crawl_outcomes", "outcome_id",
                      lambda s, b: sj.stream_new_urls(s, f"{b}/out", f"{b}/checkpoint"))
    got = [r.job_url for r in spark.read.parquet(f"{base}/out").collect()]
    want = {r.job_url for r in read_table(spark, odd, "crawl_outcomes").where("job_url is not null").collect()}
    assert len(got) == len(set(got))
    assert set(got) == want


def test_source_funnel_stream_equals_batch(spark, odd):
    base = staged_run(spark, odd, "crawl_outcomes", "outcome_id",
                      lambda s, b: sj.stream_source_funnel(s, f"{b}/out", f"{b}/checkpoint"))
    got = sj.read_funnel(spark, f"{base}/out")
    want = oc.source_funnel(read_table(spark, odd, "crawl_outcomes"), keep_idle=False)
    assert rows(got) == rows(want)


def test_feed_stream_equals_batch(spark, odd):
    boards = read_table(spark, odd, "boards")
    base = staged_run(spark, odd, "board_feeds", "feed_id",
                      lambda s, b: sj.stream_ingest_feeds(s, boards, f"{b}/out", f"{b}/checkpoint"))
    got = spark.read.parquet(f"{base}/out/candidates").drop("batch")
    assert rows(got) == rows(J.ingest_board_feeds(spark, odd))
    bad = spark.read.parquet(f"{base}/out/quarantine").drop("batch")
    assert rows(bad) == rows(fd.quarantine(read_table(spark, odd, "board_feeds")))


def test_page_stream_equals_batch(spark, odd):
    base = staged_run(spark, odd, "job_pages", "page_id",
                      lambda s, b: sj.stream_parse_pages(s, f"{b}/out", f"{b}/checkpoint"))
    got = spark.read.parquet(f"{base}/out/rows").drop("batch")
    assert rows(got) == rows(J.parse_posting_pages(spark, odd))


def test_best_record_labels_equal_batch_audit(spark, odd):
    base = staged_run(spark, odd, "postings", "seq",
                      lambda s, b: sj.stream_best_record(s, f"{b}/out", f"{b}/checkpoint"))
    got = spark.read.parquet(f"{base}/out/labels").select("seq", "entity_key", "completeness", "label")
    assert rows(got) == rows(J.dedupe_audit(spark, odd))


def test_curated_table_stream_equals_batch(spark, odd):
    base = staged_run(spark, odd, "postings", "seq",
                      lambda s, b: sj.stream_curate_postings(s, f"{b}/out", f"{b}/checkpoint"))
    got = sj.curated_table(spark, f"{base}/out").drop("entity_key", "completeness")
    want = J.curate_postings(spark, odd).drop("rank")
    assert rows(got.select(*want.columns)) == rows(want)


def test_replaying_any_micro_batch_gives_the_same_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sj, "MERGE_EVERY", 2)
    log = sj.best_log(str(tmp_path))
    batches = [[("a", 3), ("b", 2)], [("a", 5)], [("a", 4), ("c", 1)], [("b", 7)], [("c", 0)], [("d", 1)]]
    want: dict[str, int] = {}
    for i, batch in enumerate(batches):
        for _ in range(2):  # the second time as after a stop before the micro-batch was committed
            assert dict(rows(log.before(spark, i))) == want
            log.append(spark.createDataFrame(batch, "entity_key string, best int"), i)
        for key, best in batch:
            want[key] = max(best, want.get(key, 0))
        assert dict(rows(log.latest(spark))) == want
    assert len(list((tmp_path / "state").glob("batch=*"))) < len(batches)


def test_stop_in_the_middle_of_a_state_write_loses_nothing(spark, odd, monkeypatch):
    monkeypatch.setattr(sj, "MERGE_EVERY", 2)
    write, calls = sj._append_batch, []

    def failing(df, table, batch_id):
        if table.endswith("/layer"):
            calls.append(batch_id)
            if calls == [0, 1, 2]:
                write(df.limit(1), table, batch_id)  # part of the rows arrive, then the job stops
                raise RuntimeError("stopped")
        write(df, table, batch_id)

    monkeypatch.setattr(sj, "_append_batch", failing)

    def start(stream, base):
        run = lambda: sj.stream_curate_postings(stream, f"{base}/out", f"{base}/checkpoint")
        if 2 in calls or not calls:
            return run()
        with pytest.raises(StreamingQueryException):
            run().awaitTermination()
        return run()

    base = staged_run(spark, odd, "postings", "seq", start)
    assert calls == [0, 1, 2, 2, 3]
    got = sj.curated_table(spark, f"{base}/out").drop("entity_key", "completeness")
    want = J.curate_postings(spark, odd).drop("rank")
    assert rows(got.select(*want.columns)) == rows(want)
