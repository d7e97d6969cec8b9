"""Dedupe, arrival cut, export order and merges, against plain-Python versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsift.operators import dedupe as dd
from jobsift.plans import curate as cu
from jobsift.sources.tables import postings

JOBS = "seq long, entity_key string, job_url string, completeness int"


def jobs_frame(spark, rows):
    return spark.createDataFrame(rows, JOBS)


def audit_py(rows):
    best, out = {}, {}
    for seq, key, _url, comp in sorted(rows):
        if key not in best:
            out[seq], best[key] = "added", comp
        elif comp > best[key]:
            out[seq], best[key] = "replaced", comp
        else:
            out[seq] = "duplicate"
    return out


def best_py(rows):
    def pick(items, key_index):
        best = {}
        for r in sorted(items):
            k = r[key_index]
            if k not in best or r[3] > best[k][3]:
                best[k] = r
        return list(best.values())

    return sorted(pick(pick(rows, 2), 1))


def cut_py(rows, n):
    if n <= 0:
        return []
    firsts = {}
    for seq, key, *_ in sorted(rows):
        firsts.setdefault(key, seq)
    order = sorted(firsts.values())
    if len(order) < n:
        return sorted(rows)
    return [r for r in sorted(rows) if r[0] <= order[n - 1]]


def test_audit_example(spark):
    rows = [(1, "k", "u1", 3), (2, "k", "u2", 3), (3, "k", "u3", 5), (4, "k", "u4", 4)]
    got = {r.seq: r.label for r in dd.dedupe_audit(jobs_frame(spark, rows)).collect()}
    assert got == {1: "added", 2: "duplicate", 3: "replaced", 4: "duplicate"}


def test_cut_example_and_edges(spark):
    rows = [(1, "a", "u1", 1), (2, "a", "u2", 1), (3, "b", "u3", 1), (4, "a", "u4", 1), (5, "c", "u5", 1)]
    df = jobs_frame(spark, rows)
    assert sorted(r.seq for r in dd.take_until_target(df, 2).collect()) == [1, 2, 3]
    assert dd.take_until_target(df, 0).count() == 0
    assert dd.take_until_target(df, 10).count() == 5
    assert dd.take_until_target(df, None).count() == 5


@pytest.fixture(scope="module")
def accepted_rows(spark, small):
    acc = cu.accepted_jobs(postings(spark, small))
    return [tuple(r) for r in acc.select("seq", "entity_key", "job_url", "completeness").collect()]


def test_dedupe_best_matches_python(spark, accepted_rows):
    got = sorted(tuple(r) for r in dd.dedupe_best(jobs_frame(spark, accepted_rows)).collect())
    assert got == best_py(accepted_rows)
    assert len({r[2] for r in got}) == len(got) and len({r[1] for r in got}) == len(got)


def test_dedupe_best_is_idempotent(spark, accepted_rows):
    once = dd.dedupe_best(jobs_frame(spark, accepted_rows))
    assert sorted(once.collect()) == sorted(dd.dedupe_best(once).collect())


def test_dedupe_audit_matches_python(spark, accepted_rows):
    got = {r.seq: r.label for r in dd.dedupe_audit(jobs_frame(spark, accepted_rows)).collect()}
    assert got == audit_py(accepted_rows)


@pytest.mark.parametrize("n", [0, 1, 7, 50, 10_000])
def test_take_until_target_matches_python(spark, accepted_rows, n):
    got = sorted(tuple(r) for r in dd.take_until_target(jobs_frame(spark, accepted_rows), n).collect())
    assert got == cut_py(accepted_rows, n)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("seq"), (F.col("id") % 3).cast("string").alias("g"))
    ranked = dd.global_rank(df, [F.col("g"), F.col("seq")], partitions=5).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 1001))
    assert [(r.g, r.seq) for r in by_rank] == sorted((r.g, r.seq) for r in ranked)


def test_merging_batches_equals_dedupe_of_all(spark, accepted_rows):
    df = jobs_frame(spark, accepted_rows)
    mid = sorted(r[0] for r in accepted_rows)[len(accepted_rows) // 2]
    stored = dd.best_per_url(df.where(F.col("seq") < mid))
    batch = df.where(F.col("seq") >= mid)
    once = dd.merge_batch(stored, batch)
    twice = dd.merge_batch(once, batch)
    want = sorted(tuple(r) for r in dd.dedupe_best(df).collect())
    assert sorted(tuple(r) for r in dd.curated_view(once).collect()) == want
    assert sorted(tuple(r) for r in dd.curated_view(twice).collect()) == want


def test_url_moving_to_another_key_keeps_the_other_keys_job(spark):
    old = [(1, "k", "A", 5), (2, "k", "B", 3)]
    new = [(3, "k2", "A", 6)]
    stored = dd.best_per_url(jobs_frame(spark, old))
    merged = dd.curated_view(dd.merge_batch(stored, jobs_frame(spark, new)))
    assert sorted(r.seq for r in merged.collect()) == [2, 3]


def test_group_rank_equals_a_window_rank_for_any_partitioning(spark):
    from pyspark.sql import Window

    rows = [(g, v, i) for i, (g, v) in enumerate([("a", 3), ("a", 1), (None, 2), ("b", 5), ("a", 3), ("b", 1)] * 7)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    order = [F.col("v").desc(), F.col("i")]
    want = sorted(
        (r.i, r.rank) for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    )
    for parts in (1, 3, 8):
        got = sorted((r.i, r.rank) for r in dd.group_rank(df, ["g"], order, partitions=parts).collect())
        assert got == want


def test_audit_labels_same_with_heavy_pairs_broadcast_or_shuffled(spark, accepted_rows):
    df = jobs_frame(spark, accepted_rows)
    cols = ["seq", "entity_key", "completeness", "label"]
    all_heavy = sorted(tuple(r) for r in dd.dedupe_audit(df, heavy_share=0.0).select(*cols).collect())
    all_light = sorted(tuple(r) for r in dd.dedupe_audit(df, heavy_share=1.01).select(*cols).collect())
    assert all_heavy and all_heavy == all_light


def test_ranks_of_many_wide_rows_are_dense_and_in_order(spark):
    rows = spark.range(50_000).select(
        F.expr("id * 7919 % 50000").alias("seq"),
        F.expr("concat('source ', id % 3)").alias("source"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("description"),
    )
    ranked = dd.global_rank(rows, [F.col("source"), F.col("seq")], partitions=8).select("rank", "source", "seq").toPandas()
    ranked = ranked.sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, 50_001))
    pairs = list(zip(ranked["source"], ranked["seq"], strict=True))
    assert pairs == sorted(pairs)
    own = dd.group_rank(rows, ["source"], [F.col("seq")], partitions=8).select("source", "rank").toPandas()
    assert all(sorted(x["rank"]) == list(range(1, len(x) + 1)) for _, x in own.groupby("source"))
