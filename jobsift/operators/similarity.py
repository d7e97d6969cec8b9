"""Postings grouped by the opening they describe, by similar title, company and location.

Copies of one opening come back under new URLs with the title, company and
location spelled differently ('Acme, Inc.' / 'ACME' / 'Acme LLC',
'Remote - US' / 'Remote, US'); the description is often rewritten entirely.
So postings are compared by their normalized title, company and location, and
by their description only if they have none of these.

Equal texts are compared once, however many postings have them.  Texts whose
MinHash signatures agree on a whole band share a bucket, and each is compared
with a few heads of its buckets rather than with every other text there, so
comparisons grow linearly with the data.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.operators.components import connected_components
from jobsift.operators.normalize import entity_key
from jobsift.session import drop_scratch, materialize, scratch_table
from jobsift.sources.tables import one_per_seq

#: Texts at the threshold of 0.8 share a bucket with a probability of 0.998.
BANDS, BAND_SIZE = 12, 4
#: Texts of a bucket that all others in it are compared with.
HEADS = 4
SHINGLE_CHARS = 3


def shingles(col: Column, k: int = SHINGLE_CHARS) -> Column:
    """Distinct character k-grams of a text (the text itself when shorter than k)."""
    n = F.length(col)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: F.substring(col, i, k))
    return F.array_distinct(grams)


def _masks(num_hashes: int) -> list[int]:
    """Fixed 64-bit XOR masks, one per signature position (signed for Spark longs)."""
    rng = random.Random(20260105)
    out = []
    for _ in range(num_hashes):
        m = rng.getrandbits(64)
        out.append(m - (1 << 64) if m >= 1 << 63 else m)
    return out


def _buckets(texts: DataFrame) -> DataFrame:
    """The bucket of every text ``id`` in every band.

    Signature position i is the least ``shingle hash XOR mask_i``.  The minimums
    are one grouped aggregation, combined map-side, so the work stays in generated code.
    """
    hashed = texts.select("id", F.explode("shingles").alias("_h"))
    masks = _masks(BANDS * BAND_SIZE)
    least = hashed.groupBy("id").agg(*[F.min(F.col("_h").bitwiseXOR(F.lit(m))).alias(f"_m{i}") for i, m in enumerate(masks)])
    bands = [F.xxhash64(F.lit(b), *[f"_m{b * BAND_SIZE + i}" for i in range(BAND_SIZE)]) for b in range(BANDS)]
    return least.select("id", F.explode(F.array(*bands)).alias("bucket"))


def _links(texts: DataFrame, buckets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of a text and a head of one of its buckets that are similar enough."""
    salted = [F.struct(F.xxhash64("id", F.lit(i)), "id") for i in range(HEADS)]
    heads = buckets.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.array_distinct(F.array(*[F.min(s)["id"] for s in salted])).alias("heads")
    )
    met = buckets.join(heads.where("n > 1"), "bucket").select(F.col("id").alias("a"), F.explode("heads").alias("b"))
    met = met.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # Sizes alone rule out most pairs, so they are compared before the shingles are brought together.
    a, b = (texts.select(F.col("id").alias(side), F.size("shingles").alias(f"n_{side}")) for side in "ab")
    close = F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b")
    met = met.join(a, "a").join(b, "b").where(close).select("a", "b")
    a, b = (texts.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")) for side in "ab")
    shared, either = F.size(F.array_intersect("shingles_a", "shingles_b")), F.size("shingles_a") + F.size("shingles_b")
    alike = shared >= F.lit(threshold) * (either - shared)
    return met.join(a, "a").join(b, "b").where(alike).select("a", "b")


def group_by_opening(postings: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For every posting ``seq``, its ``opening`` (the least seq in the group) and how many ``postings`` that has.

    Postings are linked if their texts have at least ``threshold`` of their
    distinct character 3-grams in common, and linked postings form a group.
    Re-delivered copies count once.  Postings without any text form one group.
    """
    spark = postings.sparkSession
    key = entity_key()
    text = F.when(key == "||", F.lower(F.trim(tx.text("description")))).otherwise(key)
    rows = postings.select("seq", text.alias("text"))
    ids, ids_path = scratch_table(one_per_seq(rows.select("seq", F.xxhash64("text").alias("id"))), "posting_texts")
    texts, texts_path = scratch_table(rows.select(F.xxhash64("text").alias("id"), "text").distinct(), "distinct_texts")
    hashed = F.transform(shingles(F.col("text")), lambda shingle: F.xxhash64(shingle))
    texts, shingles_path = scratch_table(texts.select("id", hashed.alias("shingles")), "text_shingles")
    buckets, buckets_path = scratch_table(_buckets(texts), "text_buckets")
    groups = connected_components(_links(texts, buckets, threshold)).withColumnRenamed("node", "id")
    # Summed up per text first, so that an opening posted endlessly is one row here.
    per_text = ids.groupBy("id").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n")).join(groups, "id", "left")
    per_text = per_text.withColumn("component", F.coalesce("component", "id"))
    openings = per_text.groupBy("component").agg(F.min("first").alias("opening"), F.sum("n").alias("postings"))
    named = per_text.select("id", "component").join(openings, "component").select("id", "opening", "postings")
    result = materialize(ids.join(named, "id").select("seq", "opening", "postings"), "openings")
    for path in (ids_path, texts_path, shingles_path, buckets_path):
        drop_scratch(spark, path)
    return result
