"""Word search over jobs: the best matches of many searches at once.

Jobs are scored by BM25.  Most jobs hold some frequent word of a search without
ever making its first ten, so they are never paired with it: a search first gets
a score that its k-th match reaches at least, and words too weak to reach it even
together bring up no jobs by themselves.  The result is the same as without this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions import text as tx
from jobsift.session import drop_scratch, materialize, scratch_table

SEARCH = ["role_keyword", "campus_keyword"]
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
DECIMALS = 6


def word_weights(jobs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """What each word of the vocabulary adds to a job's score.  ``jobs`` holds ``seq`` and ``words``."""
    total, mean = jobs.agg(F.count("*")).scalar(), jobs.agg(F.avg(F.size("words"))).scalar()
    counts = (
        jobs.select("seq", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(vocabulary, "word")
        .groupBy("seq", "length", "word")
        .agg(F.count("*").alias("f"))
    )
    n, f = F.col("n"), F.col("f")
    rarity = F.log(1 + (total - n + 0.5) / (n + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    weight = rarity * f * (SATURATION + 1) / (f + damping)
    return counts.join(counts.groupBy("word").agg(F.count("*").alias("n")), "word").select("seq", "word", weight.alias("weight"))


def leading_words(searches: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Per search the words (``leads``) of which each of its k best jobs holds at least one."""
    best = Window.partitionBy("word").orderBy(F.desc("weight"), "seq")
    top = weights.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k)
    bounds = top.groupBy("word").agg(
        F.max("weight").alias("most"), F.coalesce(F.max(F.when(F.col("_n") == k, F.col("weight"))), F.lit(0.0)).alias("kth")
    )
    weakest_first = Window.partitionBy(*SEARCH).orderBy("most", "word")
    words = searches.select(*SEARCH, "terms", F.explode("terms").alias("word")).join(bounds, "word")
    words = words.withColumns(
        {"_reach": F.sum("most").over(weakest_first), "_floor": F.max("kth").over(Window.partitionBy(*SEARCH))}
    )
    strong = words.where(F.col("_reach") >= F.col("_floor") - 2 * 10**-DECIMALS)
    return strong.groupBy(*SEARCH, "terms").agg(F.array_sort(F.collect_list("word")).alias("leads"))


def search_jobs(jobs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The k best jobs per distinct search, equal scores by ``seq``; a job must hold a word of the search.

    ``jobs`` holds seq, title, description and job_url, ``searches`` role_keyword and campus_keyword, whose case
    doesn't matter.  Null text counts as ''.
    """
    spark = jobs.sparkSession
    asked = searches.select(*[F.lower(c).alias(c) for c in SEARCH]).distinct()
    asked = asked.withColumn("terms", F.array_distinct(tx.words(F.concat_ws(" ", *SEARCH))))
    text = F.concat(tx.text("title"), F.lit(" "), tx.text("description"))
    stored, jobs_path = scratch_table(jobs.select("seq", "title", "job_url", tx.words(text).alias("words")), "searched_jobs")
    vocabulary = asked.select(F.explode("terms").alias("word")).distinct()
    weights, weights_path = scratch_table(word_weights(stored, vocabulary), "word_weights")

    vectors = weights.groupBy("seq").agg(F.map_from_entries(F.collect_list(F.struct("word", "weight"))).alias("vector"))
    vectors = vectors.select("seq", "vector", F.explode(F.map_keys("vector")).alias("lead"))
    leads = leading_words(asked, weights, k)
    # A job that holds several leading words is taken up by the first of them only.
    first = F.get(F.filter("leads", lambda word: F.map_contains_key("vector", word)), F.lit(0))
    pairs = leads.withColumn("lead", F.explode("leads")).join(vectors, "lead").where(first == F.col("lead"))
    score = F.aggregate("terms", F.lit(0.0), lambda sum_, word: sum_ + F.coalesce(F.try_element_at("vector", word), F.lit(0.0)))
    scored = pairs.select(*SEARCH, "seq", F.round(score, DECIMALS).alias("score"))
    order = Window.partitionBy(*SEARCH).orderBy(F.desc("score"), "seq")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    found = ranked.join(stored.select("seq", "title", "job_url"), "seq")
    found = materialize(found.select(*SEARCH, "rank", "seq", "title", "job_url", "score"), "search_matches")
    for path in (jobs_path, weights_path):
        drop_scratch(spark, path)
    return found
