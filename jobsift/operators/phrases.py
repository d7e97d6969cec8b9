"""Phrases that tell accepted postings from rejected ones.

Nearly all phrases of a large collection are rare, and a rare phrase can't stand
out.  So phrases are first counted in a fixed number of buckets by their hash.  A
bucket's count is at least that of each phrase in it, so where even that is too
low for the final list, the phrases are never counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions import text as tx

BUCKETS = 1 << 20
DECIMALS = 6
_SCHEMA = "phrase string, accepted bigint, rejected bigint, score double"


def phrases(words: str) -> Column:
    """The distinct runs of one to three neighbouring words."""

    def join(runs, skipped: int) -> Column:
        return F.zip_with(runs, F.slice(words, skipped + 1, F.size(words)), lambda run, word: F.concat(run, F.lit(" "), word))

    pairs = join(F.col(words), 1)
    return F.array_distinct(F.array_compact(F.concat(F.col(words), pairs, join(pairs, 2))))


def log_likelihood_ratio(accepted: Column, rejected: Column, n_accepted: int, n_rejected: int) -> Column:
    """How far the verdicts of postings with a phrase are from those of postings without it."""
    total, held = F.lit(float(n_accepted + n_rejected)), accepted + rejected

    def part(n: Column, holders: Column, verdicts: int) -> Column:
        return F.when(n > 0, n * F.log(F.try_divide(n * total, holders * F.lit(float(verdicts))))).otherwise(0.0)

    return 2 * (
        part(accepted, held, n_accepted)
        + part(rejected, held, n_rejected)
        + part(n_accepted - accepted, total - held, n_accepted)
        + part(n_rejected - rejected, total - held, n_rejected)
    )


def emerging_terms(judged: DataFrame, top: int = 100, lexicons: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """The phrases most typical of accepted postings that no lexicon covers, best first.

    ``judged`` holds ``accepted`` and ``words``, one row per posting, and should be stored, as it is read four times.  A
    phrase counts once per posting.  It is covered if it holds a term of a lexicon or is part of one.  Without both
    accepted and rejected postings nothing stands out, and there are no rows.
    """
    lexicons = config.LEXICONS if lexicons is None else lexicons
    terms = [term for lexicon in lexicons.values() for term in lexicon]
    n_accepted, n_rejected = judged.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    if not n_accepted or not n_rejected:
        return judged.sparkSession.createDataFrame([], _SCHEMA)

    def best(held: DataFrame) -> DataFrame:
        counts = held.groupBy("phrase").agg(
            F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
        )
        covered = tx.contains_any("phrase", terms)
        for term in terms:
            covered = covered | F.lit(term).contains(F.col("phrase"))
        typical = F.col("accepted") * n_rejected > F.col("rejected") * n_accepted
        score = log_likelihood_ratio(F.col("accepted"), F.col("rejected"), n_accepted, n_rejected)
        scored = counts.where(typical & ~covered).withColumn("score", F.round(score, DECIMALS))
        return scored.orderBy(F.desc("score"), "phrase").limit(top)

    words = best(judged.select("accepted", F.explode(F.array_distinct("words")).alias("phrase")))
    found, lowest = words.agg(F.count("*"), F.min("score")).first()
    needed = lowest - 2 * 10**-DECIMALS if found == top else 0.0

    held = judged.select("accepted", F.explode(phrases("words")).alias("phrase"))
    held = held.withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS)))
    buckets = held.where("accepted").groupBy("bucket").agg(F.least(F.count("*"), F.lit(n_accepted)).alias("most"))
    reachable = log_likelihood_ratio(F.col("most"), F.lit(0), n_accepted, n_rejected) >= needed
    # At most BUCKETS rows, whatever the number of postings.
    return best(held.join(F.broadcast(buckets.where(reachable).select("bucket")), "bucket"))
