"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import drop_scratch, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is connected with) for the ends of all edges ``a``, ``b``.

    Every node points at the least node it knows of.  In each round it takes the
    least pointer among its neighbours, then follows that pointer one step, so
    even long chains are settled in few rounds.  Each round is written to the
    shared checkpoint folder; nothing but a count comes to the driver.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    both, edges_path = scratch_table(both, "component-edges")
    start = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels, path = scratch_table(start, "component-labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("before")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = least.join(jump, "next").select("node", F.least("next", "further").alias("component"), "before")
        moved, new_path = scratch_table(moved, "component-labels")
        drop_scratch(spark, path)
        labels, path = moved.select("node", "component"), new_path
        if moved.where("component <> before").isEmpty():
            drop_scratch(spark, edges_path)
            return labels
