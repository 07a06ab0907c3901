"""Connected components of a table of links, by repeated shuffles of the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns `id`, `component`.

    `links` has the columns `a` and `b`, in any order and with repeats. Each round ties every
    node to the smallest neighbour that it or its neighbours know, which at least halves the
    distance to the component's smallest id; links that have collapsed disappear. No group is
    gathered: every step is a minimum per id or a join.
    """
    both = links.where(F.col("a") != F.col("b"))
    both = both.select("a", "b").unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels")
    edges = written(both.distinct(), "links")
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        # follow the label once: a label is an id of the same component and has a label itself
        follow = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        step = step.join(follow, "component", "left").select("id", F.least("component", "further").alias("component"), "before")
        step = written(step, "labels")
        labels = step.select("id", "component")
        if step.where(F.col("component") != F.col("before")).isEmpty():
            return labels
