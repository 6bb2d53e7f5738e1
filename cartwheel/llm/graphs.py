"""Connected components of links between ids, without collecting any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.steps import written_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the ends of ``links`` (``a``, ``b``).

    Every round gives each node the smallest label around it and then that
    label's own label, so a label's reach doubles.  Labels are written as a table
    each round, which survives lost executors.  Checkpoints would carry what Spark
    knows of their columns from round to round, and planning would slow down.
    """
    both = written_table(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = written_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while not labels.isEmpty():
        around = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = labels.join(around, "node").select("node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        own = labels.select(F.col("node").alias("next"), F.col("component").alias("of_next"))
        moved = written_table(nearest.join(own, "next").select("node", F.least("next", "of_next").alias("component"), "old"))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            break
    return labels
