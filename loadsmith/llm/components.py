"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has a link.

    `links` has the columns a and b; direction, repeats and self-links don't matter.  Returns id
    and component.  Each round takes the smallest label among the neighbours and then the label of
    that label, so long chains shorten quickly; rounds are cut by reliable checkpoints.
    """
    checkpoint_root(links.sparkSession)
    both = (links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where("a <> b").distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        step = (labels.join(near, "id")
                .select("id", F.col("component").alias("before"), F.least("component", "near").alias("reached")))
        roots = labels.select(F.col("id").alias("reached"), F.col("component").alias("root"))
        moved = (step.join(roots, "reached", "left")
                 .select("id", "before", F.least("reached", "root").alias("component")).checkpoint())
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
