"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root


def links_through(rows: DataFrame, member: str, shared: str) -> DataFrame:
    """Links (a, b) that connect all members which have a ``shared`` value in common.

    Members are linked to the smallest member with the same value, never to each other, so a
    value shared by n members costs n - 1 links.  Null values connect nothing.
    """
    pairs = rows.where(F.col(shared).isNotNull()).select(F.col(member).alias("a"), F.col(shared).alias("_value")).distinct()
    first = pairs.groupBy("_value").agg(F.min("a").alias("b"))
    return pairs.join(first, "_value").where("a <> b").select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has a link: one row (id, component) per id.

    ``links`` has the columns a and b, of one type that can be ordered; direction, repeats and
    links of an id to itself don't matter.  Each round ties the larger neighbours of every id to
    its smallest neighbour, then does the same among the smaller ones.  The links never become
    more, and they end as one star per component after a number of rounds that grows with the
    logarithm of the graph.  Neighbours are only reduced to their minimum, so an id with very
    many links is spread over tasks.  Each round is kept in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    ends = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges, before = links.where("a <> b").select(*ends).distinct().checkpoint(), None
    while True:
        digest = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if digest == before:
            break
        before = digest
        both = edges.union(edges.select("low", "high")).toDF("id", "near")
        nearest = both.groupBy("id").agg(F.least("id", F.min("near")).alias("least"))
        larger = both.join(nearest, "id").where("near > id").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        nearest = larger.groupBy("high").agg(F.min("low").alias("least"))
        # What an id was tied to is tied to the id's smallest neighbour, and so is the id itself.
        tied = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
        edges = larger.join(nearest, "high").select(tied.alias("high"), F.col("least").alias("low")).distinct().checkpoint()
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
