"""Picking the most frequent values out of a large table of counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_common(counts: DataFrame, value: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The values (long) with the highest n and their n, sorted by value; at most `limit`.

    Values that share the n at the edge are all taken or all left.  Only the number of values per n
    and the chosen values reach the driver.
    """
    total, least = 0, None
    steps = F.when(F.col("n") < 1000, F.col("n")).otherwise(F.floor(F.log2("n") * 64) + 1000)
    for row in counts.groupBy(steps.alias("step")).agg(F.count("*").alias("values"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        total += row["values"]
        if total > limit:
            break
        least = row["n"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = counts.where(F.col("n") >= least).select(F.col(value).alias("value"), "n").toPandas().sort_values("value")
    return found["value"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
