"""Names for micro-batches, by which a target's version log tells what it has applied."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def epoch_label(spark: SparkSession, checkpoint_dir: str, epoch: int) -> str:
    """The same for a micro-batch that runs again after a stop, and never that of another query:
    a query with a new checkpoint counts its epochs from 0 again, but has an id of its own."""
    metadata = spark.read.text(f"{checkpoint_dir}/metadata").first()[0]
    return f"{json.loads(metadata)['id']}_epoch{epoch}"
