"""Keeping the student target current from a stream of staged feed batches.

Each micro-batch may carry one or more feed batches, or parts of them; they are merged in batch
order, one snapshot per new batch, all written by one job (``merge_feed_part``).  The version log
records the query and epoch of each merge, so a micro-batch replayed after a restart changes
nothing.  Target rows keep their batch: a batch may be spread over several micro-batches, and one
that arrives late never replaces newer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadsmith.plans.feed_jobs import merge_feed_part
from loadsmith.streaming.epochs import epoch_label


def start_feed_upsert(spark: SparkSession, landing_dir: str, feed_schema: T.StructType,
                      departments: DataFrame, table: str, root: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Stream staged feed files (one or more batches per file, files taken oldest first) into
    the target table."""
    stream = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))

    def each(batch_df: DataFrame, epoch: int) -> None:
        session = batch_df.sparkSession
        merge_feed_part(session, batch_df, departments, table, root, epoch_label(session, checkpoint_dir, epoch))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
