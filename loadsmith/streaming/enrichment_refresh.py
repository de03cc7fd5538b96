"""Keeping the enriched customer table current as profile rows arrive as a stream.

Each micro-batch of profile rows is enriched against the static sources (legal entities,
accounts, segment hierarchy) and its rows are added, so the table holds the enrichment of all
profile rows seen so far.  Each micro-batch is published as one snapshot labelled with its query
and epoch, so a replayed epoch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadsmith.operators import tables
from loadsmith.plans.enrich import ENRICHED_COLUMNS, enrich_customers
from loadsmith.streaming.epochs import epoch_label


def refresh_with_profiles(current: DataFrame, profiles: DataFrame, legal_entity: DataFrame,
                          account: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The table with ``profiles`` enriched.  The sources are static and every profile row is
    enriched by itself, so the rows of a customer's earlier profile rows stay right."""
    return current.select(*ENRICHED_COLUMNS).unionByName(enrich_customers(profiles, legal_entity, account, hierarchy))


def start_enrichment_refresh(spark: SparkSession, landing_dir: str, profile_schema: T.StructType,
                             legal_entity: DataFrame, account: DataFrame, hierarchy: DataFrame,
                             table: str, root: str, checkpoint_dir: str,
                             available_now: bool = True,
                             files_per_trigger: int = 1000) -> StreamingQuery:
    stream = (spark.readStream.schema(profile_schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))

    def each(batch_df: DataFrame, epoch: int) -> None:
        session = batch_df.sparkSession
        label = epoch_label(session, checkpoint_dir, epoch)
        tables.repoint_to_latest(session, table, root)
        if any(v["path"].endswith(label) for v in tables.read_versions(session, root)):
            return
        merged = refresh_with_profiles(tables.read_current(session, table), batch_df, legal_entity, account,
                                       hierarchy)
        path = tables.stage_snapshot(merged, root, label=label)
        tables.commit_snapshot(session, table, root, path)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
