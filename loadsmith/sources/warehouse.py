"""Access to the warehouse tables, stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Tables the feed, enrichment and check-suite jobs read.
FEED_TABLES = ("student_feed", "departments", "feed_files")
ENRICHMENT_TABLES = ("business_profile", "legal_entities", "accounts", "segment_hierarchy")
SUITE_TABLES = ("suite_scripts", "suite_results", "suite_history")
CHECKED_TABLES = ("student_feed", "departments", "business_profile", "legal_entities",
                  "accounts", "segment_hierarchy")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table; Parquet keeps filters and projections pushed into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> None:
    """Register each table as a session view under its own name, for SQL over the warehouse.

    Opening a table lists its files and reads a footer for the schema; the tables are opened
    on a few driver threads at once."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(names)))) as pool:
        frames = list(pool.map(lambda n: read_table(spark, tables_dir, n), names))
    for name, df in zip(names, frames):
        df.createOrReplaceTempView(name)
