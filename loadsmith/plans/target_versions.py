"""The student target with every version kept readable, at a cost that follows the size of the deltas."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import fresh_database, work_dir
from loadsmith.operators.change_sets import SharedVersions
from loadsmith.operators.tables import small_frame
from loadsmith.plans import feed, feed_sql
from loadsmith.sources.warehouse import read_table

TARGET = T.StructType([T.StructField(c, T.StringType()) for c in feed.TARGET_COLUMNS])
STORAGE_COLUMNS = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", "resolved_rows", "rows", "rows_written")])

# The first three columns of version_storage, from a replay that applies one batch after another.
VERSION_ROWS = "WITH RECURSIVE " + feed_sql.REPLAY_STATES + """
SELECT b AS batch_id, (SELECT count(*) FROM resolved WHERE batch_id = b) AS resolved_rows,
       count(*) FILTER (NOT marker) AS "rows"
FROM state GROUP BY b
"""


def load_target(spark: SparkSession, tables_dir: str, root: str) -> SharedVersions:
    """Apply all batches of the staged feed to the student target under `root`, one version for each."""
    staged = read_table(spark, tables_dir, "student_feed")
    last = staged.agg(F.max("batch_id")).first()[0]
    batches = range(last + 1) if last is not None else []
    target = SharedVersions(spark, root, TARGET, "st_id")
    target.apply(feed.resolve_departments(staged, read_table(spark, tables_dir, "departments"), keep=("batch_id",)), batches)
    return target


def version_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version of the student target: the rows its batch brought, the rows that it reads, and the rows stored for it.

    Every version is read back to count its rows.
    """
    target = load_target(spark, tables_dir, work_dir(spark, "student_versions"))
    log = target.log()
    if log:
        target.show_latest(f"{fresh_database(spark, 'versions')}.student_target")
    brought = {row["batch_id"]: row["n_rows"] for row in log if not row["whole"]}
    stored = {b: sum(row["n_rows"] for row in log if row["batch_id"] == b) for b in brought}
    with ThreadPool(4) as pool:
        count = inheritable_thread_target(spark)(lambda b: spark.sql(target.query(b, log)).agg(F.count("*")).first()[0])
        read = dict(zip(brought, pool.map(count, brought)))
    return small_frame(spark, [(b, brought[b], read[b], stored[b]) for b in brought], STORAGE_COLUMNS)
