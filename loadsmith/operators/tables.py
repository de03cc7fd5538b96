"""Table declaration, writes and table maintenance through the session catalog.

Only data-source tables are used (``USING parquet`` / ``USING csv``), so nothing depends on Hive
support.  Writes go through Spark's committers; a table that is being read is never overwritten in
place: new content goes to a new version folder and the table is then pointed at it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import unique_suffix


def small_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame of a few driver-side rows (version logs, statement checks), built from
    literals inside the JVM so no Python worker is started."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                          fmt: str = "parquet", options: dict | None = None,
                          if_not_exists: bool = False) -> DataFrame:
    """Declare a typed table over data at ``location`` and return it.

    The declaration writes no data; dropping the table later leaves the files in place.
    """
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{_quote(k)} = {_quote(str(v))}" for k, v in options.items()) + ")"
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{name} ({schema_ddl}) USING {fmt}{opts} LOCATION {_quote(location)}")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Drop a table from the catalog; data of an external table stays at its location."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{name}")


def drop_recreate_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                        fmt: str = "parquet") -> DataFrame:
    """Drop a table if it exists and declare it again over the same location.  The rows stored
    there come back."""
    drop_table(spark, name, if_exists=True)
    return create_external_table(spark, name, schema_ddl, location, fmt=fmt)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a table reads from, as recorded in the catalog."""
    rows = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .where(F.col("col_name") == "Location").select("data_type").collect())
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0][0]


def table_provider(spark: SparkSession, name: str) -> str:
    rows = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .where(F.col("col_name") == "Provider").select("data_type").collect())
    return rows[0][0] if rows else ""


def parquet_overwrite(spark: SparkSession, df: DataFrame, path: str,
                      table: str | None = None) -> None:
    """Replace the content of a Parquet folder with ``df``; refresh ``table`` if one reads it,
    so no stale file listing survives.

    The old files at ``path`` are deleted by Spark's overwrite: this is for folders whose
    content is meant to be replaced.  ``df`` must not read from ``path`` itself.  To keep the
    old content readable, use ``publish_snapshot``, which never deletes anything."""
    df.write.mode("overwrite").parquet(path)
    if table:
        spark.catalog.refreshTable(table)


def insert_select(spark: SparkSession, source: str, target: str) -> None:
    """Append every row of table ``source`` to table ``target``, columns matched by position."""
    spark.table(source).write.insertInto(target)


def clear_table(spark: SparkSession, name: str) -> None:
    """Empty a table while keeping its definition, format and location: an insert-overwrite of
    no rows of the table's own schema."""
    empty = small_frame(spark, [], spark.table(name).schema)
    empty.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def append_to_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` matching columns by name, case-insensitively; columns the
    relation lacks are filled with nulls, and an unknown column raises."""
    target = spark.table(name).schema
    by_lower = {c.lower(): c for c in df.columns}
    unknown = set(by_lower) - {f.name.lower() for f in target.fields}
    if unknown:
        raise ValueError(f"columns {sorted(unknown)} are not in table {name}")
    cols = [F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
            if f.name.lower() in by_lower else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.fields]
    df.select(*cols).write.insertInto(name)


def save_as_table(df: DataFrame, name: str) -> DataFrame:
    """Create a managed table from ``df`` under a required name; fail if it already exists."""
    if not isinstance(name, str) or not name.strip():
        raise ValueError("a non-empty table name is required")
    df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def archive_and_reset(spark: SparkSession, current: str, history: str) -> None:
    """Append the current table to the history table, then empty the current table.

    Two commits in that order: a failure after the first leaves both copies (a retry would then
    add the rows to history again), never a loss.
    """
    insert_select(spark, current, history)
    clear_table(spark, current)


# Version log kept next to a published table's snapshots: one row per published version.
# kind 'folder' (or null): the version is the whole folder at ``path``.  kind 'segments': the
# version is read from a folder partitioned by valid_until, with a batch_id column, as the rows
# loaded up to ``batch_id`` and not yet replaced after it, so intermediate versions share rows.
VERSION_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
])
# kind 'without <batch>': a whole folder from which that batch was withdrawn for good.
SEGMENTS = "segments"
WITHOUT = "without "
# Column of a version folder, beside the table's own, with the batch that loaded each row.
LOADED_IN = "_loaded_in"


def _version_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def read_versions(spark: SparkSession, root: str) -> list:
    """Published versions under ``root`` in version order (a handful of small rows)."""
    try:
        rows = spark.read.schema(VERSION_LOG_SCHEMA).parquet(_version_log_path(root)).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []  # nothing published yet
        raise
    return sorted(rows, key=lambda r: r["version"])


def stage_snapshot(df: DataFrame, root: str, label: str = "") -> str:
    """Write ``df`` to a new version folder under ``root`` and return its path.

    The folder name is unique (time + random), and the write fails if it exists, so two writers
    never share a folder.  A staged folder is invisible until ``commit_snapshot``.
    """
    path = f"{root.rstrip('/')}/v_{unique_suffix()}{('_' + label) if label else ''}"
    df.write.mode("errorifexists").parquet(path)
    return path


def commit_snapshot(spark: SparkSession, table: str, root: str, path: str,
                    batch_id: int | None = None) -> int:
    """Record ``path`` as the next version of ``table`` and point the table at it.

    The version log is written first and is the source of truth: if a run stops between the two
    steps, ``repoint_to_latest`` finishes the job.
    """
    return commit_snapshots(spark, table, root, [(path, batch_id, "folder")])


def log_snapshots(spark: SparkSession, root: str, snapshots: list[tuple[str, int | None, str]]) -> int:
    """Record several already-written versions (path, batch_id, kind) as consecutive versions in
    one log write.  Returns the last version number."""
    versions = read_versions(spark, root)
    first = (versions[-1]["version"] + 1) if versions else 1
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(first + i, path, batch_id, now, kind)
            for i, (path, batch_id, kind) in enumerate(snapshots)]
    small_frame(spark, rows, VERSION_LOG_SCHEMA).write.mode("append").parquet(_version_log_path(root))
    return first + len(rows) - 1


def commit_snapshots(spark: SparkSession, table: str, root: str,
                     snapshots: list[tuple[str, int | None, str]]) -> int:
    """``log_snapshots``, then point ``table`` at the newest whole folder."""
    version = log_snapshots(spark, root, snapshots)
    repoint_to_latest(spark, table, root)
    return version


def repoint_to_latest(spark: SparkSession, table: str, root: str) -> None:
    """Point ``table`` at the newest logged version (idempotent)."""
    folders = [v for v in read_versions(spark, root) if v["kind"] != SEGMENTS]
    if folders:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote(folders[-1]['path'])}")
        spark.catalog.refreshTable(table)


def publish_snapshot(spark: SparkSession, df: DataFrame, table: str, root: str,
                     batch_id: int | None = None) -> int:
    """Write ``df`` as a new version folder under ``root`` and point ``table`` at it.

    Older versions stay on disk and readable.  Returns the new version number.  One writer per
    table at a time: version numbers are taken from the log, which is not locked.
    """
    path = stage_snapshot(df, root, label=f"b{batch_id}" if batch_id is not None else "")
    return commit_snapshot(spark, table, root, path, batch_id)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Read a table as it is now, dropping any file listing this session cached before another
    session (e.g. a streaming query's) repointed or rewrote it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def read_loaded(spark: SparkSession, table: str, root: str) -> DataFrame:
    """The newest version of ``table`` with the batch that loaded each row, as ``LOADED_IN``.

    Rows of a version published without their batches count as loaded in that version's batch."""
    whole = [v for v in read_versions(spark, root) if v["kind"] != SEGMENTS]
    rows = spark.read.parquet(whole[-1]["path"]) if whole else read_current(spark, table)
    if LOADED_IN in rows.columns:
        return rows
    return rows.withColumn(LOADED_IN, F.lit(whole[-1]["batch_id"] if whole else None).cast("bigint"))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Read one published version, whichever version the table currently shows."""
    for v in read_versions(spark, root):
        if v["version"] == version:
            if v["kind"] == SEGMENTS:
                return read_segments(spark, v["path"], v["batch_id"])
            return spark.read.parquet(v["path"]).drop(LOADED_IN)
    raise ValueError(f"version {version} was never published under {root}")


def withdrawn_batches(versions: list) -> set[int]:
    """Batches withdrawn from a target; they are not to be applied again."""
    return {int(v["kind"][len(WITHOUT):]) for v in versions if (v["kind"] or "").startswith(WITHOUT)}


def read_segments(spark: SparkSession, path: str, batch_id: int, keep_batch: bool = False) -> DataFrame:
    """The rows valid after ``batch_id`` in a folder partitioned by valid_until: loaded at or
    before it and not replaced by then.  Partition pruning skips the folders of rows replaced
    earlier; the batch_id filter is pushed into the Parquet scan.  ``keep_batch`` adds the batch
    that loaded each row, as ``LOADED_IN``."""
    seg = spark.read.parquet(path)
    until = F.col("valid_until").cast("bigint")  # inferred from folder names; all-null reads as text
    alive = (F.col("batch_id") <= batch_id) & (until.isNull() | (until > batch_id))
    rows = seg.where(alive).drop("valid_until")
    return rows.withColumnRenamed("batch_id", LOADED_IN) if keep_batch else rows.drop("batch_id")
