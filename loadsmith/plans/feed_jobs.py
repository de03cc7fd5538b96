"""Jobs over the staged student feed: each takes the session and the folder holding the warehouse
tables and returns its result as a DataFrame.  Jobs that maintain tables write them first and
return the rows read back through the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import checkpoint_root, fresh_database, unique_suffix
from loadsmith.operators import joins, merge, nested, tables
from loadsmith.plans import feed as fp
from loadsmith.sources.warehouse import read_table

TARGET_DDL = "st_id STRING, name STRING, department_name STRING"
FEED_PROFILE_COLUMNS = ["st_id", "batch_id", "file_name", "received_at", "updated_at", "name",
                        "department", "email"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_feed")


def _departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def _batch(spark: SparkSession, tables_dir: str, batch_id: int, columns: list[str]) -> DataFrame:
    return _feed(spark, tables_dir).where(F.col("batch_id") == batch_id).select(*columns)


def resolved_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record with its department name; unknown or null departments drop out."""
    return fp.resolve_departments(_feed(spark, tables_dir), _departments(spark, tables_dir))


def students_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and department columns side by side through relation aliases (both carry a name)."""
    f = _feed(spark, tables_dir).alias("f")
    d = joins.bounded_broadcast(_departments(spark, tables_dir)).alias("d")
    return f.join(d, F.col("f.department") == F.col("d.dept_id")).select(
        F.col("f.st_id").alias("st_id"), F.col("f.name").alias("student_name"),
        F.col("d.dept_name").alias("department_name"), F.col("d.faculty").alias("faculty"))


def base_without_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-0 records whose student id does not occur in batch 1."""
    cols = ["st_id", "name", "department"]
    return joins.left_anti_join(_batch(spark, tables_dir, 0, cols),
                                _batch(spark, tables_dir, 1, cols), "st_id")


def base_upserted_with_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1 merged into batch 0 by student id: matches replaced whole, new ids inserted."""
    cols = ["st_id", "batch_id", "name", "department", "updated_at"]
    return merge.upsert_by_key(_batch(spark, tables_dir, 0, cols),
                               _batch(spark, tables_dir, 1, cols), "st_id")


def base_and_delta_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["st_id", "name", "department"]
    return merge.union_all(_batch(spark, tables_dir, 0, cols), _batch(spark, tables_dir, 1, cols))


def feed_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def feed_with_flat_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.flatten_struct(_feed(spark, tables_dir), "address")


def feed_by_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.explode_array_with_position(_feed(spark, tables_dir), "enrolments")


def feed_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.flatten_nested(_feed(spark, tables_dir))


def feed_without_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.drop_array_columns(_feed(spark, tables_dir))


def batch_zero_through_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed registered as a session view and queried with SQL."""
    _feed(spark, tables_dir).createOrReplaceTempView("feed_view")
    return spark.sql("SELECT st_id, name, department FROM feed_view WHERE batch_id = 0")


def unknown_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.unknown_department_report(_feed(spark, tables_dir), _departments(spark, tables_dir))


def lost_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.lost_updates(_feed(spark, tables_dir), _departments(spark, tables_dir))


def load_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.change_summary(_feed(spark, tables_dir), _departments(spark, tables_dir))


def first_delta_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target after batch 0 against the target once batch 1 is applied, key by key."""
    feed, dims = _feed(spark, tables_dir), _departments(spark, tables_dir)
    before = fp.resolve_departments(feed.where(F.col("batch_id") == 0), dims)
    after = fp.batch_upsert(before, feed.where(F.col("batch_id") == 1), dims)
    return fp.snapshot_diff(before, after)


def duplicate_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.duplicate_records(_feed(spark, tables_dir))


def students_per_batch_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.approx_students_per_batch(_feed(spark, tables_dir))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.column_profile(_feed(spark, tables_dir), FEED_PROFILE_COLUMNS)


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each batch's records arrive, to size the window of the newest-record upsert."""
    return fp.batch_lateness(_feed(spark, tables_dir))


def newest_record_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.late_aware_target(_feed(spark, tables_dir))


def validate_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every feed record; valid ones go to a staging table, the others with their
    reasons to a quarantine table.  One scan writes both (partitioned by validity)."""
    checked = fp.validate_feed(_feed(spark, tables_dir), _departments(spark, tables_dir))
    root = f"{checkpoint_root(spark)}/feed_validation/{unique_suffix()}"
    checked.write.partitionBy("is_valid").parquet(root)
    db = fresh_database(spark, "feedcheck")
    ddl = "st_id STRING, batch_id BIGINT, file_name STRING, reasons ARRAY<STRING>"
    tables.create_external_table(spark, f"{db}.staged", ddl, f"{root}/is_valid=true")
    tables.create_external_table(spark, f"{db}.quarantine", ddl, f"{root}/is_valid=false")
    return (spark.table(f"{db}.staged").withColumn("is_valid", F.lit(True))
            .unionByName(spark.table(f"{db}.quarantine").withColumn("is_valid", F.lit(False))))


HISTORY_DDL = ("st_id STRING, version_no INT, name STRING, department BIGINT, email STRING, "
               "valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN")


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of every student, kept as a versioned table.

    The batches before the last are loaded as one backfill (the whole history in one job); the
    last batch is then applied as an ordinary load, which closes and opens the versions of the
    students it touches.  Both are published as snapshots of the history table.
    """
    feed = _feed(spark, tables_dir)
    last = feed.agg(F.max("batch_id")).first()[0]
    db = fresh_database(spark, "history")
    table = f"{db}.student_history"
    root = f"{checkpoint_root(spark)}/student_history/{unique_suffix()}"
    tables.create_external_table(spark, table, HISTORY_DDL, f"{root}/empty")
    earlier = feed.where(F.col("batch_id") < last)
    tables.publish_snapshot(spark, fp.student_history(earlier), table, root, batch_id=last - 1)
    after = fp.history_after_load(tables.read_current(spark, table), feed,
                                  feed.where(F.col("batch_id") == last))
    tables.publish_snapshot(spark, after, table, root, batch_id=last)
    return tables.read_current(spark, table)


def replay_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student target after batch 0 and every delta batch, computed without writing."""
    feed, dims = _feed(spark, tables_dir), _departments(spark, tables_dir)
    return fp.replay_final(fp.resolve_departments(feed, dims, keep=("batch_id",)))


def publish_batches(spark: SparkSession, validity: DataFrame, table: str, root: str,
                    batches: list[int], label: str | None = None) -> None:
    """Publish one version per batch from validity-stamped rows.

    Every row is written once, into a folder partitioned by ``valid_until`` and sorted by
    ``batch_id`` inside each file (so Parquet statistics skip row groups of later batches); the
    versions of all batches but the last are logged as reads of that folder.  The last version
    is also written as a whole folder and the table is pointed at it.  The rebalance hint lets
    adaptive execution split a large partition value over several tasks and merge small ones,
    so each task writes few, reasonably sized files.  ``label`` ends the last folder's name.
    """
    segments = f"{root}/segments_{unique_suffix()}"
    (validity.hint("rebalance", "valid_until").sortWithinPartitions("valid_until", "batch_id")
     .write.partitionBy("valid_until").parquet(segments))
    last = batches[-1]
    newest = tables.read_segments(spark, segments, last, keep_batch=True)
    final = tables.stage_snapshot(newest, root, label=label or f"b{last}")
    tables.commit_snapshots(spark, table, root,
                            [(segments, b, tables.SEGMENTS) for b in batches[:-1]]
                            + [(final, last, "folder")])


def apply_feed_batches(spark: SparkSession, rows: DataFrame, departments: DataFrame, table: str,
                       root: str) -> list[int]:
    """Apply the feed batches in ``rows`` that the versioned target has not applied yet, in
    batch order, publishing one snapshot per batch.  Returns the batches applied.

    Batches already in the version log are skipped, so replaying the same rows (after a restart)
    changes nothing; a stopped run that committed its versions but did not repoint the table is
    finished by the repoint.
    """
    versions = tables.read_versions(spark, root)
    # Finish a repoint a stopped run may have left, so the merge starts from the newest version.
    tables.repoint_to_latest(spark, table, root)
    last = max((v["batch_id"] for v in versions if v["batch_id"] is not None), default=None)
    present = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    gone = tables.withdrawn_batches(versions)
    batches = [b for b in present if (last is None or b > last) and b not in gone]
    if not batches:
        return []
    current = tables.read_loaded(spark, table, root).select(*fp.TARGET_COLUMNS, F.col(tables.LOADED_IN).alias("batch_id"))
    resolved = fp.resolve_departments(rows.where(F.col("batch_id").isin(batches)), departments, keep=("batch_id",))
    if len(batches) == 1:
        # One batch: a plain upsert (anti join + union) is the cheapest plan.
        merged = merge.upsert_by_key(current, resolved, "st_id").withColumnRenamed("batch_id", tables.LOADED_IN)
        tables.publish_snapshot(spark, merged, table, root, batch_id=batches[0])
    else:
        publish_batches(spark, fp.replay_with_validity(current.unionByName(resolved)), table, root, batches)
    return batches


def merge_feed_part(spark: SparkSession, rows: DataFrame, departments: DataFrame, table: str,
                    root: str, part: str) -> None:
    """Merge feed rows into the versioned target, whatever batches they belong to, exactly once.

    ``part`` names these rows for good: a part found in the version log is not merged again.
    Every target row keeps the batch that loaded it, so the result doesn't depend on how batches
    are cut into parts: rows of one batch stand beside each other, later batches replace earlier
    ones, and a late part of an old batch never replaces newer rows.  One version is published
    per batch newer than the target, or a single one when there is none.
    """
    tables.repoint_to_latest(spark, table, root)
    versions = tables.read_versions(spark, root)
    if any(v["path"].endswith(part) for v in versions):
        return
    gone = tables.withdrawn_batches(versions)
    present = sorted({r[0] for r in rows.select("batch_id").distinct().collect()} - gone)
    if not present:
        return
    merged = fp.resolve_departments(rows.where(F.col("batch_id").isin(present)), departments, keep=("batch_id",))
    last = max((v["batch_id"] for v in versions if v["batch_id"] is not None), default=None)
    if versions:
        current = tables.read_loaded(spark, table, root)
        merged = merged.unionByName(current.select(*fp.TARGET_COLUMNS, F.col(tables.LOADED_IN).alias("batch_id")))
    newer = [b for b in present if last is None or b > last]
    publish_batches(spark, fp.replay_with_validity(merged), table, root, newer or [last], label=part)


def withdraw_batch(spark: SparkSession, feed: DataFrame, departments: DataFrame, table: str,
                   root: str, batch_id: int) -> DataFrame:
    """Publish the target as if ``batch_id`` had never arrived, all other batches kept.

    What the batch replaced is no longer in the newest version, so the target is computed again
    from the staged feed, up to the last batch applied.  The version log records the batch as
    withdrawn: neither a rerun nor a late part applies it, and withdrawing it again does nothing.
    """
    tables.repoint_to_latest(spark, table, root)
    versions = tables.read_versions(spark, root)
    gone = tables.withdrawn_batches(versions)
    if batch_id not in gone:
        last = max(v["batch_id"] for v in versions if v["batch_id"] is not None)
        left = feed.where((F.col("batch_id") <= last) & ~F.col("batch_id").isin([*gone, batch_id]))
        rows = fp.replay_with_validity(fp.resolve_departments(left, departments, keep=("batch_id",)))
        rows = rows.where("valid_until is null").select(*fp.TARGET_COLUMNS, F.col("batch_id").alias(tables.LOADED_IN))
        path = tables.stage_snapshot(rows, root, label=f"without_b{batch_id}")
        tables.commit_snapshots(spark, table, root, [(path, last, f"{tables.WITHOUT}{batch_id}")])
    return tables.read_current(spark, table)


#: The delta batch that is known to be faulty.
FAULTY_BATCH = 12


def target_without_faulty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student target after all batches, with the faulty one withdrawn again."""
    root = f"{checkpoint_root(spark)}/student_target/{unique_suffix()}"
    table = f"{fresh_database(spark, 'backout')}.student_target"
    replay_into(spark, tables_dir, table, root)
    return withdraw_batch(spark, _feed(spark, tables_dir), _departments(spark, tables_dir), table, root, FAULTY_BATCH)


def replay_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the student target from the staged feed, publishing one snapshot per batch, into
    a new table (see ``replay_into``)."""
    root = f"{checkpoint_root(spark)}/student_target/{unique_suffix()}"
    table = f"{fresh_database(spark, 'replay')}.student_target"
    return replay_into(spark, tables_dir, table, root)


def replay_into(spark: SparkSession, tables_dir: str, table: str, root: str) -> DataFrame:
    """Declare ``table`` over versions kept under ``root`` and apply every feed batch to it.

    Every resolved row is written once with the batch that replaces it; each batch's version is
    logged (intermediate versions are read from those rows), the last one is also written whole,
    and the table is pointed at it.
    """
    tables.create_external_table(spark, table, TARGET_DDL, f"{root}/empty", if_not_exists=True)
    apply_feed_batches(spark, _feed(spark, tables_dir), _departments(spark, tables_dir), table, root)
    return tables.read_current(spark, table)


def apply_batch_once(spark: SparkSession, rows: DataFrame, departments: DataFrame, table: str,
                     root: str, batch_id: int) -> DataFrame:
    """Apply one feed batch to the versioned target exactly once (see ``apply_feed_batches``);
    a snapshot written by a stopped run but never committed is ignored."""
    apply_feed_batches(spark, rows.where(F.col("batch_id") == batch_id), departments, table, root)
    return tables.read_current(spark, table)


def start_versioned_target(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Declare a student target in a new database and publish the resolved batch 0 as its
    first version.  Returns (table, root)."""
    feed, dims = _feed(spark, tables_dir), _departments(spark, tables_dir)
    root = f"{checkpoint_root(spark)}/student_target/{unique_suffix()}"
    table = f"{fresh_database(spark, 'target')}.student_target"
    tables.create_external_table(spark, table, TARGET_DDL, f"{root}/empty")
    base = fp.resolve_departments(feed.where(F.col("batch_id") == 0), dims)
    tables.publish_snapshot(spark, base, table, root, batch_id=0)
    return table, root


def earlier_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version 1 (batch 0) of the student target, read after version 2 (batch 1) is current."""
    table, root = start_versioned_target(spark, tables_dir)
    apply_batch_once(spark, _feed(spark, tables_dir), _departments(spark, tables_dir), table, root, 1)
    return tables.read_version(spark, root, 1).select(F.lit(1).alias("version"), *fp.TARGET_COLUMNS)


def publish_two_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish batch 0, then batch 1, as versions of one table; the table shows batch 1."""
    cols = ["st_id", "batch_id", "name", "department"]
    root = f"{checkpoint_root(spark)}/published/{unique_suffix()}"
    table = f"{fresh_database(spark, 'publish')}.feed_batch"
    tables.create_external_table(spark, table, "st_id STRING, batch_id BIGINT, name STRING, "
                                 "department BIGINT", f"{root}/empty")
    for b in (0, 1):
        tables.publish_snapshot(spark, _batch(spark, tables_dir, b, cols), table, root, batch_id=b)
    return spark.table(table)


def replay_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the replay: every published version of the student target with the batch it
    holds and its row count.

    All versions are counted in one job over the rows the replay wrote once: rows are counted
    per (loaded batch, replacing batch), a few hundred groups at most, and each group adds its
    count to every version it belongs to.  The newest version's own folder is counted too, so
    the audit also checks that it matches.
    """
    root = f"{checkpoint_root(spark)}/student_target/{unique_suffix()}"
    table = f"{fresh_database(spark, 'replay')}.student_target"
    replay_into(spark, tables_dir, table, root)
    versions = tables.read_versions(spark, root)
    segments = [v for v in versions if v["kind"] == tables.SEGMENTS]
    listed = tables.small_frame(spark, [(v["version"], v["batch_id"]) for v in versions], T.StructType([
        T.StructField("version", T.IntegerType()), T.StructField("batch_id", T.LongType())]))
    last = max(v["batch_id"] for v in versions)
    if segments:
        groups = (spark.read.parquet(segments[0]["path"])
                  .groupBy(F.col("batch_id").alias("_from"), F.col("valid_until").alias("_until"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        until = F.coalesce(F.col("_until"), F.lit(last + 1)) - 1
        per_batch = (groups.select(F.explode(F.sequence(F.greatest(F.col("_from"), F.lit(0).cast("bigint")),
                                                        until)).alias("batch_id"), "_n")
                     .groupBy("batch_id").agg(F.sum("_n").alias("rows")))
    else:
        per_batch = tables.read_current(spark, table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(last).cast("bigint").alias("batch_id"), "rows")
    final_rows = tables.read_current(spark, table).count()
    mismatch = (F.col("batch_id") == F.lit(last)) & (F.col("rows") != F.lit(final_rows))
    rows = F.when(mismatch, F.raise_error(F.lit("the newest version does not match its rows"))
                  ).otherwise(F.col("rows"))
    return (listed.join(per_batch, "batch_id", "left")
            .select("version", "batch_id", F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows")))
