"""The staged student feed: department resolution, replaying batches into the student target,
what each load did, and data-quality reports over the feed.

Replaying 25 batches one after another would make 25 dependent jobs.  Instead each resolved row
gets its validity range of batches in closed form: a row of key ``k`` loaded in batch ``b`` stays
in the target until the next batch in which ``k`` resolves again.  Per-key work runs on the small
set of (key, batch) pairs, never on all rows of a key at once, so the test id that is re-sent in
every batch (a tenth of all rows) spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from loadsmith.operators.joins import bounded_broadcast, lookup_join
from loadsmith.operators.merge import keyed_diff, newest_per_key, type2_history, upsert_by_key

TARGET_COLUMNS = ("st_id", "name", "department_name")
# A valid student id: "st" and ten digits, exactly.
STUDENT_ID_PATTERN = r"^st[0-9]{10}\z"


def known_department_ids(departments: DataFrame) -> DataFrame:
    """Distinct non-null department ids, broadcast when proven small."""
    return bounded_broadcast(departments.where(F.col("dept_id").isNotNull())
                             .select(F.col("dept_id").alias("_known_id")).distinct())


def with_resolution_flag(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """Feed rows with ``resolves``: the department equals some department id."""
    known = known_department_ids(departments)
    return (feed.join(known, feed["department"] == known["_known_id"], "left")
            .withColumn("resolves", F.col("_known_id").isNotNull()).drop("_known_id"))


def resolve_departments(feed: DataFrame, departments: DataFrame, keep: tuple = ()) -> DataFrame:
    """Swap each record's department id for its name through the department dimension.

    One row per matching department row (an id listed twice gives two rows); null or unknown
    departments drop out.  Output: st_id, name, department_name, then ``keep`` columns.
    """
    return lookup_join(
        feed, departments, "department", "dept_id",
        [F.col("f.st_id"), F.col("f.name"), F.col("d.dept_name").alias("department_name"),
         *[F.col(f"f.{c}") for c in keep]])


def _key_batches(resolved: DataFrame) -> DataFrame:
    """(st_id, batch_id) pairs where the key resolved, with the key's previous and next such batch.

    A handful of rows per key (one per batch), so the per-key window stays small.
    """
    pairs = (resolved.where(F.col("st_id").isNotNull())
             .groupBy("st_id", "batch_id").agg(F.count(F.lit(1)).alias("resolved_rows")))
    w = Window.partitionBy("st_id").orderBy("batch_id")
    return (pairs.withColumn("prev_batch", F.lag("batch_id").over(w))
            .withColumn("prev_rows", F.lag("resolved_rows").over(w))
            .withColumn("next_batch", F.lead("batch_id").over(w)))


def replay_with_validity(resolved: DataFrame) -> DataFrame:
    """Resolved rows with ``valid_until``: the batch that replaces them (null when none does).

    A row loaded in batch ``b`` belongs to the target after every batch ``s`` with
    ``b <= s < valid_until``.  Null keys never match, so their rows stay forever.
    """
    kb = _key_batches(resolved).select(F.col("st_id").alias("_k"), F.col("batch_id").alias("_b"),
                                       F.col("next_batch").alias("valid_until"))
    r = resolved.alias("_r")
    keyed = (r.where(F.col("_r.st_id").isNotNull())
             .join(kb, (F.col("_r.st_id") == F.col("_k")) & (F.col("_r.batch_id") == F.col("_b")), "left")
             .drop("_k", "_b"))
    # Null keys are never replaced; they skip the join instead of crowding one partition.
    unkeyed = resolved.where(F.col("st_id").isNull()).withColumn("valid_until", F.lit(None).cast("bigint"))
    return keyed.unionByName(unkeyed)


def replay_final(resolved: DataFrame) -> DataFrame:
    """The student target after applying every batch in order (rows never replaced)."""
    return replay_with_validity(resolved).where(F.col("valid_until").isNull()).select(*TARGET_COLUMNS)


def lost_updates(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """Delta rows (batch >= 1, non-null id) that did not resolve although their key was already
    in the target, so the old target row stayed.  One row per (batch_id, st_id)."""
    flagged = with_resolution_flag(feed.select("st_id", "batch_id", "department"), departments)
    per_key_batch = (flagged.where(F.col("st_id").isNotNull())
                     .groupBy("st_id", "batch_id")
                     .agg(F.count(F.when(~F.col("resolves"), 1)).alias("rows"),
                          F.max(F.col("resolves").cast("int")).alias("_any_resolved")))
    first_resolved = F.min(F.when(F.col("_any_resolved") == 1, F.col("batch_id"))).over(
        Window.partitionBy("st_id"))
    return (per_key_batch.withColumn("_first", first_resolved)
            .where((F.col("batch_id") >= 1) & (F.col("rows") > 0) & (F.col("_first") < F.col("batch_id")))
            .select("batch_id", "st_id", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("_any_resolved") == 1).alias("resolved_in_batch")))


def change_summary(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """Per delta batch: rows in, rows resolved, keys updated and inserted, null-key rows, target
    rows replaced and kept, and the target size afterwards.

    One pass over the feed: each row is joined to the number of department rows its id matches
    (a broadcast of at most one row per id), then counted per (student, batch).  Everything else
    is derived from those per-(student, batch) counts and a few dozen per-batch rows.
    """
    matches = bounded_broadcast(departments.where(F.col("dept_id").isNotNull())
                                .groupBy(F.col("dept_id").alias("_dept"))
                                .agg(F.count(F.lit(1)).alias("_matches")))
    rows = feed.select("st_id", "batch_id", "department").join(
        matches, F.col("department") == F.col("_dept"), "left")
    per_key_batch = rows.groupBy("st_id", "batch_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("_matches"), F.lit(0)).alias("_resolved"))
    per_batch_rows = per_key_batch.groupBy("batch_id").agg(
        F.sum("_rows").alias("delta_rows"), F.sum("_resolved").alias("resolved_rows"),
        F.sum(F.when(F.col("st_id").isNull(), F.col("_resolved"))).alias("null_key_rows"))
    w = Window.partitionBy("st_id").orderBy("batch_id")
    keyed = (per_key_batch.where(F.col("st_id").isNotNull() & (F.col("_resolved") > 0))
             .withColumn("_prev_rows", F.lag("_resolved").over(w)))
    per_batch_keys = keyed.groupBy("batch_id").agg(
        F.count(F.when(F.col("_prev_rows").isNotNull(), 1)).alias("updated_keys"),
        F.count(F.when(F.col("_prev_rows").isNull(), 1)).alias("inserted_keys"),
        F.sum("_prev_rows").alias("replaced_rows"))
    batches = per_batch_rows.agg(F.max("batch_id").alias("_m")).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_m"))).alias("batch_id"))
    z = F.lit(0).cast("bigint")
    t = (batches.join(per_batch_rows, "batch_id", "left").join(per_batch_keys, "batch_id", "left")
         .select("batch_id",
                 *[F.coalesce(F.col(c), z).cast("bigint").alias(c) for c in
                   ("delta_rows", "resolved_rows", "updated_keys", "inserted_keys",
                    "null_key_rows", "replaced_rows")]))
    # One row per batch: the running target size is a prefix sum over a few dozen rows.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size_after = F.sum(F.col("resolved_rows") - F.col("replaced_rows")).over(upto)
    t = t.withColumn("rows_after", size_after.cast("bigint"))
    t = t.withColumn("kept_rows", (F.col("rows_after") - F.col("resolved_rows")).cast("bigint"))
    return t.where(F.col("batch_id") >= 1).select(
        "batch_id", "delta_rows", "resolved_rows", "updated_keys", "inserted_keys",
        "null_key_rows", "replaced_rows", "kept_rows", "rows_after")


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Key-by-key comparison of two versions of the target (st_id, name, department_name): one
    row per non-null st_id whose status is inserted, deleted or changed."""
    return keyed_diff(before, after, "st_id", ["name", "department_name"])


def validate_feed(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """Every feed row with its failed checks, in a fixed order, and ``is_valid``."""
    flagged = with_resolution_flag(feed, departments)
    st, dep, name = F.col("st_id"), F.col("department"), F.col("name")
    reasons = F.array_compact(F.array(
        F.when(st.isNull(), F.lit("null_id")),
        F.when(st.isNotNull() & ~st.rlike(STUDENT_ID_PATTERN), F.lit("bad_id")),
        F.when(dep.isNull(), F.lit("null_department")),
        F.when(dep.isNotNull() & ~F.col("resolves"), F.lit("unknown_department")),
        F.when(name.isNull() | (F.regexp_replace(name, r"\s+", "") == ""), F.lit("null_name")),
    ))
    return flagged.select("st_id", "batch_id", "file_name", reasons.alias("reasons"),
                          (F.size(reasons) == 0).alias("is_valid"))


def unknown_department_report(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """Per (batch, department): feed rows whose department is null or unknown, and the distinct
    students among them."""
    flagged = with_resolution_flag(feed.select("batch_id", "department", "st_id"), departments)
    return (flagged.where(~F.col("resolves"))
            .groupBy("batch_id", "department")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("st_id").alias("students")))


def duplicate_records(feed: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (nulls equal, lists element by element)."""
    return (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("st_id", "batch_id", "file_name", "updated_at", "copies"))


# HyperLogLog sketch size (log2 of buckets): 2^16 buckets give about 0.4% relative error.
SKETCH_LG_K = 16


def _sketchable(df: DataFrame, c: str):
    """Sketches take text and integers; timestamps are counted by their exact microseconds."""
    if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.unix_micros(F.col(c).cast("timestamp"))
    return F.col(c)


def approx_distinct(df: DataFrame, c: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct non-null values of column ``c`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k))


def approx_students_per_batch(feed: DataFrame) -> DataFrame:
    """Per batch: exact rows and an estimate of distinct non-null student ids."""
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(feed, "st_id").cast("double").alias("students_est"))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One pass over ``df``: per column, exact nulls and an approximate distinct count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(approx_distinct(df, c).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {entries}) AS (column_name, nulls, distinct_est)", "_rows"
    ).select("column_name", F.col("_rows").cast("bigint").alias("rows"),
             F.col("nulls").cast("bigint").alias("nulls"),
             F.col("distinct_est").cast("double").alias("distinct_est"))


# Records changed this long before their file arrived count as late.
LATE_AFTER = "7 days"


def batch_lateness(feed: DataFrame, late_after: str = LATE_AFTER, accuracy: int = 10_000) -> DataFrame:
    """Per batch: how old its records are when they arrive (hours from updated_at to
    received_at).  Counts and the maximum are exact; the median and 95th percentile come from
    a mergeable quantile sketch with rank error about 1/``accuracy``."""
    hours = (F.unix_micros("received_at") - F.unix_micros("updated_at")) / F.lit(3_600_000_000.0)
    late = F.col("updated_at") < F.col("received_at") - F.expr(f"INTERVAL {late_after}")
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("updated_at").alias("dated_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(hours).alias("max_lateness_hours"),
        F.percentile_approx(hours, 0.5, accuracy).alias("p50_lateness_hours"),
        F.percentile_approx(hours, 0.95, accuracy).alias("p95_lateness_hours"))


def late_aware_target(feed: DataFrame) -> DataFrame:
    """The target when each batch keeps only the newest record per student and a record replaces
    the target's only if strictly newer: per key, the greatest updated_at over all batches, ties
    to the earliest batch, then smallest file_name, name, department, email."""
    return newest_per_key(feed, "st_id", "updated_at",
                          ["batch_id", "file_name", "name", "department", "email"],
                          ["st_id", "batch_id", "name", "department", "email", "updated_at"])


def student_history(feed: DataFrame) -> DataFrame:
    """Type-2 versions of each student's (name, department, email), late records in place."""
    return type2_history(feed, "st_id", "updated_at",
                         ["updated_at", "batch_id", "name", "department", "email"],
                         ["name", "department", "email"])


def history_after_load(history: DataFrame, records_so_far: DataFrame, load_rows: DataFrame) -> DataFrame:
    """The type-2 history after one more load: versions of students the load does not touch are
    kept as they are; every touched student's versions are rebuilt from all its records so far,
    which closes the version a change ends, opens the new one, and slots late records in place.

    The touched ids are broadcast only when proven small; otherwise both joins shuffle."""
    keys = bounded_broadcast(load_rows.where(F.col("st_id").isNotNull()).select("st_id").distinct())
    touched = records_so_far.join(keys, "st_id", "left_semi")
    kept = history.join(keys, "st_id", "left_anti")
    return kept.unionByName(student_history(touched))


def batch_upsert(target: DataFrame, feed_batch: DataFrame, departments: DataFrame) -> DataFrame:
    """One incremental step: resolve a batch and merge it into the target by st_id."""
    return upsert_by_key(target, resolve_departments(feed_batch, departments), "st_id")


