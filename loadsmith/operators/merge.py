"""Merging deltas into targets: type-1 upsert, unions, newest-record-wins and type-2 history.

Keys are compared exactly as text.  Per-key work is written so that one hot key cannot land in a
single task: aggregations are partial (map-side) and ordered scans over a key are split into
time buckets whose boundaries are stitched together on a small per-bucket summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.operators.joins import HOT_KEY_ROWS, bounded_broadcast, hot_keys, left_anti_join


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` then ``b``, matched by position, duplicates kept."""
    return a.union(b)


def union_many(frames: list[DataFrame]) -> DataFrame:
    """Any number of relations by position; names come from the first.  Spark flattens the
    nested unions into one ``Union`` node.

    Neighbours are joined pair by pair: each union analyses its whole plan, so adding one relation
    at a time would take time with the square of their number."""
    if not frames:
        raise ValueError("union_many needs at least one relation")
    while len(frames) > 1:
        frames = [reduce(DataFrame.union, frames[i:i + 2]) for i in range(0, len(frames), 2)]
    return frames[0]


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Type-1 merge: target rows whose key is not in the delta, plus every delta row.

    Matching rows are replaced whole; new keys are inserted; nothing is deleted.  The delta is
    not deduplicated, and null keys never match, so null-key rows accumulate on replay.
    Columns of the delta are taken in the target's order.
    """
    return left_anti_join(target, delta, key).union(delta.select(*target.columns))


def keyed_diff(before: DataFrame, after: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Compare two versions of a table key by key, each key's rows taken as a bag of ``values``.

    Output: one row per non-null key whose status is 'inserted' (no rows before), 'deleted' (no
    rows after) or 'changed' (the bags differ), with rows_before and rows_after.  Bags are
    compared through counts per (key, values), so no key's rows are ever gathered into a list
    and a key with a third of all rows still spreads over many tasks.
    """
    cols = [key, *values]

    def counts(df: DataFrame, side: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                .select(*[F.col(c).alias(f"{side}{i}") for i, c in enumerate(cols)],
                        F.col("_n").alias(f"{side}_n")))

    b, a = counts(before, "_b"), counts(after, "_a")
    cond = reduce(lambda x, y: x & y, [F.col("_b0") == F.col("_a0")] + [
        F.col(f"_b{i}").eqNullSafe(F.col(f"_a{i}")) for i in range(1, len(cols))])
    joined = b.join(a, cond, "full").select(
        F.coalesce("_b0", "_a0").alias(key),
        F.coalesce("_b_n", F.lit(0)).alias("_nb"), F.coalesce("_a_n", F.lit(0)).alias("_na"))
    per_key = joined.groupBy(key).agg(
        F.sum("_nb").cast("bigint").alias("rows_before"),
        F.sum("_na").cast("bigint").alias("rows_after"),
        F.max((F.col("_nb") != F.col("_na")).cast("int")).alias("_differs"))
    status = (F.when(F.col("rows_before") == 0, "inserted")
              .when(F.col("rows_after") == 0, "deleted")
              .when(F.col("_differs") == 1, "changed"))
    return (per_key.withColumn("status", status).where(F.col("status").isNotNull())
            .select(key, "status", "rows_before", "rows_after"))


def _null_safe_equal(cols_a: list[Column], cols_b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [a.eqNullSafe(b) for a, b in zip(cols_a, cols_b)])


def newest_per_key(rows: DataFrame, key: str, order_desc: str, tie_break: list[str],
                   columns: list[str]) -> DataFrame:
    """One row per non-null key: the greatest ``order_desc`` (nulls lowest), ties going to the
    smallest ``tie_break`` values in order (nulls first, text by code point).

    A single ``min`` over a struct whose first field is the negated order value: Spark combines
    it map-side, so a key holding a third of all rows costs one small partial result per task.
    """
    negated = F.coalesce(-F.unix_micros(F.col(order_desc)), F.lit(2**63 - 1))
    best = F.min(F.struct(negated.alias("_o"), *[F.col(c) for c in tie_break],
                          *[F.col(c).alias(f"_v_{c}") for c in columns]))
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_b"))
            .select(*[F.col(f"_b._v_{c}").alias(c) for c in columns]))


def _time_buckets(rows: DataFrame, key: str, time_col: str, bucket_seconds: int,
                  hot_rows: int, hot_buckets: int) -> DataFrame:
    """``rows`` with ``_bucket``: a time slice that only grows with ``time_col`` within a key.

    Ordinary keys are cut into fixed slices of ``bucket_seconds``.  Keys with at least
    ``hot_rows`` rows are cut at approximate quantiles of their times instead, into about
    ``hot_buckets`` slices of similar size, or more if the largest key has more than that many
    times ``hot_rows``, so even a key holding a third of all rows, all on one day, spreads over
    many tasks.
    """
    micros = F.unix_micros(F.col(time_col))
    fixed = F.floor(F.unix_seconds(F.col(time_col)) / bucket_seconds)
    if rows.count() < hot_rows:
        return rows.withColumn("_bucket", fixed)
    hot = hot_keys(rows, key, hot_rows)
    largest = hot.agg(F.max("_hot_rows")).first()[0]
    if largest is None:
        return rows.withColumn("_bucket", fixed)
    slices = min(max(hot_buckets, largest // hot_rows), 10_000)
    fractions = [i / slices for i in range(1, slices)]
    cuts = (rows.join(bounded_broadcast(hot), F.col(key) == F.col("_hot_key")).groupBy("_hot_key")
            .agg(F.percentile_approx(micros, fractions, 10_000).alias("_cuts")))
    with_cuts = rows.join(bounded_broadcast(cuts), F.col(key) == F.col("_hot_key"), "left")
    position = F.size(F.filter(F.col("_cuts"), lambda c: c <= micros))
    bucket = F.when(F.col("_cuts").isNull(), fixed).when(micros.isNull(), F.lit(None)).otherwise(position)
    return with_cuts.withColumn("_bucket", bucket.cast("bigint")).drop("_hot_key", "_cuts")


def type2_history(rows: DataFrame, key: str, time_col: str, order: list[str],
                  attributes: list[str], bucket_seconds: int = 86_400,
                  hot_rows: int = HOT_KEY_ROWS, hot_buckets: int = 64) -> DataFrame:
    """Dated versions per key: a record opens a new version unless its attributes equal those of
    the previous record in ``order`` (nulls equal).

    Output: key, version_no (from 1), attributes, valid_from (first record's ``time_col``),
    valid_to (next version's valid_from, null for the last) and is_current.

    The ordered scan is split by (key, time bucket), so one key's records spread over many
    tasks (see ``_time_buckets``).  Inside a bucket a lag finds the changes; one aggregation per bucket keeps its first
    and last record and its changes; a window over those few summaries per key decides whether
    each bucket's first record opens a version (it differs from the previous bucket's last),
    numbers the versions and finds where the next one starts.  Only the summaries are shuffled
    a second time.
    """
    ordering = F.col("_ord").asc()
    r = (_time_buckets(rows.where(F.col(key).isNotNull()), key, time_col, bucket_seconds,
                       hot_rows, hot_buckets)
         .withColumn("_attrs", F.struct(*[F.col(a) for a in attributes]))
         .withColumn("_ord", F.struct(*[F.col(c) for c in order])))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ordering)
    prev = F.lag("_attrs").over(in_bucket)
    changed = _null_safe_equal([prev.getField(a) for a in attributes],
                               [F.col("_attrs").getField(a) for a in attributes])
    r = r.withColumn("_first", prev.isNull()).withColumn("_change", prev.isNotNull() & ~changed)

    change_ord = F.when(F.col("_change"), F.col("_ord"))
    summary = r.groupBy(key, "_bucket").agg(
        F.min_by("_attrs", "_ord").alias("_first_attrs"),
        F.max_by("_attrs", "_ord").alias("_last_attrs"),
        F.min_by(F.col(time_col), "_ord").alias("_first_time"),
        F.count(F.when(F.col("_change"), 1)).alias("_changes"),
        F.min_by(F.when(F.col("_change"), F.col(time_col)), change_ord).alias("_first_change_time"))
    by_bucket = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_first())
    prev_last = F.lag("_last_attrs").over(by_bucket)
    continues = _null_safe_equal([prev_last.getField(a) for a in attributes],
                                 [F.col("_first_attrs").getField(a) for a in attributes])
    summary = (summary
               .withColumn("_opens", prev_last.isNull() | ~continues)
               .withColumn("_n", F.col("_changes") + F.col("_opens").cast("long"))
               .withColumn("_start_time", F.when(F.col("_opens"), F.col("_first_time"))
                           .otherwise(F.col("_first_change_time"))))
    later = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    summary = (summary
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_next_first", F.first(F.when(F.col("_n") > 0, F.col("_start_time")),
                                                  ignorenulls=True).over(later))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy(key)))
               .select(F.col(key).alias("_k"), F.col("_bucket").alias("_b"), "_opens", "_n",
                       "_before", "_next_first", "_total"))

    joined = r.join(summary, (F.col(key) == F.col("_k")) & F.col("_bucket").eqNullSafe(F.col("_b")))
    starts = joined.where(F.col("_change") | (F.col("_first") & F.col("_opens")))
    start_order = Window.partitionBy(key, "_bucket").orderBy(ordering)
    starts = (starts.withColumn("_rn", F.row_number().over(start_order))
              .withColumn("_next_in_bucket", F.lead(time_col).over(start_order)))
    version_no = (F.col("_before") + F.col("_rn")).cast("int")
    return starts.select(
        key,
        version_no.alias("version_no"),
        *attributes,
        F.col(time_col).alias("valid_from"),
        F.when(F.col("_rn") == F.col("_n"), F.col("_next_first"))
         .otherwise(F.col("_next_in_bucket")).alias("valid_to"),
        (version_no == F.col("_total")).alias("is_current"),
    )
