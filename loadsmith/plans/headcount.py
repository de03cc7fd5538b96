"""How many students each department has at given dates, and how they came and went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsmith.sources.warehouse import read_table

#: Starts of months for which students are counted.
MONTH_STARTS = [dt.datetime(2026 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(13)]


def department_headcounts(records: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """Per date and department: students in it, and since the date before: joined (not counted
    then), moved_in and moved_out (from and to another department).

    A student belongs to the department of their last record at or before the date; records
    without st_id or updated_at don't count.  A null department is one of its own.

    A student's records are first reduced to the last one before each date, in the tasks that read
    them.  What is left per student is at most one row per date; only its changes are counted, and
    the students at a date are the sum of all changes up to it.
    """
    moments = F.array(*(F.lit(d) for d in dates))
    # The place of the first date that a record counts for.
    place = F.size(F.filter(moments, lambda d: d < F.col("updated_at")))
    order = F.struct("updated_at", "batch_id", "name", "department", "email")
    last = (records.where("st_id is not null and updated_at is not null").select("st_id", place.alias("place"), order.alias("record"))
            .where(F.col("place") < len(dates)).groupBy("st_id", "place").agg(F.max("record").alias("record")))
    student = Window.partitionBy("st_id").orderBy("place")
    now, before = F.col("record.department"), F.col("before.department")
    event = lambda department, *counts: F.struct(
        department.alias("department"), *(F.lit(n).cast("bigint").alias(c) for n, c in zip(counts, ("joined", "moved_in", "moved_out"))))
    events = (F.when(F.col("before").isNull(), F.array(event(now, 1, 0, 0)))
              .when(~now.eqNullSafe(before), F.array(event(now, 0, 1, 0), event(before, 0, 0, 1))))
    changes = (last.withColumn("before", F.lag("record").over(student)).select("place", F.inline(events))
               .groupBy("place", "department").agg(*(F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out"))))

    # Departments keep their students at dates without changes.
    none = [F.lit(0).cast("bigint").alias(c) for c in ("joined", "moved_in", "moved_out")]
    quiet = changes.select("department").distinct().select(F.explode(F.sequence(F.lit(0), F.lit(len(dates) - 1))).alias("place"), "department", *none)
    counts = changes.union(quiet).groupBy("place", "department").agg(*(F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out")))
    so_far = Window.partitionBy("department").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("students", F.sum(F.col("joined") + F.col("moved_in") - F.col("moved_out")).over(so_far))
            .where("students + joined + moved_in + moved_out > 0")
            .select(F.element_at(moments, F.col("place") + 1).alias("as_of"), "department", "students", "joined", "moved_in", "moved_out"))


def headcount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per department at every month start, with joiners and transfers."""
    return department_headcounts(read_table(spark, tables_dir, "student_feed"), MONTH_STARTS)


HEADCOUNT_HISTORY = """
WITH dates AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS as_of
),
placed AS (
    SELECT as_of, st_id, department FROM dates JOIN student_feed ON CAST(updated_at AS TIMESTAMP) <= as_of
    WHERE st_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, st_id ORDER BY updated_at DESC, batch_id DESC NULLS LAST, name DESC NULLS LAST,
                               department DESC NULLS LAST, email DESC NULLS LAST) = 1
),
steps AS (
    SELECT n.as_of, n.department, 1 AS students, CAST(p.st_id IS NULL AS INT) AS joined,
           CAST(p.st_id IS NOT NULL AND p.department IS DISTINCT FROM n.department AS INT) AS moved_in, 0 AS moved_out
    FROM placed n LEFT JOIN placed p ON p.st_id = n.st_id AND p.as_of = n.as_of - INTERVAL 1 MONTH
    UNION ALL
    SELECT n.as_of, p.department, 0, 0, 0, 1
    FROM placed n JOIN placed p ON p.st_id = n.st_id AND p.as_of = n.as_of - INTERVAL 1 MONTH
    WHERE p.department IS DISTINCT FROM n.department
)
SELECT as_of, department, CAST(sum(students) AS BIGINT) AS students, CAST(sum(joined) AS BIGINT) AS joined,
       CAST(sum(moved_in) AS BIGINT) AS moved_in, CAST(sum(moved_out) AS BIGINT) AS moved_out
FROM steps GROUP BY as_of, department
"""
