"""The courses each student takes per term, as a table kept from the feed's nested enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root, fresh_database, unique_suffix
from loadsmith.operators import tables
from loadsmith.sources.warehouse import read_table

KEY = ("st_id", "course", "term")
ENROLMENT_DDL = "st_id STRING, course STRING, term STRING, credits BIGINT, grade STRING, updated_at TIMESTAMP"


def enrolment_entries(feed: DataFrame) -> DataFrame:
    """Every enrolment of every record, with the record's times; those without student, course or term are left out."""
    entries = feed.select("st_id", "updated_at", F.col("batch_id").alias(tables.LOADED_IN), F.explode("enrolments").alias("entry"))
    return (entries.select("st_id", "entry.course", "entry.term", "entry.credits", "entry.grade", "updated_at", tables.LOADED_IN)
            .dropna(subset=list(KEY)))


def newest_enrolments(entries: DataFrame) -> DataFrame:
    """One entry per student, course and term: the one updated last, ties going to the later batch,
    then the greater grade and credits.  Null is lowest."""
    newest = F.max(F.struct("updated_at", tables.LOADED_IN, "grade", "credits")).alias("newest")
    return entries.groupBy(*KEY).agg(newest).select(
        *KEY, "newest.credits", "newest.grade", "newest.updated_at", f"newest.{tables.LOADED_IN}")


def load_enrolments(spark: SparkSession, feed: DataFrame, table: str, root: str) -> DataFrame:
    """Merge feed records into the enrolment table and publish the result as a new version under ``root``.

    Each row keeps the batch it came from, so batches may be loaded together or one by one, in any
    order and repeatedly, with the same result.  Courses that later records lack stay.
    """
    tables.create_external_table(spark, table, ENROLMENT_DDL, f"{root}/empty", if_not_exists=True)
    # Each side is reduced before the two meet.
    entries = newest_enrolments(enrolment_entries(feed))
    versions = tables.read_versions(spark, root)
    if versions:
        entries = newest_enrolments(entries.unionByName(spark.read.parquet(versions[-1]["path"])))
    tables.publish_snapshot(spark, entries, table, root)
    return tables.read_current(spark, table)


def student_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrolment table loaded from the whole staged feed."""
    root = f"{checkpoint_root(spark)}/student_enrolment/{unique_suffix()}"
    table = f"{fresh_database(spark, 'enrolments')}.student_enrolment"
    return load_enrolments(spark, read_table(spark, tables_dir, "student_feed"), table, root)


STUDENT_ENROLMENTS = """
WITH entries AS (
    SELECT st_id, batch_id, updated_at, unnest(enrolments) AS e FROM student_feed WHERE st_id IS NOT NULL
)
SELECT st_id, e.course AS course, e.term AS term, e.credits AS credits, e.grade AS grade, updated_at
FROM entries WHERE e.course IS NOT NULL AND e.term IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY st_id, e.course, e.term
                           ORDER BY updated_at DESC NULLS LAST, batch_id DESC NULLS LAST, e.grade DESC NULLS LAST, e.credits DESC NULLS LAST) = 1
"""
