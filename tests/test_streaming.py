"""Structured Streaming jobs: each input applied exactly once across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadsmith.config import fresh_database
from loadsmith.operators import tables
from loadsmith.plans import feed as fp
from loadsmith.plans import feed_jobs
from loadsmith.plans.enrich import ENRICHED_DDL
from loadsmith.plans.feed_jobs import TARGET_DDL
from loadsmith.streaming import enrichment_refresh, feed_upsert

FEED_DDL = "batch_id bigint, st_id string, name string, department bigint"


def test_feed_upsert_applies_each_batch_once_across_restarts(spark, tmp_path):
    # Made-up feed: a key updated twice, a null key in two batches, an unknown department.
    rows = [(0, "s1", "A", 1), (0, "s2", "B", 2), (0, None, "N0", 1),
            (1, "s1", "A2", 2), (1, "s3", "C", 9), (1, None, "N1", 2),
            (2, "s1", "A3", 1), (2, "s2", "B2", 9)]
    feed = spark.createDataFrame(rows, FEED_DDL)
    dims = spark.createDataFrame([(1, "one"), (2, "two")], "dept_id int, dept_name string")
    landing, ckpt, root = (str(tmp_path / n) for n in ("landing", "ckpt", "root"))
    table = f"{fresh_database(spark, 'stream')}.target"
    tables.create_external_table(spark, table, TARGET_DDL, f"{root}/empty")
    for batches in ([0, 1], [2]):
        for b in batches:
            feed.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{landing}/b{b}")
        for _ in range(2):  # the second run finds nothing new
            feed_upsert.start_feed_upsert(spark, f"{landing}/*", feed.schema, dims, table, root,
                                          ckpt).awaitTermination()
    assert [v["batch_id"] for v in tables.read_versions(spark, root)] == [0, 1, 2]
    expected = fp.replay_final(fp.resolve_departments(feed, dims, keep=("batch_id",)))
    got = sorted(map(tuple, tables.read_current(spark, table).collect()), key=repr)
    assert got == sorted(map(tuple, expected.collect()), key=repr)
    assert sorted(r[1] for r in got if r[0] is None) == ["N0", "N1"]


def test_parts_of_a_batch_merge_in_any_order(spark, tmp_path):
    # Made-up feed: batch 1 comes in three parts, the last of them after batch 2.
    parts = [[(0, "a", "A0", 1), (0, "b", "B0", 1), (0, "c", "C0", 1)],
             [(1, "a", "A1", 1), (1, "b", "B1", 1)],
             [(1, "a", "A1 again", 2), (1, None, "N", 1)],
             [(2, "b", "B2", 1)],
             [(1, "b", "B1 late", 1), (1, "c", "C1 late", 1)]]
    dims = spark.createDataFrame([(1, "one"), (2, "two")], "dept_id int, dept_name string")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    table = f"{fresh_database(spark, 'stream')}.target"
    tables.create_external_table(spark, table, TARGET_DDL, f"{root}/empty")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, FEED_DDL).write.parquet(f"{landing}/p{i}")
        feed_upsert.start_feed_upsert(spark, f"{landing}/*", spark.createDataFrame(rows, FEED_DDL).schema, dims,
                                      table, root, str(tmp_path / "ckpt")).awaitTermination()
    got = sorted((r["st_id"] or "", r["name"]) for r in tables.read_current(spark, table).collect())
    assert got == [("", "N"), ("a", "A1"), ("a", "A1 again"), ("b", "B2"), ("c", "C1 late")]


@pytest.mark.parametrize("together", [True, False])
def test_late_parts_never_replace_newer_rows_of_batch_loads(spark, tmp_path, together):
    # Made-up feed: batches 1, 3 and 5 are loaded as batches, then a part of batch 4 arrives.
    feed = spark.createDataFrame([(1, "a", "A1", 1), (1, "b", "B1", 1), (1, "c", "C1", 1), (3, "a", "A3", 1), (3, "d", "D3", 1),
                                  (5, "b", "B5", 1)], FEED_DDL)
    late = spark.createDataFrame([(4, "a", "A4", 1), (4, "b", "B4", 1), (2, "c", "C2", 1), (2, "d", "D2", 1)], FEED_DDL)
    dims = spark.createDataFrame([(1, "one")], "dept_id int, dept_name string")
    root, table = str(tmp_path / "root"), f"{fresh_database(spark, 'mixed')}.target"
    tables.create_external_table(spark, table, TARGET_DDL, f"{root}/empty")
    for batches in ([[1, 3, 5]] if together else [[1], [3], [5]]):
        feed_jobs.apply_feed_batches(spark, feed.where(F.col("batch_id").isin(batches)), dims, table, root)
    feed_jobs.merge_feed_part(spark, late, dims, table, root, "late")
    got = {r["st_id"]: r["name"] for r in tables.read_current(spark, table).collect()}
    assert got == {"a": "A4", "b": "B5", "c": "C2", "d": "D3"}


def test_enrichment_refresh_goes_on_with_a_new_checkpoint(spark, tmp_path, sf001):
    le, accounts, hierarchy, profiles = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in (
        "legal_entities", "accounts", "segment_hierarchy", "business_profile"))
    root, table = str(tmp_path / "root"), f"{fresh_database(spark, 'stream')}.customers"
    tables.create_external_table(spark, table, ENRICHED_DDL, f"{root}/empty")
    ids = [r[0] for r in profiles.select("cust_id").distinct().orderBy("cust_id").limit(2).collect()]
    for i, cust_id in enumerate(ids):
        profiles.where(F.col("cust_id") == cust_id).write.parquet(str(tmp_path / f"landing{i}" / "p"))
        enrichment_refresh.start_enrichment_refresh(
            spark, str(tmp_path / f"landing{i}" / "*"), profiles.schema, le, accounts, hierarchy, table, root,
            str(tmp_path / f"ckpt{i}")).awaitTermination()
    assert {r["cust_id"] for r in tables.read_current(spark, table).select("cust_id").collect()} == set(ids)
