"""Operators on small hand-made inputs, including odd rows: nulls, repeats, empty lists."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loadsmith.functions.scalar import coalesce_priority, extract_first_digits
from loadsmith.operators import joins, merge

KV = "k string, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_keeps_duplicate_delta_rows_and_null_keys(spark):
    target = spark.createDataFrame([("a", "t1"), ("b", "t2"), (None, "tn")], KV)
    delta = spark.createDataFrame([("a", "d1"), ("a", "d2"), (None, "dn"), ("c", "d3")], KV)
    out = merge.upsert_by_key(target, delta, "k")
    assert sorted(out.collect(), key=str) == sorted(
        [Row(k="b", v="t2"), Row(k=None, v="tn"), Row(k="a", v="d1"), Row(k="a", v="d2"),
         Row(k=None, v="dn"), Row(k="c", v="d3")], key=str)


def test_upsert_with_empty_delta_changes_nothing(spark):
    target = spark.createDataFrame([("a", "t1"), (None, "tn")], KV)
    empty = spark.createDataFrame([], KV)
    assert rows(merge.upsert_by_key(target, empty, "k")) == rows(target)


def test_upsert_replay_adds_only_null_key_rows(spark):
    target = spark.createDataFrame([("a", "t1"), ("b", "t2")], KV)
    delta = spark.createDataFrame([("a", "d1"), (None, "dn")], KV)
    once = merge.upsert_by_key(target, delta, "k")
    twice = merge.upsert_by_key(once, delta, "k")
    assert twice.count() == once.count() + 1
    assert rows(twice.where("k IS NOT NULL")) == rows(once.where("k IS NOT NULL"))


def test_lookup_join_drops_unknown_and_multiplies_repeated_dimension_ids(spark):
    fact = spark.createDataFrame([("s1", 1), ("s2", 2), ("s3", None), ("s4", 9)], "st string, d int")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (None, "name")], "id int, label string")
    out = joins.lookup_join(fact, dim, "d", "id", [F.col("f.st"), F.col("d.label")])
    assert rows(out) == sorted([("s1", "one"), ("s2", "deux"), ("s2", "two")], key=repr)


def test_lookup_join_broadcasts_a_small_dimension(spark):
    fact = spark.range(100).select(F.col("id").alias("d"))
    dim = spark.createDataFrame([(1, "one")], "id long, label string")
    plan = joins.lookup_join(fact, dim, "d", "id", [F.col("d.label")])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_bounded_broadcast_refuses_a_large_side(spark):
    big = spark.range(50)
    assert joins.bounded_broadcast(big, max_rows=10) is big
    wide = spark.range(5).select(F.repeat(F.lit("x"), 1000).alias("s"))
    assert joins.bounded_broadcast(wide, max_rows=10, max_bytes=1000) is wide
    assert joins.bounded_broadcast(wide, max_rows=10) is not wide


def test_left_join_cast_key_compares_as_text(spark):
    left = spark.createDataFrame([("7",), ("007",), ("BP-1",)], "k string")
    right = spark.createDataFrame([(7, "x")], "id long, v string")
    out = joins.left_join_cast_key(left, right, "k", "id").select("k", "v")
    assert rows(out) == sorted([("007", None), ("7", "x"), ("BP-1", None)], key=repr)


def test_distinct_lookup_with_two_labels_duplicates_rows(spark):
    df = spark.createDataFrame([("c1", "MF"), ("c2", "ZZ"), ("c3", None)], "id string, code string")
    lookup = spark.createDataFrame([("MF", "Manufacturing"), ("MF", "Manufacturing"), ("MF", "Legacy")],
                                   "code string, label string")
    out = joins.left_join_distinct_lookup(df, "code", lookup, "code", "label").select("id", "label")
    assert rows(out) == sorted([("c1", "Legacy"), ("c1", "Manufacturing"), ("c2", None), ("c3", None)],
                               key=repr)


def test_first_digits_keeps_zeros_and_blank_wins_a_coalesce(spark):
    df = spark.createDataFrame([("top:007>77",), ("unknown",), ("",), (None,)], "s string")
    out = df.select(extract_first_digits("s").alias("d"),
                    coalesce_priority(extract_first_digits("s"), F.lit("fallback")).alias("c"))
    assert [tuple(r) for r in out.collect()] == [("007", "007"), ("", ""), ("", ""), (None, "fallback")]


NESTED = "id int, s struct<a:int,b:string>, xs array<int>, z string"


def test_newest_per_key_breaks_ties_by_batch_then_text(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    df = spark.createDataFrame(
        [("k", 2, "b", t2), ("k", 1, "z", t2), ("k", 0, "a", t1), ("j", 0, None, None), ("j", 1, "x", None),
         (None, 0, "n", t2)],
        "st_id string, batch_id int, name string, updated_at timestamp")
    out = merge.newest_per_key(df, "st_id", "updated_at", ["batch_id", "name"],
                               ["st_id", "batch_id", "name"])
    assert rows(out) == sorted([("j", 0, None), ("k", 1, "z")], key=repr)


def _python_history(records):
    """Versions by walking each key's records in order: the brute-force type-2 history."""
    out = []
    by_key = {}
    for r in records:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1] is not None, r[1], r[2]))
        versions = []
        for r in rs:
            if not versions or versions[-1][1] != r[2]:
                versions.append((r[1], r[2]))
        for i, (t, v) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, i + 1, v, t, nxt, i + 1 == len(versions)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bucket_seconds,hot_rows", [(1, 10**6), (60, 10**6), (86_400, 10**6), (86_400, 3)])
def test_type2_history_matches_a_walk_over_each_key(spark, bucket_seconds, hot_rows):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    # Made-up records: repeats across bucket edges, a late record, a null time, null values.
    records = [("k", t0 + dt.timedelta(seconds=s), v) for s, v in
               [(0, "a"), (1, "a"), (2, "b"), (65, "b"), (66, None), (3600, None), (30, "c"), (90000, "a")]]
    records += [("j", None, "x"), ("j", t0, "x"), ("j", t0 + dt.timedelta(seconds=5), "y"), (None, t0, "z")]
    df = spark.createDataFrame(records, "k string, t timestamp, v string")
    out = merge.type2_history(df, "k", "t", ["t", "v"], ["v"], bucket_seconds=bucket_seconds,
                              hot_rows=hot_rows, hot_buckets=3)
    got = sorted((tuple(r) for r in out.select("k", "version_no", "v", "valid_from", "valid_to",
                                               "is_current").collect()), key=repr)
    assert got == _python_history([r for r in records if r[0] is not None])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_lateness_counts_exactly_and_estimates_quantiles_closely(spark, data_dir, scale):
    import os

    from loadsmith.plans import feed
    from oracle import duckdb_rows
    tables_dir = os.path.join(data_dir, scale)
    got = {r["batch_id"]: r for r in feed.batch_lateness(spark.read.parquet(f"{tables_dir}/student_feed.parquet")).collect()}
    exact = duckdb_rows(tables_dir, """
        SELECT batch_id, count(*), count(updated_at),
               count(*) FILTER (WHERE updated_at < received_at - INTERVAL 7 DAY),
               max(epoch_us(received_at) - epoch_us(updated_at)) / 3600000000.0,
               quantile_disc(epoch_us(received_at) - epoch_us(updated_at), [0.49, 0.51, 0.94, 0.96])
        FROM student_feed GROUP BY batch_id""")
    assert len(exact) == len(got)
    for batch_id, rows, dated, late, max_hours, q in exact:
        r = got[batch_id]
        assert (r["rows"], r["dated_rows"], r["late_rows"]) == (rows, dated, late)
        assert r["max_lateness_hours"] == pytest.approx(max_hours)
        lo50, hi50, lo95, hi95 = (v / 3.6e9 for v in q)
        assert lo50 - 1e-9 <= r["p50_lateness_hours"] <= hi50 + 1e-9
        assert lo95 - 1e-9 <= r["p95_lateness_hours"] <= hi95 + 1e-9


def test_skew_safe_left_join_equals_the_plain_join_with_a_hot_key_and_copies(spark):
    # Made-up rows: key "h" is hot on the right (with repeated copies on both sides).
    left = spark.createDataFrame(
        [("h", "l1"), ("h", "l1"), ("h", "l2"), ("c", "l3"), ("x", "l4"), (None, "l5")], "lk string, lv string")
    right = spark.createDataFrame(
        [("h", "r1")] * 5 + [("h", "r2"), ("h", None), ("c", "r3"), (None, "r4")], "rk string, rv string")
    plain = left.join(right, F.col("lk") == F.col("rk"), "left")
    salted = joins.skew_safe_left_join(left, right, "lk", "rk", hot_rows=3)
    assert rows(salted) == rows(plain)
    assert salted.count() == 3 * 7 + 1 + 1 + 1


def test_skew_safe_left_join_starts_returning_rows_of_a_key_with_billions_of_pairs(spark):
    left = spark.range(60_000).select(F.lit("h").alias("lk"))
    right = spark.range(60_000).select(F.lit("h").alias("rk"))
    assert joins.skew_safe_left_join(left, right, "lk", "rk", hot_rows=10_000).limit(5).count() == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_skew_safe_left_join_on_the_account_table(spark, data_dir, scale):
    import os
    tables_dir = os.path.join(data_dir, scale)
    profile = spark.read.parquet(f"{tables_dir}/business_profile.parquet")
    accounts = spark.read.parquet(f"{tables_dir}/accounts.parquet")
    plain = profile.join(accounts, F.col("cust_id") == F.col("naspl"), "left")
    split = joins.skew_safe_left_join(profile, accounts, "cust_id", "naspl", hot_rows=2)
    assert joins.hot_keys(accounts, "naspl", 2).count() > 0
    assert rows(split) == rows(plain)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_type2_history_with_hot_students_cut_at_quantiles(spark, data_dir, scale):
    import os

    from loadsmith.plans import feed_sql
    from oracle import compare, duckdb_rows
    tables_dir = os.path.join(data_dir, scale)
    feed = spark.read.parquet(f"{tables_dir}/student_feed.parquet")
    assert joins.hot_keys(feed, "st_id", 100).count() > 0  # the test id re-sent in every batch
    out = merge.type2_history(feed, "st_id", "updated_at",
                              ["updated_at", "batch_id", "name", "department", "email"],
                              ["name", "department", "email"], hot_rows=100, hot_buckets=16)
    ok, message = compare(out.collect(), duckdb_rows(tables_dir, feed_sql.STUDENT_HISTORY))
    assert ok, message


def test_keyed_diff_compares_each_key_as_a_bag(spark):
    # Made-up versions: an unchanged key, a changed copy count, a changed value, an insert, a
    # delete, null values and a null key.
    before = spark.createDataFrame(
        [("same", "a", None), ("copies", "x", 1), ("value", "v", 1), ("gone", "g", 1),
         (None, "n", 1)], "k string, a string, b int")
    after = spark.createDataFrame(
        [("same", "a", None), ("copies", "x", 1), ("copies", "x", 1), ("value", "v", 2),
         ("new", "n", 1), (None, "m", 2)], "k string, a string, b int")
    got = rows(merge.keyed_diff(before, after, "k", ["a", "b"]))
    assert got == sorted([("copies", "changed", 1, 2), ("value", "changed", 1, 1),
                          ("gone", "deleted", 1, 0), ("new", "inserted", 0, 1)], key=repr)


def test_count_trend_flags_jumps_per_case(spark):
    import datetime as dt

    from loadsmith.plans import suites
    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    results = spark.createDataFrame(
        [("T1", days[0], 10), ("T1", days[1], 12), ("T1", days[1], 3), ("T1", days[2], 30),
         ("T1", days[3], None), ("T2", days[0], 0), ("T2", days[1], 5)],
        "test_case_id string, run_time timestamp, records_count int")
    got = {(r["test_case_id"], r["run_time"]): (r["records_count"], r["previous_count"], r["jumped"])
           for r in suites.count_trend(results).collect()}
    assert got[("T1", days[0])] == (10, None, False)
    assert got[("T1", days[1])] == (12, 10, False)
    assert got[("T1", days[2])] == (30, 12, True)
    assert got[("T1", days[3])] == (None, 30, False)
    assert got[("T2", days[1])] == (5, 0, True)


def test_a_union_of_many_relations_keeps_their_order_and_stays_shallow(spark):
    from loadsmith.operators.merge import union_many
    union = union_many([spark.range(i, i + 1).toDF(f"n{i}") for i in range(33)])
    assert union.columns == ["n0"] and [r[0] for r in union.collect()] == list(range(33))
    depth = max(len(line) - len(line.lstrip(" :+-")) for line in union._jdf.queryExecution().logical().toString().splitlines())
    assert depth < 33
