"""Customers reduced to one row, and keys that nearly match, on small odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadsmith.plans import single_view

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)


def test_newest_profile_with_ties_and_nulls(spark):
    rows = [("a", "x", "1", None, "r", "s", EARLY), ("a", "y", "2", None, "r", "s", LATE), ("a", None, "3", None, "r", "s", LATE),
            ("b", "x", None, None, None, None, None), ("b", "x", None, None, None, None, None)]
    profile = spark.createDataFrame(rows, "cust_id string, cust_id_type string, hq_duns string, gu_duns string, "
                                          "rev_profile string, pre_seg_cd string, updated_at timestamp")
    found = {r.cust_id: (r.cust_id_type, r.hq_duns) for r in single_view.newest_profiles(profile).collect()}
    assert found == {"a": (None, "3"), "b": ("x", None)}


def test_each_account_field_comes_from_the_newest_account_that_has_it(spark):
    rows = [("a", "1", "old", EARLY), ("a", "3", None, LATE), ("a", "2", None, LATE), (None, "9", "n", LATE), ("b", None, "u", None)]
    account = spark.createDataFrame(rows, "naspl string, gu_duns_number string, cus_seg string, opened_at timestamp")
    found = single_view.newest_account_values(account, ("gu_duns_number", "cus_seg")).collect()
    assert sorted(map(tuple, found)) == [("a", "2", "old"), ("b", None, "u")]


def test_plain_keys(spark):
    keys = spark.createDataFrame([("  00Ab0 ",), ("000",), ("\t1",), ("ÄB",), (None,)], "k string")
    found = [r[0] for r in keys.select(single_view.plain_key(F.col("k"))).collect()]
    assert found == ["ab0", "", "\t1", "Äb", None]
