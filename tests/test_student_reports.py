"""Headcounts, enrolments and field drift against SQL, plain Python and step-by-step loads."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from loadsmith.config import fresh_database
from loadsmith.plans import enrolments, feed_fields, headcount
from oracle import compare, duckdb_rows

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
@pytest.mark.parametrize("job, sql", [(headcount.headcount_history, headcount.HEADCOUNT_HISTORY),
                                      (enrolments.student_enrolments, enrolments.STUDENT_ENROLMENTS)])
def test_reports_match_expected_sql(spark, data_dir, job, sql, scale):
    tables_dir = os.path.join(data_dir, scale)
    ok, message = compare(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))
    assert ok, message


def test_headcounts_match_a_walk_over_each_student(spark):
    # Made-up records at, before and after the dates, some with equal times.
    chance = random.Random(3)
    day = lambda n: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    dates = [day(0), day(10), day(20), day(30)]
    rows = [(chance.choice([None, *"abcdefgh"]), chance.choice([None, *map(day, range(-5, 36, 5))]), chance.randrange(3),
             chance.choice([None, "n", "m"]), chance.choice([None, 1, 2, 3]), None) for _ in range(150)]
    found = headcount.department_headcounts(spark.createDataFrame(
        rows * 2, "st_id string, updated_at timestamp, batch_id long, name string, department long, email string"), dates)
    lowest_null = lambda r: tuple((x is not None, x) for x in r[1:])
    expected, before = Counter(), {}
    for date in dates:
        now = {s: max((r for r in rows if r[0] == s and r[1] and r[1] <= date), key=lowest_null, default=None) for s in "abcdefgh"}
        now = {s: r[4] for s, r in now.items() if r}
        for s, department in now.items():
            expected[date, department, "students"] += 1
            if s not in before:
                expected[date, department, "joined"] += 1
            elif before[s] != department:
                expected[date, department, "moved_in"] += 1
                expected[date, before[s], "moved_out"] += 1
        before = now
    got = Counter({(r.as_of.astimezone(dt.timezone.utc), r.department, c): r[c] for r in found.collect()
                   for c in ("students", "joined", "moved_in", "moved_out")})
    assert +got == expected


def test_enrolments_do_not_depend_on_how_batches_are_loaded(spark, data_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "student_feed.parquet")).where("batch_id < 5")
    db = fresh_database(spark, "test")
    at_once = enrolments.load_enrolments(spark, feed, f"{db}.one", str(tmp_path / "one")).collect()
    for batch in (3, 0, 4, 1, 0, 2):
        step = enrolments.load_enrolments(spark, feed.where(f"batch_id = {batch}"), f"{db}.many", str(tmp_path / "many"))
    assert compare(step.collect(), at_once)[0] and len(at_once) > 100


def test_fields_of_an_element():
    # Made-up record with nested attributes and repeats.
    element = '<student id="1" x=""><name/><a><b k="1"/><b/></a><a/><ns:c>t</ns:c></student>'
    assert feed_fields.fields_of(element) == {"@id": 1, "@x": 1, "name": 1, "a": 2, "a/b": 2, "a/b/@k": 1, "ns:c": 1}
    assert feed_fields.fields_of("<student><name></nam></student>") is None
    assert feed_fields.fields_of("<student>") is None


@SCALES
def test_drift_matches_a_parse_with_element_trees(spark, data_dir, scale, monkeypatch):
    monkeypatch.setattr(feed_fields, "FIELDS_HELD", 20)
    tables_dir = os.path.join(data_dir, scale)
    records = defaultdict(list)

    def walk(node, path, out):
        out.update(f"{path}@{name}" for name in node.attrib)
        for child in node:
            out[path + child.tag] += 1
            walk(child, f"{path}{child.tag}/", out)
        return out

    for batch, body in duckdb_rows(tables_dir, "SELECT batch_id, body FROM feed_files"):
        for start in re.finditer(r"<student[ >]", body):
            end = body.find("</student>", start.start())
            try:
                records[batch].append(walk(ET.fromstring(body[start.start():end + 10] if end >= 0 else body[start.start():]), "", Counter()))
            except ET.ParseError:
                pass
    expected = set()
    for batch, found in records.items():
        for field in {*feed_fields.DECLARED_FIELDS, *(f for r in found for f in r)}:
            present = sum(field in r for r in found)
            status = "undeclared" if field not in feed_fields.DECLARED_FIELDS else "declared" if present else "missing"
            expected.add((batch, field, len(found), present, max(r[field] for r in found), status))
    rows = [tuple(r) for r in feed_fields.feed_schema_drift(spark, tables_dir).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
