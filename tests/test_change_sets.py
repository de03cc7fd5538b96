"""Versions that share rows read exactly as if each had been written whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from loadsmith.config import fresh_database
from loadsmith.operators.change_sets import SharedVersions
from loadsmith.plans import feed_sql, target_versions
from oracle import compare, duckdb_rows

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.LongType())])


def upserted(rows: list, delta: list) -> list:
    keys = {key for key, _ in delta} - {None}
    return [row for row in rows if row[0] not in keys] + delta


@pytest.mark.parametrize("at_once", [True, False])
def test_versions_equal_upserts_one_by_one(spark, tmp_path, at_once):
    batches = {0: [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4), ("d", 5)], 1: [("a", 6)], 2: [],
               3: [(None, 3), ("e", 7), ("e", 8)], 5: [("b", 9), ("a", 10), ("", 11)], 6: [("a", 12)]}
    rows = spark.createDataFrame([(b, *row) for b, delta in batches.items() for row in delta],
                                 "batch_id long, id string, value long")
    table = SharedVersions(spark, str(tmp_path / "table"), SCHEMA, "id")
    if at_once:
        assert table.apply(rows, batches) == list(batches)
    else:
        for batch in batches:
            assert table.apply(rows, [batch]) == [batch]
    assert table.apply(rows, batches) == []
    state: list = []
    for batch, delta in batches.items():
        state = upserted(state, delta)
        ok, message = compare(table.read(batch).collect(), state)
        assert ok, f"batch {batch}: {message}"
    assert any(row["whole"] for row in table.log())
    latest = table.show_latest(f"{fresh_database(spark, 'test')}.latest")
    assert compare(latest.collect(), state)[0]
    with pytest.raises(ValueError):
        table.read(4)


def test_a_table_without_rows(spark, tmp_path):
    table = SharedVersions(spark, str(tmp_path / "table"), SCHEMA, "id")
    table.apply(spark.createDataFrame([], "batch_id long, id string, value long"), [0, 1])
    assert table.read(1).collect() == [] and table.read(1).dtypes == [("id", "string"), ("value", "bigint")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_student_versions(spark, data_dir, tmp_path, scale):
    tables_dir = os.path.join(data_dir, scale)
    found = target_versions.version_storage(spark, tables_dir).collect()
    ok, message = compare([row[:3] for row in found], duckdb_rows(tables_dir, target_versions.VERSION_ROWS))
    assert ok, message
    assert sum(row["rows_written"] for row in found) <= 3 * sum(row["resolved_rows"] for row in found)
    target = target_versions.load_target(spark, tables_dir, str(tmp_path / "target"))
    states: dict = {}
    for batch, *row in duckdb_rows(tables_dir, "WITH RECURSIVE " + feed_sql.REPLAY_STATES
                                   + "\nSELECT b, st_id, name, department_name FROM target"):
        states.setdefault(batch, []).append(tuple(row))
    for batch in (min(states), sorted(states)[len(states) // 2], max(states)):
        ok, message = compare(target.read(batch).collect(), states[batch])
        assert ok, f"batch {batch}: {message}"
