"""Every version published by the replay reads back as the target after its batch."""

from __future__ import annotations

import os

import pytest

from loadsmith.config import fresh_database
from loadsmith.operators import tables
from loadsmith.plans import feed_jobs, feed_sql
from oracle import compare, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_replayed_version_equals_the_target_after_its_batch(spark, data_dir, tmp_path, scale):
    tables_dir = os.path.join(data_dir, scale)
    root = str(tmp_path / "target")
    feed_jobs.replay_into(spark, tables_dir, f"{fresh_database(spark, 'test')}.target", root)
    versions = tables.read_versions(spark, root)
    states = duckdb_rows(tables_dir, "WITH RECURSIVE " + feed_sql.REPLAY_STATES
                         + "\nSELECT b, st_id, name, department_name FROM target")
    by_batch: dict = {}
    for b, *row in states:
        by_batch.setdefault(b, []).append(tuple(row))
    assert [v["batch_id"] for v in versions] == sorted(by_batch)
    for v in versions:
        ok, message = compare(tables.read_version(spark, root, v["version"]).collect(), by_batch[v["batch_id"]])
        assert ok, f"version {v['version']} (batch {v['batch_id']}): {message}"
