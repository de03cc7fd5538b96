"""Where jobs keep what they write."""

from __future__ import annotations

from loadsmith.config import checkpoint_root, fresh_database, unique_suffix, work_dir


def test_job_folders_live_under_the_sessions_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert root.rstrip("/").replace("file:", "").startswith(configured.rstrip("/").replace("file:", ""))
    first, second = work_dir(spark, "x"), work_dir(spark, "x")
    assert first != second and first.startswith(root)


def test_unique_suffixes_sort_by_time(spark):
    a, b = unique_suffix(), unique_suffix()
    assert a != b and a[:13] <= b[:13]


def test_fresh_databases_get_their_own_folder(spark):
    name = fresh_database(spark, "cfg")
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first()[1]
    assert name in location and checkpoint_root(spark).replace("file:", "") in location.replace("file:", "")
