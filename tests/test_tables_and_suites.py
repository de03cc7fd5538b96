"""Table maintenance, versioned snapshots and check suites."""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from loadsmith.config import fresh_database
from loadsmith.operators import tables
from loadsmith.plans import suites
from loadsmith.sources.warehouse import CHECKED_TABLES, read_table, register_views

DDL = "k STRING, v INT"


def _table(spark, tmp_path, rows, name="t"):
    location = str(tmp_path / f"{name}_{uuid.uuid4().hex[:6]}")
    spark.createDataFrame(rows, DDL).write.parquet(location)
    full = f"{fresh_database(spark, 'test')}.{name}"
    tables.create_external_table(spark, full, DDL, location)
    return full, location


def test_save_as_table_needs_a_name_and_refuses_an_existing_table(spark):
    df = spark.createDataFrame([("a", 1)], DDL)
    with pytest.raises(ValueError):
        tables.save_as_table(df, "")
    with pytest.raises(ValueError):
        tables.save_as_table(df, "   ")
    name = f"{fresh_database(spark, 'test')}.saved"
    tables.save_as_table(df, name)
    with pytest.raises(Exception):
        tables.save_as_table(spark.createDataFrame([("b", 2)], DDL), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 1)]


def test_clear_table_keeps_format_and_location_and_accepts_appends(spark, tmp_path):
    name, location = _table(spark, tmp_path, [("a", 1), ("b", 2)])
    tables.clear_table(spark, name)
    assert spark.table(name).count() == 0
    assert tables.table_provider(spark, name).lower() == "parquet"
    assert tables.table_location(spark, name).rstrip("/").endswith(os.path.basename(location))
    assert spark.read.parquet(location).count() == 0
    tables.append_to_table(spark, spark.createDataFrame([(3, "c")], "V int, K string"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("c", 3)]


def test_drop_and_recreate_brings_the_rows_back(spark, tmp_path):
    name, location = _table(spark, tmp_path, [("a", 1), ("a", 1)])
    tables.drop_recreate_table(spark, name, DDL, location)
    assert spark.table(name).count() == 2
    fresh = f"{fresh_database(spark, 'test')}.never_declared"
    assert tables.drop_recreate_table(spark, fresh, DDL, location).count() == 2


def test_archive_and_reset_conserves_rows(spark, tmp_path):
    current, _ = _table(spark, tmp_path, [("a", 1), ("a", 1)], "current")
    history, _ = _table(spark, tmp_path, [("h", 0)], "history")
    tables.archive_and_reset(spark, current, history)
    assert spark.table(history).count() == 3 and spark.table(current).count() == 0


def test_publish_twice_keeps_both_versions_readable(spark, tmp_path):
    root = str(tmp_path / "versions")
    name = f"{fresh_database(spark, 'test')}.published"
    tables.create_external_table(spark, name, DDL, f"{root}/empty")
    v1 = tables.publish_snapshot(spark, spark.createDataFrame([("a", 1)], DDL), name, root, 0)
    stale = spark.table(name)
    v2 = tables.publish_snapshot(spark, spark.createDataFrame([("b", 2), ("b", 2)], DDL), name, root, 1)
    assert (v1, v2) == (1, 2)
    assert [tuple(r) for r in tables.read_current(spark, name).collect()] == [("b", 2), ("b", 2)]
    assert [tuple(r) for r in tables.read_version(spark, root, 1).collect()] == [("a", 1)]
    paths = [v["path"] for v in tables.read_versions(spark, root)]
    assert len(set(paths)) == 2
    assert stale.count() == 1  # a plan made before the repoint keeps reading the old version


def _python_split(script):
    """Character-by-character statement cutting: the brute-force version of the expression."""
    out, buf, i, n = [], [], 0, len(script)
    while i < n:
        c = script[i]
        if c in "'\"`":
            j = i + 1
            while j < n and script[j] != c:
                j += 2 if (script[j] == "\\" and c != "`") else 1
            buf.append(script[i:j + 1])
            i = j + 1
        elif script.startswith("--", i):
            j = script.find("\n", i)
            j = n if j < 0 else j
            buf.append(script[i:j])
            i = j
        elif script.startswith("/*", i):
            j = script.find("*/", i + 2)
            j = n if j < 0 else j + 2
            buf.append(script[i:j])
            i = j
        elif c == ";":
            out.append("".join(buf))
            buf, i = [], i + 1
        else:
            buf.append(c)
            i += 1
    out.append("".join(buf))
    import re
    keep = []
    for piece in out:
        bare = re.sub(r"--[^\n]*|/\*.*?\*/", "", piece, flags=re.S)
        if bare.strip():
            keep.append(re.sub(r"^\s+|\s+$", "", piece))
    return keep


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_of_the_suite_scripts_matches_the_python_cut(spark, data_dir, scale):
    tables_dir = os.path.join(data_dir, scale)
    scripts = duckdb.sql(f"SELECT script_id, script_text FROM '{tables_dir}/suite_scripts.parquet'").fetchall()
    got = {}
    for r in suites.statements_of_scripts(spark, tables_dir).collect():
        got.setdefault(r["script_id"], []).append((r["statement_no"], r["statement"]))
    for script_id, text in scripts:
        assert [s for _, s in sorted(got.get(script_id, []))] == _python_split(text)


def _session(spark, tables_dir):
    session = spark.newSession()
    register_views(session, tables_dir, CHECKED_TABLES)
    return session


def test_names_come_from_the_first_query_after_leading_commands(spark, sf001):
    session = _session(spark, sf001)
    script = suites.Script(1, "adhoc/s1.sql", (
        "create or replace temp view v1 as select * from departments",
        "select dept_id as a, dept_name as b from v1 where 1 = 0",
        "select dept_id, dept_name from v1"))
    df = suites.script_union(session, script)
    assert df.columns == ["a", "b"] and df.count() == read_table(spark, sf001, "departments").count()


def test_a_broken_suite_names_the_script_and_leaves_the_tables(spark, sf001, tmp_path):
    session = _session(spark, sf001)
    current, _ = _suite_table(spark, sf001, tmp_path, "suite_results")
    history, _ = _suite_table(spark, sf001, tmp_path, "suite_history")
    before = (spark.table(current).count(), spark.table(history).count())
    broken = suites.load_scripts(read_table(spark, sf001, "suite_scripts"), "broken")
    with pytest.raises(suites.SuiteError, match=broken[0].file_name):
        suites.persist_suite(session, broken, current, history)
    assert (spark.table(current).count(), spark.table(history).count()) == before


def _suite_table(spark, tables_dir, tmp_path, source):
    location = str(tmp_path / f"{source}_{uuid.uuid4().hex[:6]}")
    read_table(spark, tables_dir, source).write.parquet(location)
    name = f"{fresh_database(spark, 'suite')}.{source}"
    tables.create_external_table(spark, name, suites.RESULT_DDL, location)
    return name, location


def test_two_persisted_runs_move_run_one_to_history(spark, sf001, tmp_path):
    session = _session(spark, sf001)
    current, _ = _suite_table(spark, sf001, tmp_path, "suite_results")
    history, _ = _suite_table(spark, sf001, tmp_path, "suite_history")
    scripts = suites.load_scripts(read_table(spark, sf001, "suite_scripts"), "nightly")
    n_history = spark.table(history).count() + spark.table(current).count()
    first = [tuple(r) for r in suites.persist_suite(session, scripts, current, history).collect()]
    second = [tuple(r) for r in suites.persist_suite(session, scripts, current, history).collect()]
    assert len({r[-1] for r in first}) == 1 and len({r[-1] for r in second}) == 1
    assert first[0][-1] < second[0][-1]
    history_now = tables.read_current(spark, history)  # written through the suite's own session
    assert history_now.count() == n_history + len(first)
    assert history_now.where(F.col("run_time") == first[0][-1]).count() == len(first)


def test_dry_run_flags_only_the_last_statement_of_broken_scripts(spark, sf001):
    rows = suites.dry_run_all(spark, sf001).collect()
    scripts = read_table(spark, sf001, "suite_scripts").collect()
    broken = {r["script_id"] for r in scripts if r["suite_name"] == "broken"}
    last = {}
    for r in rows:
        last[r["script_id"]] = max(last.get(r["script_id"], 0), r["statement_no"])
    for r in rows:
        expect_valid = not (r["script_id"] in broken and r["statement_no"] == last[r["script_id"]])
        assert r["valid"] == expect_valid
        assert (r["result_columns"] is None) == (not expect_valid)


def test_versioned_cycle_rerun_neither_loses_nor_doubles(spark, sf001, tmp_path):
    session = _session(spark, sf001)
    names, roots = {}, {}
    db = fresh_database(spark, "suite")
    for kind, source in (("current", "suite_results"), ("history", "suite_history")):
        roots[kind] = str(tmp_path / f"{kind}_{uuid.uuid4().hex[:6]}")
        names[kind] = f"{db}.{source}"
        tables.create_external_table(spark, names[kind], suites.RESULT_DDL, f"{roots[kind]}/empty")
        tables.publish_snapshot(spark, read_table(spark, sf001, source), names[kind], roots[kind])
    scripts = suites.load_scripts(read_table(spark, sf001, "suite_scripts"), "nightly")
    expected_history = sum(read_table(spark, sf001, s).count() for s in ("suite_results", "suite_history"))
    for _ in range(3):
        suites.persist_suite_versioned(session, scripts, "run1", names["current"], roots["current"],
                                       names["history"], roots["history"])
    assert tables.read_current(spark, names["history"]).count() == expected_history
    assert tables.read_current(spark, names["current"]).count() == suites.run_suite(session, scripts).count()


def test_month_split_uses_utc_whatever_the_session_zone(spark):
    import datetime as dt
    # 2026-01-31 23:30 UTC is February in Tokyo and January in UTC.
    df = spark.createDataFrame([(dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "run_time timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            counts = [part.count() for part in suites.split_by_month(df, session_zone)]
            assert counts[0] == 1 and sum(counts) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_a_folder_of_scripts_runs_like_the_table(spark, sf001, tmp_path):
    folder = tmp_path / "sqls"
    folder.mkdir()
    # Made-up check scripts for the test.
    (folder / "a.sql").write_text(
        "select 'T1' as test_case_id, 's' as test_scenario, count(*) as records_count, '0' as expected_result,"
        " 'PASS' as test_result, current_timestamp() as run_time from departments;\n")
    (folder / "b.sql").write_text(
        "create or replace temp view only_b as select * from departments where dept_id = 1;\n"
        "select 'T2', 's', cast(count(*) as int), '1', 'PASS', current_timestamp() from only_b;")
    scripts = suites.load_scripts(suites.scripts_from_folder(spark, str(folder), "adhoc"))
    assert [s.name for s in scripts] == ["a", "b"]
    out = suites.run_suite(_session(spark, sf001), scripts).collect()
    assert sorted(r["test_case_id"] for r in out) == ["T1", "T2"]
    assert {r["records_count"] for r in out if r["test_case_id"] == "T1"} == {64}


def test_cached_views_give_the_same_results(spark, sf001):
    session = _session(spark, sf001)
    scripts = suites.load_scripts(read_table(spark, sf001, "suite_scripts"), "nightly")
    plain = sorted(tuple(r)[:5] for r in suites.run_suite(session, scripts).collect())
    with suites.cached_views(session, ["student_feed", "business_profile"]):
        results = suites.run_suite(session, scripts)
        assert "InMemoryTableScan" in results._jdf.queryExecution().executedPlan().toString()
        cached = sorted(tuple(r)[:5] for r in results.collect())
    assert cached == plain


def test_a_check_that_reads_the_current_table_sees_it_after_the_reset(spark, sf001, tmp_path):
    session = _session(spark, sf001)
    current, _ = _suite_table(spark, sf001, tmp_path, "suite_results")
    history, _ = _suite_table(spark, sf001, tmp_path, "suite_history")
    assert spark.table(current).count() > 0
    script = suites.Script(1, "self/s1.sql", (
        f"select 'T1', 'current_rows', count(*), '0', 'PASS', current_timestamp() from {current}",))
    out = suites.persist_suite(session, [script], current, history).collect()
    assert [(r["test_case_id"], r["records_count"]) for r in out] == [("T1", 0)]


def test_a_load_after_a_stopped_repoint_starts_from_the_newest_version(spark, sf001, tmp_path):
    from loadsmith.plans import feed as fp
    from loadsmith.plans import feed_jobs
    feed = read_table(spark, sf001, "student_feed")
    dims = read_table(spark, sf001, "departments")
    table, root = feed_jobs.start_versioned_target(spark, sf001)
    # Batch 1 is committed to the version log, but the run stops before the table is repointed.
    merged = fp.batch_upsert(tables.read_current(spark, table), feed.where("batch_id = 1"), dims)
    path = tables.stage_snapshot(merged, root, label="b1")
    tables.small_frame(spark, [(2, path, 1, None, "folder")], tables.VERSION_LOG_SCHEMA).write.mode(
        "append").parquet(f"{root}/_versions")
    out = feed_jobs.apply_batch_once(spark, feed, dims, table, root, 2)
    expected = fp.batch_upsert(spark.read.parquet(path), feed.where("batch_id = 2"), dims)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, expected.collect()))


def test_dry_run_analyses_without_running(spark, sf001):
    session = _session(spark, sf001)
    cases = {
        "select * from departments": (True, 5),
        "with a as (select 1 x) select * from a": (True, 1),
        "values (1, 2)": (True, 2),
        "select * from nope": (False, None),
        "insert into nonexistent select 1": (False, None),
        "create table dry_run_ctas as select * from departments": (True, 0),
        "create or replace temp view dry_v as select * from departments": (True, 0),
        "select * from dry_v": (True, 5),
        "selec 1": (False, None),
    }
    for statement, expected in cases.items():
        assert suites.analyse_statement(session, statement) == expected, statement
    assert not spark.catalog.tableExists("dry_run_ctas")  # analysed, never run


def test_checking_runs_no_command_and_a_run_runs_each_once(spark):
    from loadsmith import config
    db = config.fresh_database(spark)
    spark.sql(f"CREATE TABLE {db}.log (n INT) USING parquet")
    check = "SELECT 'c' test_case_id, 's' test_scenario, 1 records_count, {} expected_result, 'PASS' test_result, current_timestamp() run_time"
    inserts = (f"WITH x AS (SELECT 1 n) INSERT INTO {db}.log SELECT n FROM x", f"FROM (SELECT 2 n) INSERT INTO {db}.log SELECT n",
               f"INSERT INTO {db}.log VALUES (3)")
    script = suites.Script(1, "a.sql", (*inserts, check.format("'none'"), check.format("0")))
    assert [suites.analyse_statement(spark, s) for s in script.statements] == [(True, 0)] * 3 + [(True, 6)] * 2
    assert spark.table(f"{db}.log").count() == 0
    for name in ("now", "before"):
        spark.sql(f"CREATE TABLE {db}.{name} ({suites.RESULT_DDL}) USING parquet")
    broken = suites.Script(2, "b.sql", ("SELEC 1",))
    with pytest.raises(suites.SuiteError):
        suites.persist_suite(spark, [script, broken], f"{db}.now", f"{db}.before")
    assert spark.table(f"{db}.log").count() == 0
    saved = suites.persist_suite(spark, [script], f"{db}.now", f"{db}.before")
    assert sorted(r.expected_result for r in saved.collect()) == ["0", "none"]
    assert sorted(r.n for r in spark.table(f"{db}.log").collect()) == [1, 2, 3]


def _check_scripts(n: int, view: str = "") -> list[suites.Script]:
    """Made-up scripts of two checks each; with a view name, all define that view."""
    check = "select 'T{}', 's', count(*), '0', 'PASS', current_timestamp() from {}"
    define = (f"create or replace temp view {view} as select * from range({{}})",) if view else ()
    return [suites.Script(i, f"c{i}.sql", (*(d.format(i) for d in define), check.format(i, view or f"range({i})"),
                                           f"select 'U{i}', 's', 1, '0', 'PASS', timestamp'2020-01-01'")) for i in range(n)]


def test_a_long_suite_runs_in_blocks_with_one_run_time(spark, monkeypatch):
    monkeypatch.setattr(suites, "BLOCK_SCRIPTS", 3)
    results = suites.run_suite(spark, _check_scripts(10), tag_script_id=True)
    assert results._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 4    # read back, not computed again
    rows = results.collect()
    assert sorted((r.script_id, r.records_count) for r in rows if r.test_case_id[0] == "T") == [(i, i) for i in range(10)]
    assert len({r.run_time for r in rows if r.test_case_id[0] == "T"}) == 1
    assert {str(r.run_time) for r in rows if r.test_case_id[0] == "U"} == {"2020-01-01 00:00:00"}
    with pytest.raises(suites.SuiteError):
        suites.run_suite(spark, [*_check_scripts(10), suites.Script(11, "b.sql", ("SELEC 1",))])


def test_saving_a_long_suite_keeps_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(suites, "BLOCK_SCRIPTS", 3)
    db = fresh_database(spark, "test")
    for name in ("now", "before"):
        spark.sql(f"CREATE TABLE {db}.{name} ({suites.RESULT_DDL}) USING parquet")
    for _ in range(2):
        saved = suites.persist_suite(spark, _check_scripts(7, view="shared_by_all"), f"{db}.now", f"{db}.before").collect()
    assert sorted((r.test_case_id, r.records_count) for r in saved) == sorted(
        [(f"T{i}", i) for i in range(7)] + [(f"U{i}", 1) for i in range(7)])
    assert spark.table(f"{db}.before").count() == 14


def test_a_finished_cycle_does_not_check_its_suite_again(spark, tmp_path, monkeypatch):
    db, roots = fresh_database(spark, "test"), [str(tmp_path / k) for k in ("now", "before")]
    for name, root in zip(("now", "before"), roots):
        tables.create_external_table(spark, f"{db}.{name}", suites.RESULT_DDL, f"{root}/empty")
        tables.publish_snapshot(spark, spark.table(f"{db}.{name}"), f"{db}.{name}", root)
    run = lambda: suites.persist_suite_versioned(spark, _check_scripts(2), "r1", f"{db}.now", roots[0], f"{db}.before", roots[1])
    run()
    monkeypatch.setattr(suites, "check_suite", lambda *a: pytest.fail("checked again"))
    run()
    assert tables.read_current(spark, f"{db}.now").count() == 4


def test_counts_of_many_scripts_are_computed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(suites, "BLOCK_SCRIPTS", 3)
    counts = suites.named_result_counts(spark, _check_scripts(8))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 3     # read back, not computed again
    assert sorted(map(tuple, counts.collect())) == sorted((f"c{i}", no, 6, 1) for i in range(8) for no in (1, 2))


def test_the_plan_of_a_dry_run_does_not_grow_with_the_suite(spark):
    plans = [suites.dry_run(spark, _check_scripts(n)) for n in (2, 20)]
    assert [df.count() for df in plans] == [4, 40]
    assert len({len(df._jdf.queryExecution().analyzed().toString().splitlines()) for df in plans}) == 1
    assert len(plans[1]._jdf.queryExecution().analyzed().toString()) < 1000
