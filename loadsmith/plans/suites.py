"""SQL check suites: directories of scripts whose statements are run against the warehouse and
whose result rows are kept as the current results plus an append-only history.

Scripts are rows of a DataFrame; cutting them into statements runs on executors
(``split_statements``).  Only statement text reaches the driver, where ``spark.sql`` turns it
into plans.  The query statements of a suite become one ``Union`` plan, so Spark schedules the
independent checks together and ``current_timestamp()`` takes one value for the whole run.  A plan
of thousands of checks would not fit the driver: a long suite runs in blocks of ``BLOCK_SCRIPTS``
scripts, whose results are kept in the shared folder and share one run time too.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import work_dir
from loadsmith.functions.statements import split_statements
from loadsmith.operators import tables
from loadsmith.operators.merge import union_many

# Result columns every check statement returns, by position.
RESULT_SCHEMA = T.StructType([
    T.StructField("test_case_id", T.StringType()),
    T.StructField("test_scenario", T.StringType()),
    T.StructField("records_count", T.IntegerType()),
    T.StructField("expected_result", T.StringType()),
    T.StructField("test_result", T.StringType()),
    T.StructField("run_time", T.TimestampType()),
])
RESULT_DDL = ("test_case_id STRING, test_scenario STRING, records_count INT, "
              "expected_result STRING, test_result STRING, run_time TIMESTAMP")


class SuiteError(RuntimeError):
    """A statement of a check script failed to parse or resolve."""


@dataclass(frozen=True)
class Script:
    script_id: int
    file_name: str
    statements: tuple[str, ...]

    @property
    def name(self) -> str:
        """File name without its folder, cut before its first dot."""
        return self.file_name.rsplit("/", 1)[-1].split(".", 1)[0]


def script_statements(scripts: DataFrame) -> DataFrame:
    """One row per kept statement: script_id, statement_no (from 1), statement."""
    return scripts.select(
        "script_id", F.posexplode(split_statements("script_text")).alias("_pos", "statement")
    ).select("script_id", (F.col("_pos") + 1).cast("int").alias("statement_no"), "statement")


def load_scripts(scripts: DataFrame, suite: str | None = None) -> list[Script]:
    """Statements of a suite's scripts, in file-name order, as driver-side text."""
    if suite is not None:
        scripts = scripts.where(F.col("suite_name") == suite)
    rows = (scripts.select("script_id", "file_name", split_statements("script_text").alias("s"))
            .collect())
    return [Script(r["script_id"], r["file_name"], tuple(r["s"]))
            for r in sorted(rows, key=lambda r: r["file_name"])]


def scripts_from_folder(spark: SparkSession, path: str, suite_name: str | None = None) -> DataFrame:
    """Script files under ``path`` as suite_scripts rows (script_id, suite_name, file_name,
    script_text); the id is a hash of the file name, so it is stable across runs."""
    from loadsmith.sources.text import whole_file_scan
    files = whole_file_scan(spark, path)
    return files.select(F.xxhash64("file_name").alias("script_id"),
                        F.lit(suite_name).cast("string").alias("suite_name"),
                        "file_name", F.col("content").alias("script_text"))


_COMMENTS = re.compile(r"--[^\n]*|/\*.*?\*/", re.S)
_TEMP_VIEW = re.compile(r"^create\s+(or\s+replace\s+)?(global\s+)?temp(orary)?\s+view\b", re.I)
_TEMP_VIEW_NAME = re.compile(
    r"^create\s+(?:or\s+replace\s+)?(?:global\s+)?temp(?:orary)?\s+view\s+(?:if\s+not\s+exists\s+)?([\w`.]+)",
    re.I)
_WORD = re.compile(r"\w+")
# Driver threads that parse and analyse independent scripts at the same time.
ANALYSIS_THREADS = 8
# Scripts whose queries are planned and run together, and such blocks that run at the same time.
BLOCK_SCRIPTS = 50
BLOCKS_AT_ONCE = 4


def _suite_error(script: Script, no: int, exc: Exception) -> SuiteError:
    first_line = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
    return SuiteError(f"script {script.file_name}, statement {no}: {first_line}")


def _sql(session: SparkSession, script: Script, no: int, statement: str) -> DataFrame:
    try:
        return session.sql(statement)
    except PySparkException as exc:
        raise _suite_error(script, no, exc) from exc


def script_results(session: SparkSession, script: Script) -> list[tuple[int, DataFrame]]:
    """Run a script's statements in order.  Commands run now; queries come back as
    (statement_no, DataFrame) without running.  Commands with no result columns add nothing."""
    out = []
    for no, statement in enumerate(script.statements, start=1):
        df = _sql(session, script, no, statement)
        if df.columns:
            out.append((no, df))
    return out


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        return df
    if len(df.columns) != len(schema.fields):
        raise SuiteError(f"a check returns {len(df.columns)} columns, expected {len(schema.fields)}")
    by_position = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])  # names may repeat
    return by_position.select(*[F.col(f"_c{i}").cast(f.dataType).alias(f.name)
                                for i, f in enumerate(schema.fields)])


def script_union(session: SparkSession, script: Script,
                 schema: T.StructType | None = None) -> DataFrame | None:
    """A script's query results concatenated by position, names from the first query; each is cast
    to ``schema`` first when given, so text and numbers can meet in a column.  None when the script has no query."""
    frames = [df for _, df in script_results(session, script)]
    if not frames:
        return None
    return union_many([_conform(df, schema) for df in frames])


def run_suite(session: SparkSession, scripts: list[Script],
              schema: T.StructType | None = RESULT_SCHEMA, tag_script_id: bool = False) -> DataFrame:
    """All rows of all query statements of the scripts.

    Every statement is parsed and analysed before anything is returned, so a bad statement
    raises ``SuiteError`` naming its script and no result is produced.  The queries of a long suite
    have run by then; those of a short one run with the plan that is returned.
    """
    def results(script: Script) -> list[DataFrame]:
        df = script_union(session, script, schema)
        if df is None:
            return []
        return [df.select(F.lit(script.script_id).cast("bigint").alias("script_id"), "*") if tag_script_id else df]

    empty_schema = schema or T.StructType([])
    if tag_script_id:
        empty_schema = T.StructType([T.StructField("script_id", T.LongType())] + empty_schema.fields)
    return _union_of_scripts(session, scripts, results, empty_schema)


def _union_of_scripts(session: SparkSession, scripts: list[Script], results, empty_schema: T.StructType) -> DataFrame:
    """The rows of ``results(script)``, a list of relations, for all scripts: as one plan, or block by
    block when there are many."""
    def planned(block: list[Script]) -> DataFrame | None:
        frames = [df for found in _per_script(session, block, results) for df in found]
        return union_many(frames) if frames else None

    if len(scripts) <= BLOCK_SCRIPTS:
        df = planned(scripts)
        return tables.small_frame(session, [], empty_schema) if df is None else df

    started = session.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
    folder = work_dir(session, "suite_run")

    def run(no: int, df: DataFrame) -> DataFrame:
        path = f"{folder}/{no:06d}"
        _with_clock(df, started).hint("rebalance").write.parquet(path)
        return session.read.schema(df.schema).parquet(path)

    running, kept = deque(), []
    with ThreadPoolExecutor(max_workers=BLOCKS_AT_ONCE) as pool:
        for no in range(0, len(scripts), BLOCK_SCRIPTS):
            df = planned(scripts[no:no + BLOCK_SCRIPTS])
            if df is not None:
                running.append(pool.submit(run, no, df))
            if len(running) > BLOCKS_AT_ONCE:
                kept.append(running.popleft().result())
        kept += [block.result() for block in running]
    return union_many(kept) if kept else tables.small_frame(session, [], empty_schema)


def _with_clock(df: DataFrame, micros: int) -> DataFrame:
    """Replace the query's start time, wherever a row holds it, by the given time."""
    return df.select(*[
        F.when(F.col(f.name) == F.current_timestamp(), F.timestamp_micros(F.lit(micros))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields])


def _view_names(script: Script) -> set[str]:
    names = set()
    for statement in script.statements:
        m = _TEMP_VIEW_NAME.match(_COMMENTS.sub(" ", statement).strip())
        if m:
            names.add(m.group(1).strip("`").lower())
    return names


def _in_order(scripts: list[Script]) -> list[list[int]]:
    """The places of the scripts, in lists that don't depend on each other: scripts that define or
    mention the same temporary view are in one list."""
    defined = [_view_names(script) for script in scripts]
    names = set().union(*defined)
    parent = list(range(len(scripts)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first: dict[str, int] = {}
    for i, script in enumerate(scripts):
        for name in defined[i] | (names & set(_WORD.findall(" ".join(script.statements).lower()))):
            parent[root(i)] = root(first.setdefault(name, i))
    lists = defaultdict(list)
    for i in range(len(scripts)):
        lists[root(i)].append(i)
    return list(lists.values())


def _per_script(session: SparkSession, scripts: list[Script], work) -> list:
    """``work(script)`` for every script, in script order.

    Parsing and analysis happen on the driver, statement by statement; independent scripts are
    analysed on a few threads at once.  Scripts that define or mention the same temporary view
    are taken one after another, as written, so each sees the view it defined.
    """
    done: list = [None] * len(scripts)

    def work_through(places: list[int]) -> None:
        for i in places:
            done[i] = work(scripts[i])

    with ThreadPoolExecutor(max_workers=ANALYSIS_THREADS) as pool:
        list(pool.map(work_through, _in_order(scripts)))
    return done


@contextmanager
def cached_views(session: SparkSession, names: list[str],
                 level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep the given session views cached while a suite runs inside the block.

    Each check scans its tables on its own, so a suite of many checks over one large table reads
    it many times; cached, it is read from storage once and from executor memory or disk after.
    Executors lost meanwhile recompute their cached blocks from the table.
    """
    frames = [session.table(n).persist(level) for n in names]
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def named_results(session: SparkSession, scripts: list[Script]) -> dict[str, list[DataFrame]]:
    """Each script's query results kept apart under the script's name; schemas may differ."""
    return {s.name: [df for _, df in script_results(session, s)] for s in scripts}


def named_result_counts(session: SparkSession, scripts: list[Script]) -> DataFrame:
    """Per query statement: script name, statement_no, number of result columns and rows.

    The counts are a union of aggregates, so that many are computed at once.
    """
    def counts(script: Script) -> list[DataFrame]:
        return [df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(script.name).alias("script"), F.lit(no).cast("int").alias("statement_no"),
                    F.lit(len(df.columns)).cast("int").alias("result_columns"), "row_count")
                for no, df in script_results(session, script)]

    return _union_of_scripts(session, scripts, counts, T.StructType([
        T.StructField("script", T.StringType()), T.StructField("statement_no", T.IntegerType()),
        T.StructField("result_columns", T.IntegerType()), T.StructField("row_count", T.LongType())]))


def _result_columns(session: SparkSession, statement: str) -> int:
    """How many columns one statement returns, without running it; an error if it is not valid.

    A statement that can stand in parentheses is a query and is only analysed.  Temporary-view
    definitions are executed, since they touch no table and later statements may use the view.
    Everything else is checked through EXPLAIN, which runs nothing.
    """
    if _TEMP_VIEW.match(_COMMENTS.sub(" ", statement).strip()):
        session.sql(statement)
        return 0
    try:
        return len(session.sql(f"SELECT * FROM (\n{statement}\n)").columns)
    except PySparkException:
        plan = session.sql("EXPLAIN " + statement).first()[0]
        if plan.startswith("Error occurred"):
            raise
        return 0


def analyse_statement(session: SparkSession, statement: str) -> tuple[bool, int | None]:
    """(valid, result columns) of one statement, without running a query or a command."""
    try:
        return True, _result_columns(session, statement)
    except PySparkException:
        return False, None


def dry_run(session: SparkSession, scripts: list[Script]) -> DataFrame:
    """One row per statement of every script: script_id, statement_no, valid, result_columns."""
    def analyse(script: Script) -> list[tuple]:
        return [(script.script_id, no, *analyse_statement(session, statement))
                for no, statement in enumerate(script.statements, start=1)]

    rows = [row for per_script in _per_script(session, scripts, analyse) for row in per_script]
    schema = pa.schema([("script_id", pa.int64()), ("statement_no", pa.int32()),
                        ("valid", pa.bool_()), ("result_columns", pa.int32())])
    columns = zip(*rows) if rows else [[]] * len(schema)
    return session.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema))


def check_suite(session: SparkSession, scripts: list[Script],
                schema: T.StructType = RESULT_SCHEMA) -> None:
    """Raise ``SuiteError`` for the first statement that does not parse or resolve, or whose
    result has the wrong number of columns.  No query and no command is run, so a statement that
    needs a table which an earlier command of the suite creates counts as broken."""
    def check(script: Script) -> None:
        for no, statement in enumerate(script.statements, start=1):
            try:
                columns = _result_columns(session, statement)
            except PySparkException as exc:
                raise _suite_error(script, no, exc) from exc
            if columns not in (0, len(schema.fields)):
                raise SuiteError(f"script {script.file_name}, statement {no}: {columns} columns, "
                                 f"expected {len(schema.fields)}")

    _per_script(session, scripts, check)


def setup_suite_tables(spark: SparkSession, current: str, current_location: str,
                       history: str, history_location: str) -> None:
    """Declare the current table if absent and re-declare the history table, both as external
    Parquet tables over their locations; data already there is kept."""
    tables.create_external_table(spark, current, RESULT_DDL, current_location, if_not_exists=True)
    tables.drop_recreate_table(spark, history, RESULT_DDL, history_location)


def persist_suite(session: SparkSession, scripts: list[Script], current: str,
                  history: str) -> DataFrame:
    """Full cycle: check every statement, archive current results to history, empty the current
    table, run all scripts and save their rows as current in one write.

    Nothing is touched when a statement fails to parse or resolve.  Each command of the suite
    runs once, after the reset, so checks that read the suite tables see their new state.
    """
    check_suite(session, scripts)
    tables.archive_and_reset(session, current, history)
    results = run_suite(session, scripts)
    results.write.insertInto(current)
    session.catalog.refreshTable(current)
    return session.table(current)


def deduplicate_table(spark: SparkSession, table: str, root: str) -> None:
    """Rewrite a versioned table with one row per distinct row (nulls equal), as a new snapshot;
    the old version stays readable."""
    tables.publish_snapshot(spark, spark.table(table).distinct(), table, root)


def tables_with_names(spark: SparkSession, named: dict[str, str]) -> DataFrame:
    """Rows of several tables with the same columns, tagged with a table_name."""
    return union_many([spark.table(t).select(F.lit(label).alias("table_name"), "*")
                       for label, t in named.items()])


# ---- a restartable cycle over versioned tables --------------------------------------------------

def persist_suite_versioned(session: SparkSession, scripts: list[Script], run_id: str,
                            current: str, current_root: str, history: str,
                            history_root: str) -> None:
    """A check-suite cycle that can be rerun after stopping at any point.

    Both tables are versioned (see ``publish_snapshot``), and every version folder this cycle
    writes carries ``run_id`` in its name.  Steps, each skipped when a rerun finds it done:

    1. history gets a new version = history + current;
    2. current gets a new version holding the new results (clearing and saving in one step,
       so current is never seen empty or half-written).

    A folder left by a stopped attempt is never committed; the rerun writes a fresh one.
    """
    label = f"run_{run_id}"
    finished = any(v["path"].endswith(label) for v in tables.read_versions(session, current_root))
    if not finished:
        check_suite(session, scripts)
    tables.repoint_to_latest(session, current, current_root)
    tables.repoint_to_latest(session, history, history_root)
    if finished:
        return
    if not any(v["path"].endswith(label) for v in tables.read_versions(session, history_root)):
        merged = session.table(history).unionByName(session.table(current))
        path = tables.stage_snapshot(merged, history_root, label=label)
        tables.commit_snapshot(session, history, history_root, path)
    path = tables.stage_snapshot(run_suite(session, scripts), current_root, label=label)
    tables.commit_snapshot(session, current, current_root, path)


# ---- reports over recorded runs -----------------------------------------------------------------

def run_summary(results: DataFrame) -> DataFrame:
    """Per recorded run (distinct run_time): rows, test cases, passes, failures and the rest."""
    passed = F.count(F.when(F.col("test_result") == "PASS", 1))
    failed = F.count(F.when(F.col("test_result") == "FAIL", 1))
    return (results.groupBy("run_time")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("test_case_id").alias("test_cases"),
                 passed.alias("passed"), failed.alias("failed"))
            .withColumn("other", F.col("rows") - F.col("passed") - F.col("failed")))


def latest_outcomes(results: DataFrame) -> DataFrame:
    """Per test case, its rows at its latest run_time: count, any FAIL, distinct results.

    Two grouped aggregations (per case and run, then per case), no join and no list of a
    case's whole history.
    """
    per_run = results.groupBy("test_case_id", "run_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("test_result") == "FAIL").cast("int")).alias("_fail"),
        F.array_sort(F.collect_set("test_result")).alias("results"))
    latest = per_run.groupBy("test_case_id").agg(
        F.max_by(F.struct("run_time", "rows", "_fail", "results"), "run_time").alias("_l"))
    return latest.select(
        "test_case_id", F.col("_l.run_time").alias("last_run_time"),
        F.col("_l.rows").alias("rows_in_last_run"),
        F.coalesce(F.col("_l._fail") == 1, F.lit(False)).alias("failed_in_last_run"),
        F.col("_l.results").alias("last_results"))


def flaky_cases(results: DataFrame) -> DataFrame:
    """Test cases that both passed and failed across recorded runs."""
    def runs_with(result: str) -> F.Column:
        return F.countDistinct(F.when(F.col("test_result") == result, F.col("run_time")))
    return (results.groupBy("test_case_id")
            .agg(F.countDistinct("run_time").alias("runs"), runs_with("PASS").alias("pass_runs"),
                 runs_with("FAIL").alias("fail_runs"))
            .where((F.col("pass_runs") > 0) & (F.col("fail_runs") > 0)))


def count_trend(results: DataFrame, jump_ratio: float = 0.5) -> DataFrame:
    """Per test case and recorded run: the largest records_count of that run, the previous run's,
    the change, and ``jumped`` when the count moved by more than ``jump_ratio`` of the previous
    one (any move away from zero counts).  Rows are first reduced to one per (case, run), so the
    per-case window only sees one row per run."""
    per_run = results.groupBy("test_case_id", "run_time").agg(
        F.max("records_count").cast("bigint").alias("records_count"))
    w = Window.partitionBy("test_case_id").orderBy("run_time")
    previous = F.lag("records_count").over(w)
    change = F.col("records_count") - F.col("previous_count")
    jumped = F.abs(change) > F.abs(F.col("previous_count")) * F.lit(jump_ratio)
    return (per_run.withColumn("previous_count", previous)
            .withColumn("change", change)
            .withColumn("jumped", F.coalesce(jumped, F.lit(False))))


def split_by_month(results: DataFrame, session_zone: str, time_col: str = "run_time",
                   zone: str = "UTC") -> list[DataFrame]:
    """Twelve relations, one per calendar month of ``time_col`` in time zone ``zone``.

    ``month()`` reads a timestamp in the session's zone, so the instant is first shifted to the
    wall clock of ``zone`` as seen from ``session_zone``.
    """
    wall_clock = F.from_utc_timestamp(F.to_utc_timestamp(F.col(time_col), session_zone), zone)
    return [results.where(F.month(wall_clock) == m) for m in range(1, 13)]


# ---- jobs over the warehouse tables -------------------------------------------------------------

def _suite_session(spark: SparkSession, tables_dir: str) -> SparkSession:
    """A session of its own, so views created by scripts stay apart from the caller's, with the
    warehouse tables registered under their names."""
    from loadsmith.sources.warehouse import CHECKED_TABLES, register_views
    session = spark.newSession()
    register_views(session, tables_dir, CHECKED_TABLES)
    return session


def _scripts(spark: SparkSession, tables_dir: str, suite: str | None) -> list[Script]:
    from loadsmith.sources.warehouse import read_table
    return load_scripts(read_table(spark, tables_dir, "suite_scripts"), suite)


def _recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loadsmith.sources.warehouse import read_table
    return read_table(spark, tables_dir, "suite_history").unionByName(
        read_table(spark, tables_dir, "suite_results"))


def statements_of_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loadsmith.sources.warehouse import read_table
    return script_statements(read_table(spark, tables_dir, "suite_scripts"))


def nightly_suite_results(spark: SparkSession, tables_dir: str, suite: str = "nightly") -> DataFrame:
    session = _suite_session(spark, tables_dir)
    return run_suite(session, _scripts(spark, tables_dir, suite))


def per_script_results(spark: SparkSession, tables_dir: str,
                       suites: tuple[str, ...] = ("nightly", "weekly")) -> DataFrame:
    """Each check script of the given suites run on its own, rows tagged with the script_id."""
    session = _suite_session(spark, tables_dir)
    scripts = [s for suite in suites for s in _scripts(spark, tables_dir, suite)]
    return run_suite(session, scripts, tag_script_id=True)


def adhoc_result_shapes(spark: SparkSession, tables_dir: str, suite: str = "adhoc") -> DataFrame:
    session = _suite_session(spark, tables_dir)
    return named_result_counts(session, _scripts(spark, tables_dir, suite))


def dry_run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    session = _suite_session(spark, tables_dir)
    return dry_run(session, sorted(_scripts(spark, tables_dir, None), key=lambda s: s.script_id))


def recorded_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_summary(_recorded(spark, tables_dir))


def latest_case_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_outcomes(_recorded(spark, tables_dir))


def flaky_test_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flaky_cases(_recorded(spark, tables_dir))


def results_and_monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current results followed by the history split into its twelve months, by position."""
    from loadsmith.sources.warehouse import read_table
    frames = [read_table(spark, tables_dir, "suite_results")]
    frames += split_by_month(read_table(spark, tables_dir, "suite_history"),
                             spark.conf.get("spark.sql.session.timeZone"))
    return union_many(frames)


def stamped_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loadsmith.functions.scalar import run_timestamp
    from loadsmith.sources.warehouse import read_table
    return read_table(spark, tables_dir, "suite_results").select(
        "test_case_id", run_timestamp().alias("stamped_at"))


def check_count_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test case's records_count run by run against the previous run, across history and
    the current results, flagging jumps."""
    return count_trend(_recorded(spark, tables_dir))
