"""Expected-result SQL (DuckDB dialect) for the reports over recorded check runs."""

_RECORDED = "recorded AS (SELECT * FROM suite_history UNION ALL SELECT * FROM suite_results)"

RUN_SUMMARY = f"""
WITH {_RECORDED}
SELECT run_time, count(*) AS "rows", count(DISTINCT test_case_id) AS test_cases,
       count(*) FILTER (WHERE test_result = 'PASS') AS passed,
       count(*) FILTER (WHERE test_result = 'FAIL') AS failed,
       count(*) FILTER (WHERE test_result IS NULL OR test_result NOT IN ('PASS', 'FAIL')) AS other
FROM recorded GROUP BY run_time
"""

LATEST_CASE_OUTCOMES = f"""
WITH {_RECORDED},
latest AS (SELECT test_case_id, max(run_time) AS t FROM recorded GROUP BY test_case_id)
SELECT r.test_case_id, l.t AS last_run_time, count(*) AS rows_in_last_run,
       bool_or(coalesce(r.test_result = 'FAIL', false)) AS failed_in_last_run,
       coalesce(list_sort(list(DISTINCT r.test_result) FILTER (WHERE r.test_result IS NOT NULL)),
                []::VARCHAR[]) AS last_results
FROM recorded r JOIN latest l ON r.test_case_id = l.test_case_id AND r.run_time = l.t
GROUP BY r.test_case_id, l.t
"""

FLAKY_CASES = f"""
WITH {_RECORDED}
SELECT * FROM (
    SELECT test_case_id, count(DISTINCT run_time) AS runs,
           count(DISTINCT run_time) FILTER (WHERE test_result = 'PASS') AS pass_runs,
           count(DISTINCT run_time) FILTER (WHERE test_result = 'FAIL') AS fail_runs
    FROM recorded GROUP BY test_case_id
) WHERE pass_runs > 0 AND fail_runs > 0
"""

RESULTS_AND_HISTORY = "SELECT * FROM suite_results UNION ALL SELECT * FROM suite_history"

COUNT_TREND = f"""
WITH {_RECORDED},
per_run AS (SELECT test_case_id, run_time, CAST(max(records_count) AS BIGINT) AS records_count
            FROM recorded GROUP BY test_case_id, run_time),
with_previous AS (
    SELECT *, lag(records_count) OVER (PARTITION BY test_case_id ORDER BY run_time) AS previous_count
    FROM per_run
)
SELECT test_case_id, run_time, records_count, previous_count,
       records_count - previous_count AS change,
       coalesce(abs(records_count - previous_count) > abs(previous_count) * 0.5, false) AS jumped
FROM with_previous
"""
