"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from test_expected_sql import CASES

SLOW_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
              "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = _plan(CASES[name][0](spark, sf001))
    assert not [node for node in SLOW_NODES if node in plan]


def test_enrichment_reads_only_the_columns_it_uses(spark, sf001):
    from loadsmith.plans import enrich
    plan = _plan(enrich.enriched_customers(spark, sf001))
    assert "ReadSchema: struct<naspl:string,gu_duns_number:string,cus_seg:string>" in plan
    assert "account_name" not in plan and "entity_name" not in plan


def test_batch_filters_reach_the_parquet_scan(spark, sf001):
    from loadsmith.plans import feed_jobs
    plan = _plan(feed_jobs.base_without_delta(spark, sf001))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,0)" in plan
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,1)" in plan
