"""Physical plans: built-in expressions only, no funnel into one partition, pruning and pushdown at the scan."""

from __future__ import annotations

import pytest

from starforge import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


HEAVY = (
    "fact_table",
    "master_table",
    "datetime_dim",
    "pickup_location_dim",
    "payment_type_revenue",
    "dashboard_monthly_summary",
    "exact_duplicate_trips",
    "per_file_load_summary",
    "monthly_distinct_pickup_points",
    "hot_key_report",
    "key_growth_by_file",
    "late_trip_records",
)


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_and_no_single_partition_exchange(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(jobs.payment_type_revenue(spark, sf001))
    assert "ReadSchema: struct<payment_type:int,tip_amount:double,total_amount:double>" in plan


def test_newest_file_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(jobs.latest_file_trips(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in plan
