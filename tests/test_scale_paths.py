"""The plans used at scale must give the same rows as the plans used on small inputs.

With a broadcast limit of zero every dimension lookup becomes a shuffle join, hot
keys are resolved by broadcast and the remaining rows are salted; the fact and
master tables must not change by a single row or id.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import landing


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_file_attachment_with_shuffle_plan_matches(spark, sf001):
    raw, files = jobs.raw_trips(spark, sf001), jobs.landing_listing(spark, sf001)
    for plan in (landing.late_trip_records, landing.impossible_trip_times):
        small = plan(raw, files)
        large = plan(raw, files, broadcast_max_bytes=0)
        assert _rows(small) == _rows(large)
        planned = large._jdf.queryExecution().analyzed().toString()
        assert "_file_ls" in planned  # the salted shuffle branch was planned (AQE may still pick a broadcast at run time)


def test_dashboard_summary_by_any_attributes(spark, sf001):
    from starforge.plans.reports import dashboard_summary

    master = jobs.master_rows(spark, sf001)
    by_hour = dashboard_summary(master, ["pick_hour"]).collect()
    assert sum(r["trips"] for r in by_hour) == master.count()
    assert {r["pick_hour"] for r in by_hour} <= set(range(24)) | {None}


def _own_trips(spark):
    """5,000 made-up rows: 1,000 of them repeat an earlier row, with -0.0 where that has 0.0."""
    return spark.range(5000).select(
        F.concat(F.lit("f"), F.col("id") % 4000).alias("source_file"),
        F.lit("2024-03-01 10:00:00").alias("tpep_pickup_datetime"),
        F.when(F.col("id") < 4000, 0.0).otherwise(-0.0).alias("fare_amount"),
    )


def _files(spark):
    return spark.range(4000).select(
        F.concat(F.lit("f"), "id").alias("path"), F.current_timestamp().alias("modificationTime"), F.lit(1).alias("length")
    )
