"""Stored summaries against exact figures, and how much of the stored trips an area lookup reads."""

from __future__ import annotations

import glob
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from starforge import jobs
from starforge.plans import summaries
from starforge.plans.taxi import PARSED_TRIPS_SQL

from conftest import duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rolling_summary_is_close_to_exact_figures(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r["pickup_date"]: r for r in jobs.rolling_28_day_summary(spark, tables_dir).collect()}
    exact = duck(tables_dir).sql(f"""
        WITH p AS MATERIALIZED (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, pickup_longitude + 0.0 AS x, pickup_latitude + 0.0 AS y, fare_amount AS f
                   FROM ({PARSED_TRIPS_SQL}) t WHERE tpep_pickup_datetime IS NOT NULL)
        SELECT a.d, COUNT(*), COUNT(DISTINCT CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN row(x, y) END), list_sort(list(f) FILTER (f IS NOT NULL))
        FROM (SELECT DISTINCT d FROM p) a JOIN p ON p.d BETWEEN a.d - 27 AND a.d GROUP BY a.d""").fetchall()
    assert len(got) == len(exact) > 0
    for date, trips, points, fares in exact:
        row = got[date]
        assert row["trips"] == trips and abs(row["points_estimate"] - points) <= 0.05 * points
        if not fares:
            assert row["median_fare"] is None
            continue
        middle, slack = -(-len(fares) // 2), max(1, len(fares) // 100)
        assert fares[max(0, middle - slack - 1)] <= row["median_fare"] <= fares[min(len(fares), middle + slack) - 1]
        assert row["median_fare"] in fares


def test_a_lookup_skips_most_files(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-place-") + "/trips"
    summaries.store_by_place_and_time(jobs.parse_trip_timestamps(spark, sf001), path, rows_per_file=200)
    begin, end = datetime(2024, 8, 1), datetime(2024, 9, 1)
    ranges = {"pickup_longitude": (-74.0, -73.98), "pickup_latitude": (40.74, 40.76), "tpep_pickup_datetime": (begin, end)}
    files = glob.glob(path + "/*.parquet")

    def may_match(file: str) -> bool:
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        found = [columns[c] for c in ranges]
        return all(s.has_min_max and s.min <= high and s.max >= low for s, (low, high) in zip(found, ranges.values()))

    assert sum(map(may_match, files)) < len(files) / 4
    stored = spark.read.parquet(path)
    assert stored.count() == jobs.raw_trips(spark, sf001).count()
    plan = summaries.trips_in(stored, *list(ranges.values())[:2], begin, end)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(pickup_hours" in plan and "LessThanOrEqual(pickup_longitude" in plan
