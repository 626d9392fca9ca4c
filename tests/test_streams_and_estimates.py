"""Streams across restarts, golden fact ids, and the approximate reports against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.taxi import TAXI_MODEL
from starforge.plans.uploads import EVENT_COLUMNS
from starforge.plans.uploads import dedup_events

EVENT_SCHEMA = (
    "event_id long, bucket string, name string, event_type string, generation long, size long, "
    "time_created timestamp_ntz, delivered_at timestamp_ntz"
)


def _t(minutes: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1, 12, 0) + dt.timedelta(minutes=minutes)


def _event(eid: int, delivered: int, name: str = "input/a.csv") -> tuple:
    return (eid, "landing", name, "OBJECT_FINALIZE", 7, 100, _t(0), _t(delivered))


def _drop(spark, rows, folder, index):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch{index}"))


def _rank_ok(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_fare_percentiles_are_within_one_percent_of_rank(spark, sf001):
    got = {r["payment_type_name"]: r for r in jobs.fare_percentiles_by_payment_type(spark, sf001).collect()}
    master = jobs.master_rows(spark, sf001).select("payment_type_name", "fare_amount").collect()
    groups = {}
    for name, fare in master:
        if fare is not None:
            groups.setdefault(name, []).append(fare)
    for name, row in got.items():
        fares = groups.get(name, [])
        assert row["fares"] == len(fares)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(fares, row[col], q, 0.01), (name, col)


def test_latency_percentiles_are_delays_that_occur(spark, sf001):
    rows = jobs.upload_delivery_latency_percentiles(spark, sf001).collect()
    events = spark.read.parquet(f"{sf001}/upload_events.parquet").select(*EVENT_COLUMNS)
    first = events.groupBy("event_id", "bucket", "time_created").agg(F.min("delivered_at").alias("d"))
    delays = {}
    for r in first.collect():
        delays.setdefault(r["bucket"], []).append((r["d"] - r["time_created"]).total_seconds())
    for row in rows:
        values = delays[row["bucket"]]
        assert row["events"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert any(abs(row[col] - v) < 1e-6 for v in values)
            assert _rank_ok(values, min(values, key=lambda v: abs(v - row[col])), q, 0.01)


def test_approx_distinct_points_within_five_percent(spark, sf001):
    approx = {(r["pick_year"], r["pick_month"]): r for r in jobs.approx_distinct_pickup_points_by_month(spark, sf001).collect()}
    exact = {(r["pick_year"], r["pick_month"]): r for r in jobs.monthly_distinct_pickup_points(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        assert approx[key]["trips"] == row["trips"]
        assert abs(approx[key]["points_estimate"] - row["points"]) <= 0.05 * row["points"]


def test_hot_key_report_matches_brute_force(spark, sf001):
    from collections import Counter

    from starforge.operators.lookup import MAX_HOT_KEYS, hot_threshold

    trips = jobs.trips(spark, sf001).collect()
    threshold = hot_threshold(len(trips), MAX_HOT_KEYS)
    want = []
    for dim in TAXI_MODEL.dimensions:
        counts = Counter(tuple(r[k] for k in dim.keys) for r in trips)  # -0.0 and 0.0 count as one key
        want += [(dim.name, n) for n in counts.values() if n >= threshold]
    got = jobs.hot_key_report(spark, sf001).collect()
    assert sorted((r["table_name"], r["trips"]) for r in got) == sorted(want)
    assert all(r["share"] == r["trips"] / len(trips) for r in got)
    top = {r["table_name"]: r["natural_key"] for r in got if r["rank"] == 1}
    assert top["pickup_location_dim"] == "0.0|0.0"


def test_key_growth_by_file_matches_brute_force(spark, sf001):
    from collections import Counter

    from starforge.functions.timestamps import parse_trip_time

    files = {r["path"]: r["modificationTime"] for r in spark.read.parquet(f"{sf001}/landing_files.parquet").collect()}
    raw = spark.read.parquet(f"{sf001}/trip_records.parquet")
    rows = raw.withColumns(
        {"tpep_pickup_datetime": parse_trip_time("tpep_pickup_datetime"), "tpep_dropoff_datetime": parse_trip_time("tpep_dropoff_datetime")}
    ).collect()
    want = Counter()
    for dim in TAXI_MODEL.dimensions:
        first = {}
        for r in rows:
            key = tuple(r[k] for k in dim.keys)  # -0.0 and 0.0 are one key here too
            order = (files[r["source_file"]], r["source_file"])
            if key not in first or order < first[key]:
                first[key] = order
        for _, path in first.values():
            want[(path, dim.name)] += 1
    got = {(r["path"], r["table_name"]): r["new_keys"] for r in jobs.key_growth_by_file(spark, sf001).collect()}
    assert got == dict(want)
