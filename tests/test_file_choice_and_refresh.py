"""The loader reads exactly the file it chose, and refreshes only when that file has changed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from starforge.plans import reports
from starforge.plans.landing import NoCandidateError, attach_file
from starforge.plans.pipeline import latest_file_load
from starforge.plans.taxi import TRIP_SCHEMA
from starforge.streaming.refresh import refresh_on_folder_change

TRIP = "1,2024-05-01 10:00:00,2024-05-01 10:10:00,1,2.5,-73.9,40.7,1,N,-73.8,40.6,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3"


def _write(folder: str, name: str, rows: int, at: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write("\n".join([",".join(TRIP_SCHEMA.names), *[TRIP] * rows]) + "\n")
    os.utime(path, (at, at))


def _counts(df) -> dict:
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_newest_file_is_read_by_its_exact_name_however_the_folder_is_spelled(spark):
    folder = tempfile.mkdtemp(prefix="run-choice-")
    _write(folder, "t1.csv", 5, 1_700_000_000)
    _write(folder, "t[1].csv", 2, 1_700_000_100)
    for spelled in (folder, f"file:{folder}/", f"file://{folder}/"):
        loaded = latest_file_load(spark, spelled, "choice", prefix="order_")
        assert _counts(loaded)["order_fact_table"] == 2
        assert loaded.first()["source_path"].endswith("/t[1].csv")
    for at, hidden in enumerate(("_t.csv", ".t[1].csv")):
        _write(folder, hidden, 3 + at, 1_700_000_200 + at)
        loaded = latest_file_load(spark, folder, "choice", prefix="order_")
        assert _counts(loaded)["order_fact_table"] == 3 + at
        assert loaded.first()["source_path"].endswith("/" + hidden)
    with pytest.raises(ValueError, match="letters, digits"):
        latest_file_load(spark, folder, "choice", prefix="my-")


def test_refresh_follows_the_newest_file_and_keeps_the_master_table_current(spark):
    folder, state = tempfile.mkdtemp(prefix="run-watch-"), tempfile.mkdtemp(prefix="run-state-")
    with pytest.raises(NoCandidateError):
        refresh_on_folder_change(spark, folder, "watch", state)

    def look():
        rows = refresh_on_folder_change(spark, folder, "watch", state).collect()
        counts = {r["table_name"]: r["row_count"] for r in rows}
        assert counts["fact_table"] == counts["master_table"]
        return counts["fact_table"], rows[0]["rebuilt"]

    _write(folder, "a.csv", 3, 1_700_000_000)
    assert look() == (3, True)
    assert look() == (3, False)
    _write(folder, "a.csv", 4, 1_700_000_001)
    assert look() == (4, True)
    _write(folder, "b.csv", 1, 1_700_000_002)
    assert look() == (1, True)


def test_durations_of_far_future_trips_do_not_overflow(spark):
    start, end = dt.datetime(2024, 5, 1, 10), dt.datetime(9999, 12, 31)
    trips = spark.createDataFrame(
        [(1, start, end, 1.0)] * 40, "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double"
    )
    seconds = (end - start).total_seconds()
    assert reports.trip_duration_by_vendor(trips).first()["mean_seconds"] == seconds
    assert reports.hourly_average_speed(trips).first()["mph"] == pytest.approx(3600 / seconds)


@pytest.mark.parametrize("limit", [1, 2_000, 4_000, 6_000, 10**9])
def test_file_lookup_gives_equal_rows_at_every_size_limit(spark, sf001, limit):
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet").select("source_file")
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    joined = attach_file(trips, files, limit)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert ("_file_hot" in plan) == ("_file_ls" in plan)  # a shuffled lookup always has its hot keys
    assert joined.where("_file_time is not null").count() == trips.count()
