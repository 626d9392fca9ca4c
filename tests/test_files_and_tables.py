"""Landing folders, CSV reading, publishing and the newest-file load, on files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans.landing import NoCandidateError, latest_path
from starforge.plans.pipeline import latest_file_load, read_star, refresh_master_table
from starforge.plans.taxi import TAXI_MODEL, TRIP_COLUMN_NAMES
from starforge.sinks.tables import TableExistsError, overwrite_table, publish_tables
from starforge.sources.landing import list_files

HEADER = ",".join(TRIP_COLUMN_NAMES)
# made-up trip rows: a duplicate, a year crossing, unknown codes, a refund, a bad time with NULL keys
ROWS = [
    "1,2024-03-03 08:00:00,2024-03-03 08:10:00,1,2.5,-73.97,40.76,1,N,-74.0,40.74,1,9.0,0.5,0.5,2.0,0.0,0.3,12.3",
    "1,2024-03-03 08:00:00,2024-03-03 08:10:00,1,2.5,-73.97,40.76,1,N,-74.0,40.74,1,9.0,0.5,0.5,2.0,0.0,0.3,12.3",
    "2,2022-12-31 23:50:00,2023-01-01 00:25:00,2,17.0,-73.78,40.64,2,N,-73.97,40.76,2,52.0,0.0,0.5,0.0,5.54,0.3,58.34",
    "2,2024-02-29 12:00:00,2024-02-29 12:00:00,0,0.0,0.0,0.0,99,Y,0.0,0.0,9,2.5,0.0,0.5,0.0,0.0,0.3,3.3",
    "1,2024-03-10 02:30:00,2024-03-10 02:45:00,9,2.5,-73.97,40.75,6,N,-74.0,40.74,4,-9.0,0.0,-0.5,0.0,0.0,-0.3,-9.8",
    "2,2024-03-04 09:00:00,not-a-time,,,-73.97,,,N,-74.0,40.74,,5.0,0.0,0.5,0.0,0.0,0.3,5.8",
]


def _write(path: str, text: str, mtime: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="run-landing-")
    folder = os.path.join(root, "input")
    body = HEADER + "\n" + "\n".join(ROWS) + "\n"
    _write(os.path.join(folder, "a.csv"), HEADER + "\n" + ROWS[0] + "\n", 1_700_000_100)
    _write(os.path.join(folder, "b.csv"), body, 1_700_000_200)
    _write(os.path.join(folder, "c.csv"), HEADER + "\n" + ROWS[2] + "\n", 1_700_000_200)
    _write(os.path.join(folder, "d.CSV"), body, 1_700_000_300)
    _write(os.path.join(folder, "e.txt"), body, 1_700_000_400)
    _write(os.path.join(folder, "sub", "f.csv"), body, 1_700_000_500)
    _write(os.path.join(folder, "k=1", "j.csv"), body, 1_700_000_500)
    return root, "file:" + folder + "/"


def test_listing_is_flat_and_keeps_hidden_and_empty_files(spark, landing):
    root, folder = landing
    _write(os.path.join(root, "input", "_g.csv"), "", 1_700_000_050)
    names = sorted(os.path.basename(r["path"]) for r in list_files(spark, folder).collect())
    assert names == ["_g.csv", "a.csv", "b.csv", "c.csv", "d.CSV", "e.txt"]


def test_newest_csv_wins_ties_by_smallest_path(spark, landing):
    _, folder = landing
    assert latest_path(list_files(spark, folder), folder).endswith("/input/b.csv")


def test_newest_csv_can_be_an_empty_file(spark, landing):
    root, folder = landing
    _write(os.path.join(root, "input", "h.csv"), "", 1_700_000_700)
    assert latest_path(list_files(spark, folder), folder).endswith("/input/h.csv")


def test_folder_without_csv_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="run-empty-")
    _write(os.path.join(root, "x.CSV"), HEADER + "\n", 1_700_000_000)
    folder = "file:" + root + "/"
    with pytest.raises(NoCandidateError):
        latest_path(list_files(spark, folder), folder)


def test_latest_file_load_publishes_eight_tables(spark, landing):
    _, folder = landing
    summary = {r["table_name"]: r["row_count"] for r in latest_file_load(spark, folder, "load_test").collect()}
    assert summary == {
        "datetime_dim": 5,
        "passenger_count_dim": 5,
        "trip_distance_dim": 4,
        "rate_code_dim": 5,
        "pickup_location_dim": 5,
        "dropoff_location_dim": 3,
        "payment_type_dim": 5,
        "fact_table": 6,
    }
    fact = spark.table("load_test.fact_table")
    assert fact.agg(F.sum("total_amount")).first()[0] == pytest.approx(82.24)
    # a newer, smaller file replaces every table
    root = folder[len("file:"):]
    _write(os.path.join(root, "z.csv"), HEADER + "\n" + ROWS[3] + "\n", 1_700_000_900)
    latest_file_load(spark, folder, "load_test")
    assert spark.table("load_test.fact_table").count() == 1
    assert spark.table("load_test.datetime_dim").count() == 1


def test_header_only_file_gives_empty_tables_with_full_schemas(spark, landing):
    root, folder = landing
    _write(os.path.join(root, "input", "y.csv"), HEADER + "\n", 1_700_000_950)
    summary = {r["table_name"]: r["row_count"] for r in latest_file_load(spark, folder, "empty_load").collect()}
    assert set(summary) == set(TAXI_MODEL.table_names) and set(summary.values()) == {0}
    assert spark.table("empty_load.fact_table").schema["datetime_id"].dataType.simpleString() == "bigint"


def test_publish_modes(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "a int, b int")
    out = publish_tables({"one": df}, "pub_test", prefix="t_").collect()
    assert [tuple(r) for r in out] == [("t_one", 2)]
    assert spark.table("pub_test.t_one").schema["b"].dataType.simpleString() == "int"
    publish_tables({"one": df.limit(1)}, "pub_test", prefix="t_", if_exists="replace")
    assert spark.table("pub_test.t_one").count() == 1
    with pytest.raises(TableExistsError):
        publish_tables({"one": df, "two": df}, "pub_test", prefix="t_", if_exists="fail")
    assert not spark.catalog.tableExists("pub_test.t_two")
    with pytest.raises(ValueError):
        publish_tables({"one": df}, "pub_test", prefix="t_", if_exists="append")


def test_overwrite_replaces_rows_and_can_read_its_own_table(spark):
    first = spark.createDataFrame([(1,), (1,), (None,)], "v int")
    assert sorted(r["v"] or 0 for r in overwrite_table(first, "ow_test").collect()) == [0, 1, 1]
    again = overwrite_table(spark.table("ow_test").where(F.col("v").isNotNull()), "ow_test")
    assert [r["v"] for r in again.collect()] == [1, 1]


def test_master_refresh_from_published_tables_is_idempotent(spark, landing):
    _, folder = landing
    latest_file_load(spark, folder, "refresh_test")
    first = sorted(map(tuple, refresh_master_table(spark, "refresh_test").collect()), key=repr)
    second = sorted(map(tuple, refresh_master_table(spark, "refresh_test").collect()), key=repr)
    assert first == second and len(first) == 6
    tables = read_star(spark, "refresh_test")
    assert set(tables) == set(TAXI_MODEL.table_names)
