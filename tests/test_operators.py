"""Operators on small hand-built rows: parsing, dense ids, lookups, as-of, bag comparison."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions.timestamps import calendar_parts, hour_start, parse_trip_time
from starforge.operators.asof import asof_last
from starforge.operators.keys import dense_ids
from starforge.operators.lookup import ROW_SALT, lookup, with_row_salt


def test_parse_trip_time_accepts_only_the_exact_form(spark):
    cases = [
        ("2024-03-03 08:00:00", dt.datetime(2024, 3, 3, 8, 0, 0)),
        ("  2024-03-03 08:00:00.5 ", dt.datetime(2024, 3, 3, 8, 0, 0, 500000)),
        ("2024-03-03 08:00:00.123456", dt.datetime(2024, 3, 3, 8, 0, 0, 123456)),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),  # a daylight-saving gap in New York: no shift
        ("2024-03-03 08:00:00.1234567", None),
        ("2024-02-30 10:15:00", None),
        ("2024-13-01 00:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2024-01-01T10:00:00", None),
        ("2024-01-01", None),
        ("", None),
        (" ", None),
        ("NaT", None),
        ("x" * 500, None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    got = df.select("want", parse_trip_time("s").alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got), [r for r in got if r["got"] != r["want"]]
    assert df.select(parse_trip_time("s")).schema.fields[0].dataType.simpleString() == "timestamp_ntz"


def test_calendar_parts_use_wall_clock_and_sunday_first(spark):
    df = spark.createDataFrame([("2024-03-03 08:00:00",), ("2022-12-31 23:50:00",), (None,)], "s string")
    rows = df.select(*calendar_parts(parse_trip_time("s"), "pick")).collect()
    assert tuple(rows[0]) == (8, 3, 3, 2024, 1)  # a Sunday
    assert tuple(rows[1]) == (23, 31, 12, 2022, 7)  # a Saturday
    assert tuple(rows[2]) == (None,) * 5


def test_hour_start_truncates_wall_clock(spark):
    df = spark.createDataFrame([("2024-03-10 02:59:59.9",)], "s string")
    assert df.select(hour_start(parse_trip_time("s"))).first()[0] == dt.datetime(2024, 3, 10, 2, 0)


KEYS = [(None, None), (None, 1.0), (0.0, None), (-0.0, 0.0), (0.0, 0.0), (-74.0, 40.7), (-74.0, 40.6), (-73.9, 40.6)]


def _brute_force_ids(pairs):
    distinct = sorted(
        {(None if a is None else a + 0.0, None if b is None else b + 0.0) for a, b in pairs},
        key=lambda p: tuple((0, 0.0) if v is None else (1, v) for v in p),
    )
    return {p: i for i, p in enumerate(distinct)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_follow_key_order_whatever_the_split(spark, partitions):
    rows = KEYS * 5
    df = spark.createDataFrame(rows, "a double, b double").repartition(partitions).distinct()
    got = {(r["a"], r["b"]): r["id"] for r in dense_ids(df, ["a", "b"], "id").df.collect()}
    assert got == _brute_force_ids(rows)


def test_dense_ids_with_pinned_values_and_start(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 1, 2, 4, 7, 9, -1]], "c int")
    pinned = F.when(F.col("c") == 1, F.lit(0)).when(F.col("c") == 2, F.lit(1)).when(F.col("c") == 0, F.lit(2))
    keyed = dense_ids(df.repartition(3), ["c"], "id", start=3, pinned_id=pinned)
    got = {r["c"]: r["id"] for r in keyed.df.collect()}
    assert got == {1: 0, 2: 1, 0: 2, None: 3, -1: 4, 4: 5, 7: 6, 9: 7}
    assert keyed.rows == 8


def _lookup_rows(spark, *, broadcast_max_bytes, hot, null_safe):
    # made-up trips: one hot point holding most rows, NULL and half-NULL points, a -0.0
    trips = spark.createDataFrame(
        [(0.0, 0.0, i) for i in range(40)]
        + [(-0.0, 0.0, 100), (None, None, 101), (1.0, None, 102), (2.0, 3.0, 103), (2.0, 3.0, 104), (5.0, 6.0, 105)],
        "x double, y double, n int",
    )
    dim = spark.createDataFrame(
        [(0.0, 0.0, 10), (None, None, 11), (1.0, None, 12), (2.0, 3.0, 13), (5.0, 6.0, 14)], "dx double, dy double, id long"
    )
    hot_df = dim.where((F.col("dx") == 0.0) & (F.col("dy") == 0.0)) if hot else None
    out = lookup(
        with_row_salt(trips),
        dim,
        ["x", "y"],
        ["dx", "dy"],
        {"id": "id"},
        null_safe=null_safe,
        table_rows=5,
        hot=hot_df,
        broadcast_max_bytes=broadcast_max_bytes,
    )
    return sorted((r["n"], r["id"]) for r in out.drop(ROW_SALT).collect())


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_plans_agree(spark, null_safe):
    broadcast = _lookup_rows(spark, broadcast_max_bytes=1 << 20, hot=False, null_safe=null_safe)
    shuffled = _lookup_rows(spark, broadcast_max_bytes=0, hot=False, null_safe=null_safe)
    salted = _lookup_rows(spark, broadcast_max_bytes=0, hot=True, null_safe=null_safe)
    assert broadcast == shuffled == salted
    ids = dict(broadcast)
    assert len(broadcast) == 46 and ids[0] == 10 and ids[100] == 10 and ids[103] == 13
    assert (ids[101], ids[102]) == ((11, 12) if null_safe else (None, None))


def test_asof_last_carries_across_partitions(spark):
    # points at even times, events at odd times; spread over several slices
    points = [(t, 0, t * 10) for t in range(0, 200, 2)]
    events = [(t, 1, None) for t in range(1, 200, 7)] + [(-5, 1, None)]
    df = spark.createDataFrame(points + events, "t long, kind int, v long").repartition(5)
    out = asof_last(df, [F.col("t"), F.col("kind")], F.col("kind") == 0, F.col("v"))
    got = {r["t"]: (r["asof_point"], r["asof_previous"]) for r in out.collect()}
    event_times = sorted(t for t, _, _ in events)
    want, previous = {}, None
    for t in event_times:
        last = max((p for p in points if p[0] <= t), default=None)
        value = last[2] if last else None
        want[t] = (value, previous)
        previous = value
    assert got == want
