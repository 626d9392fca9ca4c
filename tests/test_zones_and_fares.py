"""Pickup zones against a plain flood fill, trips that could share a taxi at the limits, and how good fare estimates are."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import zones
from starforge.plans.zones import pickup_zones, shareable_trips


def plain_zones(points, width=2_000):
    """Busy cells and zones, cell by cell."""
    on_map = [(x, y) for x, y in points if x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90 and (x, y) != (0, 0)]
    cells = Counter((round(x * 1e6) // width, round(y * 1e6) // width) for x, y in on_map)
    busy = {c: n for c, n in cells.items() if n * len(cells) >= 2 * len(on_map)}
    out, left = [], set(busy)
    while left:
        zone = [left.pop()]
        for x, y in zone:
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            zone += near
        out += [(*c, busy[c], *min(zone), sum(busy[z] for z in zone)) for c in zone]
    return sorted(out)


def test_zones_match_a_flood_fill_on_stored_trips(spark, sf001):
    points = [tuple(r) for r in jobs.raw_trips(spark, sf001).select("pickup_longitude", "pickup_latitude").collect()]
    assert sorted(map(tuple, jobs.pickup_zones(spark, sf001).collect())) == plain_zones(points)


def test_long_winding_zones_across_tiles_are_one(spark):
    rng, line, at = random.Random(1), [], (-300, -200)
    for _ in range(900):
        line.append(at)
        at = (at[0] + rng.choice((0, 1, 1)), at[1] + rng.choice((-1, 0, 1, 1)))
    points = [((x + 0.5) / 500, (y + 0.5) / 500) for x, y in line for _ in range(9)]
    points += [(50 + i / 100, 50.0) for i in range(3000)] + [(None, 1.0), (0.0, 0.0), (181.0, 0.0), (float("nan"), 1.0)]
    trips = spark.createDataFrame(points, "pickup_longitude double, pickup_latitude double")
    got = sorted(map(tuple, pickup_zones(trips).collect()))
    assert got == plain_zones([p for p in points if p[0] == p[0]])
    assert len({r[3:5] for r in got}) == 1
    assert pickup_zones(trips.limit(0)).count() == 0


def trip_rows(spark, sf001, changes):
    """Trips that differ from one stored trip as stated."""
    raw = jobs.raw_trips(spark, sf001)
    base = raw.first().asDict() | {
        "tpep_pickup_datetime": "2024-05-01 08:55:00", "pickup_longitude": -74.0, "pickup_latitude": 40.7, "dropoff_longitude": -73.9, "dropoff_latitude": 40.8,
    }
    return spark.createDataFrame([tuple((base | c).values()) for c in changes], raw.schema)


@pytest.mark.parametrize(
    ("change", "shares"),
    [
        ({"tpep_pickup_datetime": "2024-05-01 09:05:00", "pickup_longitude": -73.99, "dropoff_latitude": 40.78}, True),
        ({"tpep_pickup_datetime": "2024-05-01 09:05:01"}, False),
        ({"pickup_latitude": 40.710001}, False),
        ({"dropoff_longitude": -73.920001}, False),
        ({"dropoff_longitude": 1e300}, False),
        ({}, False),  # the same row again is the same trip
        ({"fare_amount": 1234.5}, True),
    ],
)
def test_trips_share_up_to_the_limits(spark, sf001, change, shares):
    rows = shareable_trips(trip_rows(spark, sf001, [{}, change])).collect()
    assert sum(r["trips"] for r in rows) == (2 if change else 1)
    assert sum(r["shareable_trips"] for r in rows) == (2 if shares else 0)


def test_fare_estimates_halve_the_error_of_the_median(spark, sf001):
    since = datetime(2024, 10, 1)
    rows = jobs.fare_estimate(spark, sf001).toPandas()
    past = jobs.parse_trip_timestamps(spark, sf001).select("tpep_pickup_datetime", "fare_amount").toPandas()
    median = past[past["tpep_pickup_datetime"] < since]["fare_amount"].median()
    assert len(rows) == (past["tpep_pickup_datetime"] >= since).sum() and rows["estimated_fare"].notna().all()
    error = np.abs(rows["estimated_fare"] - rows["fare_amount"]).mean()
    assert error <= 0.5 * np.abs(median - rows["fare_amount"]).mean()


def test_no_fares_to_learn_from_gives_no_estimate(spark, sf001):
    rows = jobs.fare_estimate(spark, sf001, since=datetime(1900, 1, 1))
    assert rows.where("estimated_fare is not null").count() == 0 < rows.count()


def test_few_copies_of_a_trip_look_for_partners_and_reach_all_near_ones(spark):
    limits = zones.SHARE_LIMITS
    spots = spark.range(2000).select(*[(F.xxhash64("id", F.lit(c)) % 10**9).alias(c) for c in limits])
    around = zones.boxes_around(spots, limits)
    assert around.count() < 10 * 2000
    for step in (-1, 1):
        moved = spots.select(*[(F.col(c) + step * limit).alias(c) for c, limit in limits.items()], F.struct(*limits).alias("spot"))
        met = moved.select("spot", zones.wide_box(limits).alias("box")).join(around.select(F.struct(*limits).alias("spot"), "box"), ["spot", "box"])
        assert met.count() == 2000
