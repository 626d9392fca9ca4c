"""Trips near each other: pickup zones of neighbouring busy map cells, and trips that could share a taxi."""

from __future__ import annotations

from functools import reduce
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.plans.fleet import MICRO, cell, is_place
from starforge.plans.taxi import PARSED_TRIPS_SQL, PICKUP, prepare_trips
from starforge.session import materialize

#: A cell's id is its x in the upper and its y in the lower 32 bits, so ids ascend by x, then y.
_X, _Y0 = 1 << 32, 1 << 31
#: Cells along each side of a tile; a tile's cells are joined in one task.
TILE = 128


def join_neighbours(ids: list[int]) -> dict[int, int]:
    """For each cell the least cell that a chain of neighbours among ``ids`` leads to."""
    left, least = set(ids), {}
    for first in sorted(ids):
        reached = [first] if first in left else []
        left.difference_update(reached)
        for at in reached:  # grows on the way
            least[at] = first
            near = [n for n in (at + dx * _X + dy for dx, dy in product((-1, 0, 1), repeat=2)) if n in left]
            left.difference_update(near)
            reached += near
    return least


def pickup_zones(trips: DataFrame, width: int = 2_000) -> DataFrame:
    """Busy cells and their zones: cell_x, cell_y, pickups, zone_x, zone_y, zone_pickups.

    ``trips`` are prepared trips, ``width`` is a cell's side in millionths of a degree.
    A cell is busy if it has at least twice the mean pickups of all cells with any.
    Busy cells that touch, also at a corner, are one zone, named by its least cell.
    Cells are joined within tiles of the map first, so that only tile borders are left
    to link. Trips without a place on the map don't count.
    """
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")
    placed = trips.where(is_place(x, y)).groupBy(cell(x, width).alias("cell_x"), cell(y, width).alias("cell_y"))
    cells = materialize(placed.agg(F.count(F.lit(1)).alias("pickups")), "cells")
    n, total = cells.agg(F.count(F.lit(1)), F.sum("pickups")).first()
    busy = cells.where(F.col("pickups").cast("decimal(19,0)") * F.lit(n) >= F.lit(2 * (total or 0)))
    busy = busy.withColumn("id", F.col("cell_x").cast("long") * _X + F.col("cell_y") + F.lit(_Y0))

    def label(tile: pd.DataFrame) -> pd.DataFrame:
        return tile.assign(part=tile["id"].map(join_neighbours(tile["id"].tolist())))

    tile = lambda x, y: F.struct(F.floor(x / TILE).alias("x"), F.floor(y / TILE).alias("y"))
    schema = "cell_x int,cell_y int,pickups long,id long,part long"
    parts = materialize(busy.groupBy(tile(F.col("cell_x"), F.col("cell_y")).alias("tile")).applyInPandas(label, schema), "parts")

    def across(dx: int, dy: int) -> Column:
        """The neighbour's id if it lies in another tile."""
        there = tile(F.col("cell_x") + dx, F.col("cell_y") + dy)
        return F.when(there != tile(F.col("cell_x"), F.col("cell_y")), F.col("id") + F.lit(dx * _X + dy))

    over = F.explode(F.array_compact(F.array(*[across(*step) for step in ((0, 1), (1, -1), (1, 0), (1, 1))])))
    links = parts.select(F.col("part").alias("a"), over.alias("id")).join(parts.select("id", F.col("part").alias("b")), "id")
    joined = connected_components(links.select("a", "b")).toDF("part", "zone")
    zoned = parts.join(joined, "part", "left").withColumn("zone", F.coalesce("zone", "part"))
    sizes = zoned.groupBy("zone").agg(F.sum("pickups").alias("zone_pickups"))
    return zoned.join(sizes, "zone").select(
        "cell_x",
        "cell_y",
        "pickups",
        F.shiftright("zone", 32).cast("int").alias("zone_x"),
        (F.col("zone").bitwiseAND(F.lit(_X - 1)) - F.lit(_Y0)).cast("int").alias("zone_y"),
        "zone_pickups",
    )


#: How far apart two trips that share a taxi may be: microseconds between pickups, millionths of a degree between points.
SHARE_LIMITS = {"at": 600_000_000, "from_x": 10_000, "from_y": 10_000, "to_x": 20_000, "to_y": 20_000}

#: Limits along each side of the boxes that are searched for partners. Wider ones copy a trip less often, but hold more to compare.
WIDE = 5


def wide_box(limits: dict[str, int]) -> Column:
    """A number for the wide box that a spot lies in; other boxes hardly ever share it."""
    return F.xxhash64(*[F.floor(F.col(c) / (WIDE * limit)) for c, limit in limits.items()])


def boxes_around(spots: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Each spot once for every wide box that may hold something within ``limits`` of it: at most two each way, mostly one."""
    found = spots
    for c, limit in limits.items():
        ends = [F.floor((F.col(c) + step) / (WIDE * limit)) for step in (-limit, limit)]
        found = found.withColumn(f"wide_{c}", F.explode(F.array_distinct(F.array(*ends))))
    return found.select(*spots.columns, F.xxhash64(*[f"wide_{c}" for c in limits]).alias("box"))


def shareable_trips(raw: DataFrame, limits: dict[str, int] = SHARE_LIMITS) -> DataFrame:
    """Trips per pickup hour that could share a taxi with another: pick_hour, trips, shareable_trips, shareable_share.

    ``raw`` are trip rows as stored; repeated rows are one trip. Trips count if they
    have a pickup time and both points. Two can share if they differ by no more than
    ``limits`` in every respect.

    Trips are laid in boxes with the limits as sides. Trips in one box can share, so
    only those alone in theirs look for a partner around it. Few lone boxes surround
    any place, so the pairs compared grow with the trips, however crowded a place is.
    """
    trips = prepare_trips(raw.distinct())
    points = {"from_x": "pickup_longitude", "from_y": "pickup_latitude", "to_x": "dropoff_longitude", "to_y": "dropoff_latitude"}
    missing = lambda end: (F.col(f"{end}_longitude") == 0) & (F.col(f"{end}_latitude") == 0)
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in (PICKUP, *points.values())])
    counted = trips.where(known & ~missing("pickup") & ~missing("dropoff"))
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(PICKUP))
    micro = [F.round(F.col(c) * MICRO).try_cast("long").alias(name) for name, c in points.items()]  # null: beyond any map
    spots = counted.groupBy(F.hour(PICKUP).alias("pick_hour"), at.alias("at"), *micro).agg(F.count(F.lit(1)).alias("n"))
    spots = materialize(spots, "trips-by-spot")

    names = list(limits)
    on_map = spots.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in names]))
    boxes = on_map.groupBy(*[F.floor(F.col(c) / limits[c]).alias(f"box_{c}") for c in names])
    alone = boxes.agg(F.sum("n").alias("n"), F.min(F.struct("pick_hour", *names)).alias("trip")).where("n = 1").select("trip.*")
    alone = materialize(alone, "trips-alone")

    around = boxes_around(alone, limits)
    others = on_map.select(*[F.col(c).alias(f"other_{c}") for c in names], wide_box(limits).alias("box"))
    pairs = around.join(others, "box")
    near = reduce(Column.__and__, [F.abs(F.col(c) - F.col(f"other_{c}")) <= limits[c] for c in names])
    itself = reduce(Column.__and__, [F.col(c) == F.col(f"other_{c}") for c in names])
    partnered = pairs.where(near & ~itself).select("pick_hour", *names).distinct()

    hour = lambda rows, trips, sharing: rows.groupBy("pick_hour").agg(trips.alias("trips"), sharing.alias("sharing"))
    on_map_n = F.sum(F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in names]), F.col("n")).otherwise(0))
    parts = [
        hour(spots, F.sum("n"), on_map_n),
        hour(alone, F.lit(0).cast("long"), -F.count(F.lit(1))),
        hour(partnered, F.lit(0).cast("long"), F.count(F.lit(1))),
    ]
    hours = reduce(DataFrame.union, parts).groupBy("pick_hour").agg(F.sum("trips").alias("trips"), F.sum("sharing").alias("shareable_trips"))
    return hours.withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHAREABLE_TRIPS_SQL = f"""
WITH p AS (
  SELECT row_number() OVER () AS id, tpep_pickup_datetime AS t,
         CAST(round(pickup_longitude * 1000000) AS BIGINT) AS ax, CAST(round(pickup_latitude * 1000000) AS BIGINT) AS ay,
         CAST(round(dropoff_longitude * 1000000) AS BIGINT) AS bx, CAST(round(dropoff_latitude * 1000000) AS BIGINT) AS by
  FROM ({PARSED_TRIPS_SQL.replace('FROM trip_records', 'FROM (SELECT DISTINCT * FROM trip_records) r')}) q
  WHERE tpep_pickup_datetime IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
    AND NOT (pickup_longitude = 0 AND pickup_latitude = 0) AND NOT (dropoff_longitude = 0 AND dropoff_latitude = 0)),
     s AS (
  SELECT DISTINCT a.id FROM p a JOIN p b
    ON b.t >= a.t - INTERVAL 10 MINUTE AND b.t <= a.t + INTERVAL 10 MINUTE AND a.id <> b.id
   AND abs(a.ax - b.ax) <= 10000 AND abs(a.ay - b.ay) <= 10000 AND abs(a.bx - b.bx) <= 20000 AND abs(a.by - b.by) <= 20000)
SELECT CAST(hour(t) AS INT) AS pick_hour, COUNT(*) AS trips, COUNT(s.id) AS shareable_trips,
       CAST(COUNT(s.id) AS DOUBLE) / COUNT(*) AS shareable_share
FROM p LEFT JOIN s USING (id) GROUP BY 1
"""
