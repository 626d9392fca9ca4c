"""Answers from what is stored once per load: mergeable summaries, and trips laid out by place and time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans.taxi import PARSED_TRIPS_SQL, PICKUP

#: Sizes of the sketches: distinct counts are off by about 0.8 %, ranks by about 0.2 %.
DISTINCT_LOG_SIZE, QUANTILE_SIZE = 14, 1600


def load_summaries(trips: DataFrame) -> DataFrame:
    """One small row per load (source_file) and pickup date: trips, and sketches of pickup points and fares.

    ``trips`` are prepared trips with source_file. Summaries of a new load are simply added
    to the stored ones. Rows without a pickup time are left out.
    """
    point = F.when(
        F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull(),
        F.concat_ws(",", F.col("pickup_longitude") + F.lit(0.0), F.col("pickup_latitude") + F.lit(0.0)),
    )
    return trips.where(F.col(PICKUP).isNotNull()).groupBy("source_file", F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(point, DISTINCT_LOG_SIZE).alias("points"),
        F.count("fare_amount").alias("fares"),
        F.kll_sketch_agg_double("fare_amount", QUANTILE_SIZE).alias("fare_sketch"),
    )


def rolling_summary(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Trips, distinct pickup points and median fare over the ``days`` up to each date that has trips.

    Only stored summaries are read. Loads are merged per date first; each date then
    counts for itself and the dates after it.
    """

    def merged(rows: DataFrame, by: str) -> DataFrame:
        return rows.groupBy(by).agg(
            F.sum("trips").alias("trips"),
            F.hll_union_agg("points").alias("points"),
            F.sum("fares").alias("fares"),
            F.kll_merge_agg_double("fare_sketch", QUANTILE_SIZE).alias("fare_sketch"),
        )

    dates = merged(summaries, "pickup_date")
    ahead = F.explode(F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1)))
    periods = merged(dates.withColumn("day", ahead), "day").withColumnRenamed("day", "pickup_date")
    return periods.join(dates.select("pickup_date"), "pickup_date", "left_semi").select(
        "pickup_date",
        "trips",
        F.hll_sketch_estimate("points").alias("points_estimate"),
        F.when(F.col("fares") > 0, F.kll_sketch_get_quantile_double("fare_sketch", F.lit(0.5))).alias("median_fare"),
    )


# ---------------------------------------------------------------- trips by place and time

_BITS = 20


#: Hours since 1970 of the pickup, stored with each trip: readers skip files by numbers, not by times without zone.
HOURS = "pickup_hours"


def hours_since_1970(time: Column) -> Column:
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def place_time_order(longitude: Column, latitude: Column, hours: Column) -> Column:
    """A number whose neighbours are close in longitude, latitude and time: their leading bits in turn."""
    share = lambda degrees, whole: F.floor((degrees / whole + 0.5) * 2**_BITS)
    parts = [F.greatest(F.lit(0), F.least(F.lit(2**_BITS - 1), p)).cast("long") for p in (share(longitude, 360), share(latitude, 360), hours)]
    order = F.lit(0).cast("long")
    for bit in range(_BITS):
        for i, part in enumerate(parts):
            order = order.bitwiseOR(F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), 3 * bit + i))
    return order


def store_by_place_and_time(trips: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write all trips in files that each cover a small area and a short time, those without place or time apart.

    Parquet keeps the range of every column per file, by which readers skip files. Trips
    of one very common point and hour spread over several files.
    """
    trips = trips.withColumn(HOURS, hours_since_1970(F.col(PICKUP)))
    order = place_time_order(F.col("pickup_longitude"), F.col("pickup_latitude"), F.col(HOURS))
    files = max(1, -(-trips.count() // rows_per_file))
    placed = trips.withColumn("_order", order).withColumn("_spread", F.xxhash64("fare_amount", "tip_amount", "total_amount"))
    placed.repartitionByRange(files, "_order", "_spread").drop("_order", "_spread").write.mode("errorifexists").parquet(path)


def trips_in(stored: DataFrame, longitudes: tuple[float, float], latitudes: tuple[float, float], begin: datetime, end: datetime) -> DataFrame:
    """Stored trips that started in an area, borders included, from ``begin`` to before ``end``."""
    first, last = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (begin, end))
    in_area = F.col("pickup_longitude").between(*longitudes) & F.col("pickup_latitude").between(*latitudes)
    in_hours = F.col(HOURS).between(hours_since_1970(first), hours_since_1970(last))
    return stored.where(in_area & in_hours & (F.col(PICKUP) >= first) & (F.col(PICKUP) < last)).drop(HOURS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRIPS_IN_AREA_AND_PERIOD_SQL = f"""
SELECT * FROM ({PARSED_TRIPS_SQL}) p
WHERE pickup_longitude BETWEEN -74.0 AND -73.9 AND pickup_latitude BETWEEN 40.7 AND 40.8
  AND tpep_pickup_datetime >= TIMESTAMP '2024-08-01' AND tpep_pickup_datetime < TIMESTAMP '2024-09-01'
"""
