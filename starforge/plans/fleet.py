"""Where and when taxis are: balance per map cell, and how many are on a trip at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.plans.taxi import DROPOFF, PARSED_TRIPS_SQL, PICKUP

#: Degrees are counted in millionths, so that cell borders are exact.
MICRO = 1_000_000
_DAY = 86_400_000_000


def is_place(longitude: Column, latitude: Column) -> Column:
    """Whether a point lies on the map; (0, 0) stands for a missing position."""
    on_map = longitude.between(-180, 180) & latitude.between(-90, 90)
    return F.coalesce(on_map & ~((longitude == 0) & (latitude == 0)), F.lit(False))


def cell(degrees: Column, width: int) -> Column:
    """Number of the cell of ``width`` millionths of a degree that holds a coordinate, rounded to six decimals."""
    return F.floor(F.round(degrees * MICRO) / width).cast("int")


def balance_by_cell_hour(trips: DataFrame, width: int = 10_000) -> DataFrame:
    """Trips that start and end per map cell and hour of day: cell_x, cell_y, hour, starts, ends, balance.

    ``trips`` are prepared trips. Start and end are judged apart: each needs its time and
    a place on the map. Both come from one scan and are counted before the shuffle.
    """

    def event(time: str, place: str, starts: int) -> Column:
        x, y = F.col(f"{place}_longitude"), F.col(f"{place}_latitude")
        known = F.col(time).isNotNull() & is_place(x, y)
        at = F.struct(cell(x, width).alias("cell_x"), cell(y, width).alias("cell_y"), F.hour(time).alias("hour"), F.lit(starts).alias("start"))
        return F.when(known, at)

    events = trips.select(F.explode(F.array_compact(F.array(event(PICKUP, "pickup", 1), event(DROPOFF, "dropoff", 0)))).alias("e")).select("e.*")
    counted = events.groupBy("cell_x", "cell_y", "hour").agg(F.count_if(F.col("start") == 1).alias("starts"), F.count_if(F.col("start") == 0).alias("ends"))
    return counted.withColumn("balance", F.col("ends") - F.col("starts"))


def taxis_on_trip_by_day(trips: DataFrame) -> DataFrame:
    """Taxis on a trip at once per date: trip_date, peak_taxis, peak_start, mean_taxis.

    Every trip with a dropoff after its pickup is a taxi that is busy from the one until
    just before the other. Trips become changes at moments, added up per moment before any
    ordering; a day then starts with the sum of all earlier days' changes. So days are
    walked through side by side, and a trip of years costs two rows. Days on which nothing
    starts or ends but a taxi is busy are filled in.
    """
    busy = trips.where(F.col(DROPOFF) > F.col(PICKUP))
    begin, end = F.col(PICKUP), F.col(DROPOFF)
    midnight = lambda time: F.to_date(time).cast("timestamp_ntz")
    changes = [(begin, 1), (end, -1), (midnight(begin), 0), (midnight(end), 0)]  # every day has its midnight
    moves = busy.select(F.inline(F.array(*[F.struct(at.alias("at"), F.lit(n).alias("change")) for at, n in changes])))
    moments = moves.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    into_day = F.timestamp_diff("MICROSECOND", midnight(F.col("at")), F.col("at"))
    time = F.sum(F.col("change").cast("decimal(38,0)") * (F.lit(_DAY) - into_day))
    day = moments.groupBy("day").agg(F.sum("change").alias("change"), time.alias("time"))
    dates = W.orderBy("day")  # one row per date
    after = F.sum("change").over(dates)
    day = day.select("day", "time", (after - F.col("change")).alias("open"), after.alias("after"), F.lead("day").over(dates).alias("next"))
    on_trip = moments.withColumn("taxis", F.sum("change").over(W.partitionBy("day").orderBy("at")))
    peaks = on_trip.groupBy("day").agg(F.max(F.struct("taxis", (-into_day).alias("first"), "at")).alias("peak"))
    own = day.join(peaks, "day").select(
        F.col("day").alias("trip_date"),
        (F.col("open") + F.col("peak.taxis")).alias("peak_taxis"),
        F.col("peak.at").alias("peak_start"),
        (F.col("open") + F.col("time").cast("double") / _DAY).alias("mean_taxis"),
    )
    gaps = day.where((F.col("after") > 0) & (F.datediff("next", "day") > 1))
    between = gaps.select(F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("trip_date"), "after")
    filled = between.select("trip_date", F.col("after").alias("peak_taxis"), F.col("trip_date").cast("timestamp_ntz").alias("peak_start"), F.col("after").cast("double").alias("mean_taxis"))
    return own.where("peak_taxis > 0").unionByName(filled)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PLACE_SQL = "{0}_longitude BETWEEN -180 AND 180 AND {0}_latitude BETWEEN -90 AND 90 AND NOT ({0}_longitude = 0 AND {0}_latitude = 0)"
_CELL_SQL = "CAST(floor(round({0} * 1000000) / 10000) AS INT)"

BALANCE_BY_CELL_HOUR_SQL = f"""
WITH e AS (
  SELECT {_CELL_SQL.format('pickup_longitude')} AS cell_x, {_CELL_SQL.format('pickup_latitude')} AS cell_y, hour(tpep_pickup_datetime) AS hour, 1 AS starts, 0 AS ends
  FROM ({PARSED_TRIPS_SQL}) p WHERE tpep_pickup_datetime IS NOT NULL AND {_PLACE_SQL.format('pickup')}
  UNION ALL
  SELECT {_CELL_SQL.format('dropoff_longitude')}, {_CELL_SQL.format('dropoff_latitude')}, hour(tpep_dropoff_datetime), 0, 1
  FROM ({PARSED_TRIPS_SQL}) p WHERE tpep_dropoff_datetime IS NOT NULL AND {_PLACE_SQL.format('dropoff')})
SELECT cell_x, cell_y, CAST(hour AS INT) AS hour, CAST(SUM(starts) AS BIGINT) AS starts, CAST(SUM(ends) AS BIGINT) AS ends,
       CAST(SUM(ends) - SUM(starts) AS BIGINT) AS balance
FROM e GROUP BY ALL
"""

TAXIS_ON_TRIP_BY_DAY_SQL = f"""
WITH t AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM ({PARSED_TRIPS_SQL}) p WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     d AS (SELECT a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t),
     c AS (SELECT day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d),
     m AS (SELECT day, moment, SUM(SUM(x)) OVER (PARTITION BY day ORDER BY moment) AS taxis
           FROM (SELECT day, a AS moment, 1 AS x FROM c UNION ALL SELECT day, b, -1 FROM c) e GROUP BY day, moment),
     s AS (SELECT day, SUM(epoch_us(b) - epoch_us(a)) / 86400000000.0 AS mean_taxis FROM c GROUP BY day)
SELECT CAST(day AS DATE) AS trip_date, CAST(MAX(taxis) AS BIGINT) AS peak_taxis,
       arg_max(moment, (taxis, -epoch_us(moment))) AS peak_start, CAST(ANY_VALUE(mean_taxis) AS DOUBLE) AS mean_taxis
FROM m JOIN s USING (day) GROUP BY day
"""
