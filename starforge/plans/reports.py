"""Dashboard reports over master-table rows or prepared trips.

Every report is one grouped aggregate: partial aggregation runs before the
shuffle, so a group holding a third of all rows costs no more than any other.
Sums of amounts and distances are exact (fixed-point), means are exact sums
divided by counts, and NULL keys form their own groups, as ``GROUP BY`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.money import exact_mean, exact_sum, fixed, share
from starforge.functions.timestamps import seconds_between
from starforge.plans.taxi import MASTER_ROWS_SQL, PARSED_TRIPS_SQL, exact_mean_sql, exact_sum_sql


def _rows() -> F.Column:
    """count(*)"""
    return F.count(F.lit(1))


def payment_type_revenue(master: DataFrame) -> DataFrame:
    """Trips, revenue and mean tip per payment label."""
    return master.groupBy("payment_type_name").agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("tip_amount").alias("mean_tip"),
    )


def dashboard_summary(master: DataFrame, by) -> DataFrame:
    """The dashboard's data: trips, revenue and mean fare, tip and distance per the chosen attributes.

    ``by`` names master-table columns (or column expressions); NULL values form
    groups of their own.
    """
    return master.groupBy(*by).agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("fare_amount").alias("mean_fare"),
        exact_mean("tip_amount").alias("mean_tip"),
        exact_mean("trip_distance").alias("mean_distance"),
    )


def dashboard_monthly_summary(master: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare, tip and distance per pickup month and payment label."""
    return dashboard_summary(master, ["pick_year", "pick_month", "payment_type_name"])


def trips_by_pickup_hour_weekday(master: DataFrame) -> DataFrame:
    """Demand heat map: trips and revenue per weekday and pickup hour."""
    return master.groupBy("pick_weekday", "pick_hour").agg(
        _rows().alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def revenue_by_rate_code(master: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per rate label."""
    return master.groupBy("rate_code_name").agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("fare_amount").alias("mean_fare"),
        exact_mean("trip_distance").alias("mean_distance"),
    )


def tip_rate_by_payment_type(master: DataFrame) -> DataFrame:
    """How often riders tip, and tips as a fraction of fares (positive fares only)."""
    usable = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") > 0)
    tips = F.sum(F.when(usable, fixed("tip_amount"))).cast("double")
    fares = F.sum(F.when(usable, fixed("fare_amount"))).cast("double")
    return master.groupBy("payment_type_name").agg(
        _rows().alias("trips"),
        F.count(F.when(F.col("tip_amount") > 0, F.lit(1))).alias("tipped_trips"),
        F.try_divide(tips, fares).alias("tip_rate"),
    )


def daily_trip_revenue(master: DataFrame) -> DataFrame:
    """Daily series of trips, revenue and mean distance by pickup date."""
    return master.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("trip_distance").alias("mean_distance"),
    )


def vendor_monthly_revenue(master: DataFrame) -> DataFrame:
    """Trips, revenue and mean total per vendor and pickup month."""
    return master.groupBy("VendorID", "pick_year", "pick_month").agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("total_amount").alias("mean_total"),
    )


# Distance bands in miles: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = (
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-30", 10.0, 30.0),
)


def distance_band(distance) -> F.Column:
    """Band label of a trip distance; 0 and negatives have bands of their own."""
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = F.when(d < 0, F.lit("negative")).when(d == 0, F.lit("0"))
    for label, low, high in DISTANCE_BANDS:
        expr = expr.when((d >= low) & (d < high), F.lit(label))
    return expr.when(d >= 30, F.lit("30+"))


def distance_band_histogram(trips: DataFrame) -> DataFrame:
    """Trips and revenue per distance band."""
    return trips.groupBy(distance_band("trip_distance").alias("band")).agg(
        _rows().alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def passenger_count_distribution(master: DataFrame) -> DataFrame:
    """Trips and revenue per passenger count, with each count's share of all trips.

    The total is the sum of the grouped counts, a handful of rows.
    """
    total = F.sum("trips").over(Window.partitionBy())
    return master.groupBy("passenger_count").agg(
        _rows().alias("trips"), exact_sum("total_amount").alias("revenue")
    ).withColumn("trip_share", share(F.col("trips"), total))


def weekend_weekday_summary(master: DataFrame) -> DataFrame:
    """Weekend against weekday demand, revenue and distance."""
    wd = F.col("pick_weekday")
    day_type = F.when(wd.isin(1, 7), F.lit("weekend")).when(wd.isNotNull(), F.lit("weekday"))
    return master.groupBy(day_type.alias("day_type")).agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("trip_distance").alias("mean_distance"),
    )


def hourly_payment_mix(master: DataFrame) -> DataFrame:
    """Per pickup hour, the share of trips paid by card and by cash."""
    name = F.col("payment_type_name")
    return (
        master.groupBy("pick_hour")
        .agg(
            _rows().alias("trips"),
            F.count(F.when(name == "Credit card", F.lit(1))).alias("_card"),
            F.count(F.when(name == "Cash", F.lit(1))).alias("_cash"),
        )
        .select(
            "pick_hour",
            "trips",
            share(F.col("_card"), F.col("trips")).alias("card_share"),
            share(F.col("_cash"), F.col("trips")).alias("cash_share"),
        )
    )


def refund_summary(master: DataFrame) -> DataFrame:
    """Refunded trips (negative totals) and their amounts per payment label."""
    refund = F.col("total_amount") < 0
    return (
        master.groupBy("payment_type_name")
        .agg(
            F.count(F.when(refund, F.lit(1))).alias("refund_trips"),
            F.sum(F.when(refund, fixed("total_amount"))).cast("double").alias("refund_total"),
            _rows().alias("_rows"),
        )
        .where(F.col("refund_trips") > 0)
        .select(
            "payment_type_name",
            "refund_trips",
            "refund_total",
            share(F.col("refund_trips"), F.col("_rows")).alias("share"),
        )
    )


def fare_per_mile_by_rate_code(master: DataFrame) -> DataFrame:
    """Fare charged per mile under each rate label, over trips with a positive distance."""
    usable = (F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull()
    fares = F.sum(F.when(usable, fixed("fare_amount"))).cast("double")
    miles = F.sum(F.when(usable, fixed("trip_distance"))).cast("double")
    return master.groupBy("rate_code_name").agg(
        F.count(F.when(usable, F.lit(1))).alias("usable_trips"),
        F.try_divide(fares, miles).alias("fare_per_mile"),
    )


# Rate codes of airport trips: 2 is JFK, 3 is Newark.
AIRPORT_RATE_CODES = (2, 3)


def airport_trips_by_month(master: DataFrame) -> DataFrame:
    """Airport-rate trips per pickup month with their mean total."""
    return (
        master.where(F.col("RatecodeID").isin(*AIRPORT_RATE_CODES))
        .groupBy("rate_code_name", "pick_year", "pick_month")
        .agg(_rows().alias("trips"), exact_mean("total_amount").alias("mean_total"))
    )


def fare_percentiles_by_payment_type(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and upper percentiles of fare per payment label.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/accuracy of the group size) and returns values that occur in the data.
    """
    pct = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        master.groupBy("payment_type_name")
        .agg(F.count("fare_amount").alias("fares"), pct.alias("_p"))
        .select(
            "payment_type_name",
            "fares",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def trip_duration_by_vendor(trips: DataFrame) -> DataFrame:
    """Trip durations per vendor, exposing negative and day-long trips."""
    micros = F.timestamp_diff("MICROSECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    seconds = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.groupBy("VendorID").agg(
        _rows().alias("trips"),
        F.count(micros).alias("timed_trips"),
        F.count(F.when(micros < 0, F.lit(1))).alias("negative_trips"),
        F.min(seconds).alias("min_seconds"),
        F.max(seconds).alias("max_seconds"),
        F.try_divide(F.sum(micros.cast("decimal(38,0)")).cast("double") / F.lit(1_000_000.0), F.count(micros).cast("double")).alias(
            "mean_seconds"
        ),
    )


def hourly_average_speed(trips: DataFrame) -> DataFrame:
    """Average speed (total miles over total hours) per pickup hour."""
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    usable = (
        pick.isNotNull() & drop.isNotNull() & (drop > pick)
        & F.col("trip_distance").isNotNull() & (F.col("trip_distance") > 0)
    )
    micros = F.timestamp_diff("MICROSECOND", pick, drop)
    miles = F.sum(fixed("trip_distance")).cast("double")
    hours = F.sum(micros.cast("decimal(38,0)")).cast("double") / F.lit(3_600_000_000.0)
    return (
        trips.where(usable)
        .groupBy(F.hour(pick).alias("pick_hour"))
        .agg(_rows().alias("usable_trips"), F.try_divide(miles, hours).alias("mph"))
    )


def store_and_forward_share_by_vendor(trips: DataFrame) -> DataFrame:
    """Per vendor, trips stored on the meter and forwarded later."""
    flag = F.upper(F.regexp_replace(F.col("store_and_fwd_flag"), r"^\s+|\s+$", ""))
    return (
        trips.groupBy("VendorID")
        .agg(
            _rows().alias("trips"),
            F.count("store_and_fwd_flag").alias("flagged_trips"),
            F.count(F.when(flag == "Y", F.lit(1))).alias("stored_trips"),
        )
        .withColumn("stored_share", share(F.col("stored_trips"), F.col("flagged_trips")))
    )


def _zero(col: str) -> F.Column:
    return F.col(col) == F.lit(0.0)


def zero_coordinate_share_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month, the share of trips at the missing-GPS point (0, 0)."""
    pick = F.col("tpep_pickup_datetime")
    zero = _zero("pickup_longitude") & _zero("pickup_latitude")
    return (
        trips.groupBy(F.year(pick).alias("pick_year"), F.month(pick).alias("pick_month"))
        .agg(_rows().alias("trips"), F.count(F.when(zero, F.lit(1))).alias("zero_point_trips"))
        .withColumn("zero_share", share(F.col("zero_point_trips"), F.col("trips")))
    )


def _point(lon: str = "pickup_longitude", lat: str = "pickup_latitude") -> F.Column:
    ok = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    return F.when(ok, F.struct((F.col(lon) + F.lit(0.0)).alias("lon"), (F.col(lat) + F.lit(0.0)).alias("lat")))


def monthly_distinct_pickup_points(trips: DataFrame) -> DataFrame:
    """Exact number of distinct pickup points per pickup month."""
    pick = F.col("tpep_pickup_datetime")
    return trips.groupBy(F.year(pick).alias("pick_year"), F.month(pick).alias("pick_month")).agg(
        F.count_distinct(_point()).alias("points"), _rows().alias("trips")
    )


def approx_distinct_pickup_points_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup points per pickup month (HyperLogLog++, fixed memory per group)."""
    pick = F.col("tpep_pickup_datetime")
    return trips.groupBy(F.year(pick).alias("pick_year"), F.month(pick).alias("pick_month")).agg(
        F.approx_count_distinct(_point(), rsd).alias("points_estimate"), _rows().alias("trips")
    )


def _ranked(grouped: DataFrame, n: int, order: list) -> DataFrame:
    """Top ``n`` rows by ``order`` with ranks 1..n.

    ``limit`` after ``orderBy`` plans as a per-partition top-n merged once, so
    at most ``n`` rows per partition move; the ranking window sees ``n`` rows.
    """
    top = grouped.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_pickup_locations(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup points with the most trips."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    grouped = (
        trips.where(lon.isNotNull() & lat.isNotNull())
        .groupBy((lon + F.lit(0.0)).alias("pickup_longitude"), (lat + F.lit(0.0)).alias("pickup_latitude"))
        .agg(_rows().alias("trips"), exact_sum("total_amount").alias("revenue"))
    )
    order = [F.col("trips").desc(), F.col("pickup_longitude").asc(), F.col("pickup_latitude").asc()]
    return _ranked(grouped, n, order).select(
        "rank", "pickup_longitude", "pickup_latitude", "trips", "revenue"
    )


ROUTE = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")


def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent pickup-to-dropoff point pairs and their mean fare."""
    present = F.lit(True)
    for c in ROUTE:
        present = present & F.col(c).isNotNull()
    grouped = (
        trips.where(present)
        .groupBy(*[(F.col(c) + F.lit(0.0)).alias(c) for c in ROUTE])
        .agg(_rows().alias("trips"), exact_mean("fare_amount").alias("mean_fare"))
    )
    order = [F.col("trips").desc()] + [F.col(c).asc() for c in ROUTE]
    return _ranked(grouped, n, order).select("rank", *ROUTE, "trips", "mean_fare")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations of the reports above, for tests.

_M = f"({MASTER_ROWS_SQL}) m"
_T = f"({PARSED_TRIPS_SQL}) t"

PAYMENT_TYPE_REVENUE_SQL = f"""
SELECT payment_type_name, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue,
       {exact_mean_sql('tip_amount')} AS mean_tip
FROM {_M} GROUP BY payment_type_name
"""

DASHBOARD_MONTHLY_SUMMARY_SQL = f"""
SELECT pick_year, pick_month, payment_type_name, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue,
       {exact_mean_sql('fare_amount')} AS mean_fare, {exact_mean_sql('tip_amount')} AS mean_tip,
       {exact_mean_sql('trip_distance')} AS mean_distance
FROM {_M} GROUP BY pick_year, pick_month, payment_type_name
"""

TRIPS_BY_PICKUP_HOUR_WEEKDAY_SQL = f"""
SELECT pick_weekday, pick_hour, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM {_M} GROUP BY pick_weekday, pick_hour
"""

REVENUE_BY_RATE_CODE_SQL = f"""
SELECT rate_code_name, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue,
       {exact_mean_sql('fare_amount')} AS mean_fare, {exact_mean_sql('trip_distance')} AS mean_distance
FROM {_M} GROUP BY rate_code_name
"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type_name, COUNT(*) AS trips, COUNT(CASE WHEN tip_amount > 0 THEN 1 END) AS tipped_trips,
       CAST(SUM(CASE WHEN tip_amount IS NOT NULL AND fare_amount > 0 THEN CAST(tip_amount AS DECIMAL(38,2)) END) AS DOUBLE)
       / CAST(SUM(CASE WHEN tip_amount IS NOT NULL AND fare_amount > 0 THEN CAST(fare_amount AS DECIMAL(38,2)) END) AS DOUBLE)
       AS tip_rate
FROM {_M} GROUP BY payment_type_name
"""

DAILY_TRIP_REVENUE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       {exact_sum_sql('total_amount')} AS revenue, {exact_mean_sql('trip_distance')} AS mean_distance
FROM {_M} GROUP BY 1
"""

VENDOR_MONTHLY_REVENUE_SQL = f"""
SELECT VendorID, pick_year, pick_month, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue,
       {exact_mean_sql('total_amount')} AS mean_total
FROM {_M} GROUP BY VendorID, pick_year, pick_month
"""

DISTANCE_BAND_HISTOGRAM_SQL = f"""
SELECT CASE WHEN trip_distance < 0 THEN 'negative' WHEN trip_distance = 0 THEN '0'
            WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2' WHEN trip_distance < 5 THEN '2-5'
            WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 30 THEN '10-30'
            WHEN trip_distance >= 30 THEN '30+' END AS band,
       COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
FROM {_T} GROUP BY 1
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT passenger_count, COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM trip_records) AS trip_share
FROM {_M} GROUP BY passenger_count
"""

WEEKEND_WEEKDAY_SUMMARY_SQL = f"""
SELECT CASE WHEN pick_weekday IN (1, 7) THEN 'weekend' WHEN pick_weekday IS NOT NULL THEN 'weekday' END AS day_type,
       COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue, {exact_mean_sql('trip_distance')} AS mean_distance
FROM {_M} GROUP BY 1
"""

HOURLY_PAYMENT_MIX_SQL = f"""
SELECT pick_hour, COUNT(*) AS trips,
       CAST(COUNT(CASE WHEN payment_type_name = 'Credit card' THEN 1 END) AS DOUBLE) / COUNT(*) AS card_share,
       CAST(COUNT(CASE WHEN payment_type_name = 'Cash' THEN 1 END) AS DOUBLE) / COUNT(*) AS cash_share
FROM {_M} GROUP BY pick_hour
"""

REFUND_SUMMARY_SQL = f"""
SELECT payment_type_name, COUNT(CASE WHEN total_amount < 0 THEN 1 END) AS refund_trips,
       CAST(SUM(CASE WHEN total_amount < 0 THEN CAST(total_amount AS DECIMAL(38,2)) END) AS DOUBLE) AS refund_total,
       CAST(COUNT(CASE WHEN total_amount < 0 THEN 1 END) AS DOUBLE) / COUNT(*) AS share
FROM {_M} GROUP BY payment_type_name HAVING COUNT(CASE WHEN total_amount < 0 THEN 1 END) > 0
"""

FARE_PER_MILE_BY_RATE_CODE_SQL = f"""
SELECT rate_code_name, COUNT(CASE WHEN trip_distance > 0 AND fare_amount IS NOT NULL THEN 1 END) AS usable_trips,
       CAST(SUM(CASE WHEN trip_distance > 0 AND fare_amount IS NOT NULL THEN CAST(fare_amount AS DECIMAL(38,2)) END) AS DOUBLE)
       / CAST(SUM(CASE WHEN trip_distance > 0 AND fare_amount IS NOT NULL THEN CAST(trip_distance AS DECIMAL(38,2)) END) AS DOUBLE)
       AS fare_per_mile
FROM {_M} GROUP BY rate_code_name
"""

AIRPORT_TRIPS_BY_MONTH_SQL = f"""
SELECT rate_code_name, pick_year, pick_month, COUNT(*) AS trips, {exact_mean_sql('total_amount')} AS mean_total
FROM {_M} WHERE RatecodeID IN (2, 3) GROUP BY rate_code_name, pick_year, pick_month
"""

_DURATION_US = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))"

TRIP_DURATION_BY_VENDOR_SQL = f"""
SELECT VendorID, COUNT(*) AS trips, COUNT({_DURATION_US}) AS timed_trips,
       COUNT(CASE WHEN {_DURATION_US} < 0 THEN 1 END) AS negative_trips,
       MIN({_DURATION_US} / 1000000.0) AS min_seconds, MAX({_DURATION_US} / 1000000.0) AS max_seconds,
       CAST(SUM({_DURATION_US}) AS DOUBLE) / 1000000.0 / NULLIF(COUNT({_DURATION_US}), 0) AS mean_seconds
FROM {_T} GROUP BY VendorID
"""

HOURLY_AVERAGE_SPEED_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour, COUNT(*) AS usable_trips,
       {exact_sum_sql('trip_distance')} / (CAST(SUM({_DURATION_US}) AS DOUBLE) / 3600000000.0) AS mph
FROM {_T}
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0
GROUP BY 1
"""

STORE_AND_FORWARD_SHARE_BY_VENDOR_SQL = r"""
SELECT VendorID, COUNT(*) AS trips, COUNT(store_and_fwd_flag) AS flagged_trips,
       COUNT(CASE WHEN upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) = 'Y' THEN 1 END) AS stored_trips,
       CAST(COUNT(CASE WHEN upper(regexp_replace(store_and_fwd_flag, '^\s+|\s+$', '', 'g')) = 'Y' THEN 1 END) AS DOUBLE)
       / NULLIF(COUNT(store_and_fwd_flag), 0) AS stored_share
FROM trip_records GROUP BY VendorID
"""

ZERO_COORDINATE_SHARE_BY_MONTH_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pick_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pick_month,
       COUNT(*) AS trips, COUNT(CASE WHEN pickup_longitude = 0 AND pickup_latitude = 0 THEN 1 END) AS zero_point_trips,
       CAST(COUNT(CASE WHEN pickup_longitude = 0 AND pickup_latitude = 0 THEN 1 END) AS DOUBLE) / COUNT(*) AS zero_share
FROM {_T} GROUP BY 1, 2
"""

MONTHLY_DISTINCT_PICKUP_POINTS_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pick_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pick_month,
       COUNT(DISTINCT CASE WHEN pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
                           THEN CAST(pickup_longitude + 0.0 AS VARCHAR) || ',' || CAST(pickup_latitude + 0.0 AS VARCHAR) END) AS points,
       COUNT(*) AS trips
FROM {_T} GROUP BY 1, 2
"""

TOP_PICKUP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_longitude, pickup_latitude) AS INTEGER) AS rank,
       pickup_longitude, pickup_latitude, trips, revenue
FROM (SELECT pickup_longitude + 0.0 AS pickup_longitude, pickup_latitude + 0.0 AS pickup_latitude,
             COUNT(*) AS trips, {exact_sum_sql('total_amount')} AS revenue
      FROM trip_records WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL GROUP BY 1, 2) p
QUALIFY rank <= 10
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS INTEGER) AS rank,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trips, mean_fare
FROM (SELECT pickup_longitude + 0.0 AS pickup_longitude, pickup_latitude + 0.0 AS pickup_latitude,
             dropoff_longitude + 0.0 AS dropoff_longitude, dropoff_latitude + 0.0 AS dropoff_latitude,
             COUNT(*) AS trips, {exact_mean_sql('fare_amount')} AS mean_fare
      FROM trip_records
      WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
        AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
      GROUP BY 1, 2, 3, 4) r
QUALIFY rank <= 20
"""
