"""Runnable jobs: each reads the stored tables below ``tables_dir`` and returns a DataFrame.

The tables are ``trip_records`` (raw trip rows as they come out of landing CSV
files, with the file they came from), ``landing_files`` (listing of the landing
storage) and ``upload_events`` (storage notifications). Every job is lazy except
where a step must act (materializing dimensions, writing tables, running a
stream); the caller decides how to consume the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.codes import passenger_count_for_id
from starforge.functions.timestamps import calendar_parts, parse_trip_time
from starforge.operators.keys import dense_ids
from starforge.operators.lookup import MAX_HOT_KEYS, ROW_SALT, with_row_salt
from starforge.plans import fares, fleet, landing, quality, reports, summaries, uploads, zones
from starforge.plans.star import (
    BUSIEST_HOUR_STAR_SQL,
    build_dimension,
    master_table as denormalized,
    star_schema as build_star,
    star_sql as query_star,
)
from starforge.plans.taxi import (
    DROPOFF,
    PICKUP,
    TAXI_MODEL,
    prepare_trips,
    star_counts_sql,
    trip_view,
)
from starforge.session import materialize, scratch_path
from starforge.sinks.tables import overwrite_split, publish_tables
from starforge.sources.tables import read_table


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip rows as stored (20 columns, times as text)."""
    return read_table(spark, tables_dir, "trip_records")


def salted_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip rows as stored, plus the row salt taken at the scan (for skew-aware joins)."""
    return with_row_salt(read_table(spark, tables_dir, "trip_records"))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip rows, 19 columns, times parsed, plus the row salt taken at the scan (see ``operators.lookup``)."""
    return prepare_trips(with_row_salt(read_table(spark, tables_dir, "trip_records")))


def master_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master-table rows of all trips, derived row by row (no joins)."""
    return trip_view(trips(spark, tables_dir))


# ---------------------------------------------------------------- parsing


def parse_trip_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with both time texts parsed to ``timestamp_ntz`` (bad text -> NULL)."""
    raw = raw_trips(spark, tables_dir)
    return raw.withColumns({PICKUP: parse_trip_time(PICKUP), DROPOFF: parse_trip_time(DROPOFF)})


def trip_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both parsed times of every trip row with hour, day, month, year and weekday of each."""
    t = raw_trips(spark, tables_dir).select(
        parse_trip_time(PICKUP).alias(PICKUP), parse_trip_time(DROPOFF).alias(DROPOFF)
    )
    return t.select(PICKUP, DROPOFF, *calendar_parts(PICKUP, "pick"), *calendar_parts(DROPOFF, "drop"))


# ---------------------------------------------------------------- dimensions


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    t = trips(spark, tables_dir)
    dim = TAXI_MODEL.dimension(name)
    return build_dimension(t.select(*dim.keys), dim).table


def datetime_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (pickup, dropoff) pair with calendar parts and an id."""
    return _dimension(spark, tables_dir, "datetime_dim")


def passenger_count_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger counts with the fixed ids for 0-6 and ids from 7 for any other value."""
    return _dimension(spark, tables_dir, "passenger_count_dim")


def trip_distance_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact trip distance with an id."""
    return _dimension(spark, tables_dir, "trip_distance_dim")


def rate_code_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per observed rate code."""
    return _dimension(spark, tables_dir, "rate_code_dim")


def pickup_location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact pickup point with an id."""
    return _dimension(spark, tables_dir, "pickup_location_dim")


def dropoff_location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact dropoff point with its own ids."""
    return _dimension(spark, tables_dir, "dropoff_location_dim")


def payment_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per observed payment code."""
    return _dimension(spark, tables_dir, "payment_type_dim")


def passenger_count_dim_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger dimension with positional ids whose count is overwritten from the fixed table.

    Kept for compatibility with loads that relied on it: with n distinct counts
    the table holds ids 0..n-1 and counts 1, 2, 3, 5, 6, 4, 0 and then NULLs,
    whatever counts were observed.
    """
    keys = trips(spark, tables_dir).select("passenger_count").distinct()
    keyed = dense_ids(keys, ["passenger_count"], "passenger_count_id", label="passenger_count_positional")
    return keyed.df.select(
        "passenger_count_id", passenger_count_for_id("passenger_count_id").alias("passenger_count")
    )


def surrogate_keys_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup points numbered 0, 1, 2, ... in (longitude, latitude) order, NULLs first."""
    keys = trips(spark, tables_dir).select("pickup_longitude", "pickup_latitude").distinct()
    return dense_ids(keys, ["pickup_longitude", "pickup_latitude"], "pickup_location_id", label="pickup_points").df


# ---------------------------------------------------------------- star, fact, master


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with its seven natural keys replaced by dimension ids (plain equality)."""
    return build_star(trips(spark, tables_dir), TAXI_MODEL).fact


def fact_table_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``fact_table`` but NULL key parts match the dimension row holding the same NULLs."""
    return build_star(trips(spark, tables_dir), TAXI_MODEL, null_safe=True).fact


def star_summary(spark: SparkSession, star) -> DataFrame:
    """Row counts of the eight tables and, per dimension, fact rows whose id is NULL."""
    model = star.model
    fact = star.fact
    aggs = [F.count(F.lit(1)).alias("rows")]
    any_null = F.lit(False)
    for dim in model.dimensions:
        aggs.append(F.count(F.when(F.col(dim.id_col).isNull(), F.lit(1))).alias(dim.name))
        any_null = any_null | F.col(dim.id_col).isNull()
    aggs.append(F.count(F.when(any_null, F.lit(1))).alias(model.fact_name))
    stats = fact.agg(*aggs).first()  # one row of counts
    rows = [(d.name, star.dimensions[d.name].rows, stats[d.name]) for d in model.dimensions]
    rows.append((model.fact_name, stats["rows"], stats[model.fact_name]))
    return spark.createDataFrame(rows, "table_name string, row_count long, null_id_rows long")


def star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize all trips into the star; one summary row per table."""
    star = build_star(trips(spark, tables_dir), TAXI_MODEL)
    return star_summary(spark, star)


def master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star joined back into one wide row per fact row (plain-equality ids)."""
    return denormalized(build_star(trips(spark, tables_dir), TAXI_MODEL))


def master_table_chosen_dims(
    spark: SparkSession, tables_dir: str, dims: Sequence[str] = ("datetime_dim", "payment_type_dim")
) -> DataFrame:
    """The master table with the columns of ``dims`` only; other dimensions are not even built.

    An unknown dimension name is an error.
    """
    return denormalized(build_star(trips(spark, tables_dir), TAXI_MODEL.only(dims)))


def star_sql(spark: SparkSession, tables_dir: str, sql: str = BUSIEST_HOUR_STAR_SQL) -> DataFrame:
    """Answer an SQL query over the eight star tables of all trips; by default each rate's busiest pickup hour."""
    return query_star(build_star(trips(spark, tables_dir), TAXI_MODEL).tables, sql)


def master_table_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The null-safe star joined back: every trip comes back whole."""
    return denormalized(build_star(trips(spark, tables_dir), TAXI_MODEL, null_safe=True))


# ---------------------------------------------------------------- dashboard reports


def payment_type_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean tip per payment label."""
    return reports.payment_type_revenue(master_rows(spark, tables_dir))


def dashboard_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean fare, tip and distance per pickup month and payment label."""
    return reports.dashboard_monthly_summary(master_rows(spark, tables_dir))


def trips_by_pickup_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand heat map: trips and revenue per pickup weekday and hour."""
    return reports.trips_by_pickup_hour_weekday(master_rows(spark, tables_dir))


def revenue_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per rate label."""
    return reports.revenue_by_rate_code(master_rows(spark, tables_dir))


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often riders tip, and tips as a fraction of positive fares, per payment label."""
    return reports.tip_rate_by_payment_type(master_rows(spark, tables_dir))


def daily_trip_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series of trips, revenue and mean distance by pickup date."""
    return reports.daily_trip_revenue(master_rows(spark, tables_dir))


def vendor_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean total per vendor and pickup month."""
    return reports.vendor_monthly_revenue(master_rows(spark, tables_dir))


def distance_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per trip-distance band."""
    return reports.distance_band_histogram(trips(spark, tables_dir))


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per passenger count, with each count's share of all trips."""
    return reports.passenger_count_distribution(master_rows(spark, tables_dir))


def weekend_weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday trips, revenue and mean distance."""
    return reports.weekend_weekday_summary(master_rows(spark, tables_dir))


def hourly_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour, the share of trips paid by card and by cash."""
    return reports.hourly_payment_mix(master_rows(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded trips (negative totals) and their amounts per payment label."""
    return reports.refund_summary(master_rows(spark, tables_dir))


def fare_per_mile_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare charged per mile under each rate label."""
    return reports.fare_per_mile_by_rate_code(master_rows(spark, tables_dir))


def airport_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-rate trips (JFK, Newark) per pickup month with their mean total."""
    return reports.airport_trips_by_month(master_rows(spark, tables_dir))


def fare_percentiles_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile fare per payment label (bounded-error sketch)."""
    return reports.fare_percentiles_by_payment_type(master_rows(spark, tables_dir))


def trip_duration_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip durations per vendor, exposing negative and day-long trips."""
    return reports.trip_duration_by_vendor(trips(spark, tables_dir))


def hourly_average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed (total miles over total hours) per pickup hour."""
    return reports.hourly_average_speed(trips(spark, tables_dir))


def store_and_forward_share_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, the trips stored on the meter and forwarded later."""
    return reports.store_and_forward_share_by_vendor(raw_trips(spark, tables_dir))


def zero_coordinate_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month, the share of trips picked up at the missing-GPS point (0, 0)."""
    return reports.zero_coordinate_share_by_month(trips(spark, tables_dir))


def monthly_distinct_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct pickup points per pickup month."""
    return reports.monthly_distinct_pickup_points(trips(spark, tables_dir))


def approx_distinct_pickup_points_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup points per pickup month (HyperLogLog++, 1% error)."""
    return reports.approx_distinct_pickup_points_by_month(trips(spark, tables_dir))


def top_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pickup points with the most trips."""
    return reports.top_pickup_locations(raw_trips(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent pickup-to-dropoff point pairs with their mean fare."""
    return reports.top_routes(raw_trips(spark, tables_dir))


# ---------------------------------------------------------------- data quality


def null_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip column: NULLs, blank texts and time texts that do not parse."""
    return quality.null_key_report(raw_trips(spark, tables_dir))


def unknown_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes outside the decoded lists, with their trips and the label they fall back to."""
    return quality.unknown_code_report(raw_trips(spark, tables_dir))


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose total is not the sum of its fare components."""
    return quality.fare_total_mismatch(raw_trips(spark, tables_dir))


def exact_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows that occur more than once, with their number of copies."""
    return quality.exact_duplicate_trips(raw_trips(spark, tables_dir))


def deduplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct trip row."""
    return quality.deduplicate(raw_trips(spark, tables_dir))


def dimension_id_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks a freshly built star: unique ids and keys per dimension, every fact id resolves."""
    return quality.dimension_id_integrity(build_star(trips(spark, tables_dir), TAXI_MODEL))


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension, the natural keys heavy enough to be looked up by broadcast (skew report)."""
    return quality.hot_key_report(trips(spark, tables_dir), TAXI_MODEL, MAX_HOT_KEYS)


def key_growth_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file (in upload order) and dimension, the natural keys no earlier file had."""
    parsed = salted_raw_trips(spark, tables_dir).withColumns(
        {PICKUP: parse_trip_time(PICKUP), DROPOFF: parse_trip_time(DROPOFF)}
    )
    with_file = landing.attach_file(parsed, landing_listing(spark, tables_dir)).where(F.col("_file_path").isNotNull())
    return quality.key_growth_by_file(with_file, TAXI_MODEL)


def star_round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalizes with null-safe ids, denormalizes, and compares with the parsed input as bags."""
    parsed = trips(spark, tables_dir)
    master = denormalized(build_star(parsed, TAXI_MODEL, null_safe=True))
    return quality.star_round_trip_check(parsed.drop(ROW_SALT), master)


# ---------------------------------------------------------------- landing folder


LANDING_FOLDER = "file:/data/landing/input/"


def landing_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored listing of the landing storage."""
    return read_table(spark, tables_dir, "landing_files")


def list_landing_files(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """Objects lying directly in the landing folder (no subfolders)."""
    return landing.list_folder(landing_listing(spark, tables_dir), folder)


def csv_landing_candidates(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """Files the loader may pick: CSV files directly in the landing folder."""
    return landing.csv_candidates(landing_listing(spark, tables_dir), folder)


def latest_landing_file(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """The file the loader picks: the newest CSV, ties to the smallest path; an error if none."""
    return landing.latest_file(landing_listing(spark, tables_dir), folder)


def latest_file_trips(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """Trip rows of the newest landing CSV only; the path filter prunes the scan."""
    path = landing.latest_path(landing_listing(spark, tables_dir), folder)
    chosen = read_table(spark, tables_dir, "trip_records").where(F.col("source_file") == path)
    return chosen.drop("source_file")


def per_file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: trip rows, repeated rows, unparsable pickups and pickup time range."""
    return landing.per_file_load_summary(raw_trips(spark, tables_dir), landing_listing(spark, tables_dir))


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, trips picked up more than 31 days before the file was written."""
    return landing.late_trip_records(salted_raw_trips(spark, tables_dir), landing_listing(spark, tables_dir))


def impossible_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, trips whose times lie after the file was written."""
    return landing.impossible_trip_times(salted_raw_trips(spark, tables_dir), landing_listing(spark, tables_dir))


# ---------------------------------------------------------------- fleet


def taxi_balance_by_cell_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending and starting per map cell and hour of day."""
    return fleet.balance_by_cell_hour(prepare_trips(raw_trips(spark, tables_dir)))


def taxis_on_trip_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and mean number of taxis on a trip at once, per date."""
    return fleet.taxis_on_trip_by_day(prepare_trips(raw_trips(spark, tables_dir)))


def pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy map cells and the pickup zones that they form."""
    return zones.pickup_zones(prepare_trips(raw_trips(spark, tables_dir)))


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup hour that could have shared a taxi with another trip."""
    return zones.shareable_trips(raw_trips(spark, tables_dir))


def fare_estimate(spark: SparkSession, tables_dir: str, since: datetime = datetime(2024, 10, 1)) -> DataFrame:
    """Estimated fares of all trips from a moment on, from a stored table of what earlier trips cost."""
    all_trips = prepare_trips(raw_trips(spark, tables_dir))
    learned = materialize(fares.learn_fares(all_trips, since), "learned-fares")
    later = all_trips.where(F.col("tpep_pickup_datetime") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
    return fares.estimate_fares(later.select("tpep_pickup_datetime", "trip_distance", "RatecodeID", "fare_amount"), learned)


def rolling_28_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distinct pickup points and median fare over the 28 days up to each date, from stored summaries per load."""
    with_file = prepare_trips(raw_trips(spark, tables_dir), keep=["source_file"])
    return summaries.rolling_summary(materialize(summaries.load_summaries(with_file), "load-summaries"))


def trips_in_area_and_period(
    spark: SparkSession,
    tables_dir: str,
    longitudes: tuple[float, float] = (-74.0, -73.9),
    latitudes: tuple[float, float] = (40.7, 40.8),
    begin: datetime = datetime(2024, 8, 1),
    end: datetime = datetime(2024, 9, 1),
) -> DataFrame:
    """Trips that started in an area and period, found in a copy of all trips laid out by place and time."""
    path = scratch_path(spark, "trips-by-place-and-time")
    summaries.store_by_place_and_time(parse_trip_timestamps(spark, tables_dir), path)
    return summaries.trips_in(spark.read.parquet(path), longitudes, latitudes, begin, end)


# ---------------------------------------------------------------- upload notifications


def upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored upload notifications."""
    return read_table(spark, tables_dir, "upload_events")


def newest_file_per_trigger(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """For each rebuild trigger, the file that would be published and whether tables change."""
    triggers = uploads.upload_triggers(uploads.dedup_events(upload_events(spark, tables_dir)))
    return uploads.newest_file_per_trigger(triggers, landing_listing(spark, tables_dir), folder)


def fact_rows_per_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips published by each rebuild trigger, and the fact table's size afterwards."""
    return uploads.fact_rows_per_trigger(newest_file_per_trigger(spark, tables_dir), raw_trips(spark, tables_dir))


def dimension_growth_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published load and dimension, its keys and those the load before lacked."""
    with_file = prepare_trips(salted_raw_trips(spark, tables_dir), keep=["source_file"])
    return uploads.dimension_growth_by_load(newest_file_per_trigger(spark, tables_dir), with_file, TAXI_MODEL)


def landing_notification_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects without an upload notice, and notices about objects not listed."""
    deduped = uploads.dedup_events(upload_events(spark, tables_dir))
    return uploads.landing_notification_reconciliation(landing_listing(spark, tables_dir), deduped)


def upload_delivery_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail delay between object creation and notification delivery, per bucket."""
    return uploads.delivery_latency_percentiles(uploads.dedup_events(upload_events(spark, tables_dir)))


# ---------------------------------------------------------------- publishing


def publish_star_tables(
    spark: SparkSession,
    tables_dir: str,
    namespace: str = "taxi",
    prefix: str = "t_",
    if_exists: str = "replace",
) -> DataFrame:
    """Builds the star of all trips and publishes its eight tables as ``<namespace>.<prefix><name>``."""
    star = build_star(trips(spark, tables_dir), TAXI_MODEL)
    return publish_tables(star.tables, namespace, prefix, if_exists)


def trip_record_validation(
    spark: SparkSession,
    tables_dir: str,
    clean_table: str = "trip_records_clean",
    quarantine_table: str = "trip_records_quarantine",
) -> DataFrame:
    """Checks every trip row; clean rows and quarantined rows (with reasons) go to separate tables.

    Returns both tables read back, which together are exactly the input rows.
    """
    validated = quality.validate_trips(raw_trips(spark, tables_dir))
    flagged = validated.withColumn("quarantined", F.size("reasons") > 0)
    held, clean = overwrite_split(flagged, "quarantined", quarantine_table, clean_table)
    return clean.unionByName(held)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PUBLISH_STAR_TABLES_SQL = f"SELECT 't_' || table_name AS table_name, row_count FROM ({star_counts_sql()}) s"
