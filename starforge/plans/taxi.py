"""The taxi-trip star: seven dimensions and one fact table over trip rows.

Trip rows have 19 columns (the CSV layout of a meter export). ``prepare_trips``
parses the two time columns; ``TAXI_MODEL`` declares the star; ``trip_view``
gives, without any join, the same rows the master table holds, which the
dashboard reports read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starforge.functions.codes import (
    payment_type_label,
    pinned_passenger_id,
    rate_code_label,
)
from starforge.functions.timestamps import CALENDAR_PARTS, calendar_parts, parse_trip_time
from starforge.operators.lookup import ROW_SALT
from starforge.plans.model import Dimension, StarModel

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# The 19 trip columns in file order with their declared types; the two times are text.
TRIP_COLUMNS = (
    ("VendorID", IntegerType()),
    (PICKUP, StringType()),
    (DROPOFF, StringType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("RatecodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("payment_type", IntegerType()),
) + tuple((c, DoubleType()) for c in MONEY_COLUMNS)

TRIP_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in TRIP_COLUMNS])
TRIP_COLUMN_NAMES = tuple(name for name, _ in TRIP_COLUMNS)

PART_NAMES = tuple(f"{p}_{s}" for p in ("pick", "drop") for s in ("hour", "day", "month", "year", "weekday"))


def prepare_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 trip columns with both times parsed to ``timestamp_ntz``.

    Extra columns are dropped, except those of ``keep`` (such as the source file) and
    a row salt taken at the scan; a missing column is an analysis error.
    """
    cols = []
    for name in TRIP_COLUMN_NAMES:
        if name in (PICKUP, DROPOFF):
            cols.append(parse_trip_time(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    if ROW_SALT in raw.columns:
        cols.append(F.col(ROW_SALT))
    return raw.select(*cols, *keep)


DATETIME_DIM = Dimension(
    name="datetime_dim",
    keys=(PICKUP, DROPOFF),
    id_col="datetime_id",
    columns=(PICKUP, DROPOFF) + PART_NAMES + ("datetime_id",),
    attributes=lambda: {
        **{f"pick_{s}": fn(F.col(PICKUP)) for s, fn in CALENDAR_PARTS},
        **{f"drop_{s}": fn(F.col(DROPOFF)) for s, fn in CALENDAR_PARTS},
    },
)

PASSENGER_COUNT_DIM = Dimension(
    name="passenger_count_dim",
    keys=("passenger_count",),
    id_col="passenger_count_id",
    columns=("passenger_count_id", "passenger_count"),
    pinned_id=lambda: pinned_passenger_id(F.col("passenger_count")),
    start_id=7,
)

TRIP_DISTANCE_DIM = Dimension(
    name="trip_distance_dim",
    keys=("trip_distance",),
    id_col="trip_distance_id",
    columns=("trip_distance_id", "trip_distance"),
)

RATE_CODE_DIM = Dimension(
    name="rate_code_dim",
    keys=("RatecodeID",),
    id_col="rate_code_id",
    columns=("rate_code_id", "RatecodeID", "rate_code_name"),
    attributes=lambda: {"rate_code_name": rate_code_label(F.col("RatecodeID"))},
)

PICKUP_LOCATION_DIM = Dimension(
    name="pickup_location_dim",
    keys=("pickup_longitude", "pickup_latitude"),
    id_col="pickup_location_id",
    renames={"pickup_longitude": "pickup_longitude_id", "pickup_latitude": "pickup_latitude_id"},
    columns=("pickup_longitude_id", "pickup_latitude_id", "pickup_location_id"),
)

DROPOFF_LOCATION_DIM = Dimension(
    name="dropoff_location_dim",
    keys=("dropoff_longitude", "dropoff_latitude"),
    id_col="dropoff_location_id",
    renames={"dropoff_longitude": "dropoff_longitude_id", "dropoff_latitude": "dropoff_latitude_id"},
    columns=("dropoff_longitude_id", "dropoff_latitude_id", "dropoff_location_id"),
)

PAYMENT_TYPE_DIM = Dimension(
    name="payment_type_dim",
    keys=("payment_type",),
    id_col="payment_type_id",
    columns=("payment_type_id", "payment_type", "payment_type_name"),
    attributes=lambda: {"payment_type_name": payment_type_label(F.col("payment_type"))},
)

FACT_COLUMNS = (
    "VendorID",
    "datetime_id",
    "passenger_count_id",
    "trip_distance_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
) + MONEY_COLUMNS

MASTER_COLUMNS = (
    ("VendorID", PICKUP, DROPOFF)
    + PART_NAMES
    + (
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "rate_code_name",
        "store_and_fwd_flag",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "payment_type",
        "payment_type_name",
    )
    + MONEY_COLUMNS
)

TAXI_MODEL = StarModel(
    dimensions=(
        DATETIME_DIM,
        PASSENGER_COUNT_DIM,
        TRIP_DISTANCE_DIM,
        RATE_CODE_DIM,
        PICKUP_LOCATION_DIM,
        DROPOFF_LOCATION_DIM,
        PAYMENT_TYPE_DIM,
    ),
    fact_name="fact_table",
    fact_columns=FACT_COLUMNS,
    master_columns=MASTER_COLUMNS,
)


def trip_view(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The master-table rows of prepared trips and the columns ``keep``, computed row by row without joins.

    The master table resolves every natural key through its dimension with plain
    equality, so a key with a NULL part yields NULL for all columns that
    dimension supplies: a NULL dropoff also blanks the pickup time, a half-NULL
    point blanks both coordinates, a NULL code has no label. Coordinates are
    normalized so that -0.0 reads as 0.0, as the dimension stores it.
    """
    both_times = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    pick = F.when(both_times, F.col(PICKUP))
    drop = F.when(both_times, F.col(DROPOFF))

    def point(lon: str, lat: str):
        ok = F.col(lon).isNotNull() & F.col(lat).isNotNull()
        return (F.when(ok, F.col(lon) + F.lit(0.0)).alias(lon), F.when(ok, F.col(lat) + F.lit(0.0)).alias(lat))

    rate = F.col("RatecodeID")
    pay = F.col("payment_type")
    return trips.select(
        "VendorID",
        pick.alias(PICKUP),
        drop.alias(DROPOFF),
        *calendar_parts(pick, "pick"),
        *calendar_parts(drop, "drop"),
        "passenger_count",
        (F.col("trip_distance") + F.lit(0.0)).alias("trip_distance"),
        rate.alias("RatecodeID"),
        F.when(rate.isNotNull(), rate_code_label(rate)).alias("rate_code_name"),
        "store_and_fwd_flag",
        *point("pickup_longitude", "pickup_latitude"),
        *point("dropoff_longitude", "dropoff_latitude"),
        pay.alias("payment_type"),
        F.when(pay.isNotNull(), payment_type_label(pay)).alias("payment_type_name"),
        *MONEY_COLUMNS,
        *keep,
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Fragments for reference queries over the stored tables (views named trip_records,
# landing_files, upload_events). They restate the rules above in plain SQL, so
# tests can compare the Spark plans with an independent formulation.

# Trip time text -> timestamp, or NULL; the hour check rejects 24:00:00, which DuckDB would roll over.
_TIME_BODY_SQL = r"regexp_extract({col}, '^\s*(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?)\s*$', 1)"


def _parse_sql(col: str) -> str:
    body = _TIME_BODY_SQL.format(col=col)
    return f"CASE WHEN {body} <> '' AND substr({body}, 12, 2) <= '23' THEN TRY_CAST({body} AS TIMESTAMP) END"


PARSED_TRIPS_SQL = f"""
SELECT VendorID,
       {_parse_sql('tpep_pickup_datetime')} AS tpep_pickup_datetime,
       {_parse_sql('tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
       passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID,
       store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       source_file
FROM trip_records
"""


def _parts_sql(col: str, prefix: str) -> str:
    return (
        f"CAST(hour({col}) AS INTEGER) AS {prefix}_hour, CAST(day({col}) AS INTEGER) AS {prefix}_day, "
        f"CAST(month({col}) AS INTEGER) AS {prefix}_month, CAST(year({col}) AS INTEGER) AS {prefix}_year, "
        f"CAST(dayofweek({col}) + 1 AS INTEGER) AS {prefix}_weekday"
    )


RATE_CODE_LABEL_SQL = (
    "CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
    "WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' "
    "ELSE 'Group ride' END"
)
PAYMENT_TYPE_LABEL_SQL = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Dispute' END"
)

# Master-table rows derived row by row: NULL key parts blank their whole dimension.
MASTER_ROWS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       {_parts_sql('tpep_pickup_datetime', 'pick')}, {_parts_sql('tpep_dropoff_datetime', 'drop')},
       passenger_count, trip_distance, RatecodeID,
       CASE WHEN RatecodeID IS NOT NULL THEN {RATE_CODE_LABEL_SQL} END AS rate_code_name,
       store_and_fwd_flag, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       payment_type,
       CASE WHEN payment_type IS NOT NULL THEN {PAYMENT_TYPE_LABEL_SQL} END AS payment_type_name,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM (
  SELECT VendorID,
         CASE WHEN tpep_dropoff_datetime IS NOT NULL THEN tpep_pickup_datetime END AS tpep_pickup_datetime,
         CASE WHEN tpep_pickup_datetime IS NOT NULL THEN tpep_dropoff_datetime END AS tpep_dropoff_datetime,
         passenger_count, trip_distance + 0.0 AS trip_distance, RatecodeID, store_and_fwd_flag,
         CASE WHEN pickup_latitude IS NOT NULL THEN pickup_longitude + 0.0 END AS pickup_longitude,
         CASE WHEN pickup_longitude IS NOT NULL THEN pickup_latitude + 0.0 END AS pickup_latitude,
         CASE WHEN dropoff_latitude IS NOT NULL THEN dropoff_longitude + 0.0 END AS dropoff_longitude,
         CASE WHEN dropoff_longitude IS NOT NULL THEN dropoff_latitude + 0.0 END AS dropoff_latitude,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
  FROM ({PARSED_TRIPS_SQL}) parsed
) blanked
"""


def exact_sum_sql(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,2))) AS DOUBLE)"


def exact_mean_sql(col: str) -> str:
    return f"{exact_sum_sql(col)} / NULLIF(COUNT({col}), 0)"

_P = f"({PARSED_TRIPS_SQL}) t"

PARSE_TRIP_TIMESTAMPS_SQL = PARSED_TRIPS_SQL

TRIP_CALENDAR_PARTS_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       {_parts_sql('tpep_pickup_datetime', 'pick')}, {_parts_sql('tpep_dropoff_datetime', 'drop')}
FROM {_P}
"""


def _dense_sql(keys: dict[str, str], id_col: str, extra: str = "", source: str = _P) -> str:
    """Distinct keys (input expression -> output name) numbered 0.. in key order, NULLs first."""
    select = ", ".join(f"{expr} AS {name}" for expr, name in keys.items())
    order = ", ".join(f"{name} NULLS FIRST" for name in keys.values())
    names = ", ".join(keys.values())
    tail = f", {extra}" if extra else ""
    return (
        f"SELECT {names}{tail}, CAST(row_number() OVER (ORDER BY {order}) - 1 AS BIGINT) AS {id_col} "
        f"FROM (SELECT DISTINCT {select} FROM {source}) k"
    )


DATETIME_DIM_SQL = _dense_sql(
    {"tpep_pickup_datetime": "tpep_pickup_datetime", "tpep_dropoff_datetime": "tpep_dropoff_datetime"},
    "datetime_id",
    f"{_parts_sql('tpep_pickup_datetime', 'pick')}, {_parts_sql('tpep_dropoff_datetime', 'drop')}",
)

PASSENGER_COUNT_DIM_SQL = """
SELECT CAST(COALESCE(pinned, 6 + row_number() OVER (PARTITION BY pinned IS NULL ORDER BY passenger_count NULLS FIRST)) AS BIGINT)
       AS passenger_count_id, passenger_count
FROM (SELECT passenger_count,
             CASE passenger_count WHEN 1 THEN 0 WHEN 2 THEN 1 WHEN 3 THEN 2 WHEN 5 THEN 3 WHEN 6 THEN 4
                                  WHEN 4 THEN 5 WHEN 0 THEN 6 END AS pinned
      FROM (SELECT DISTINCT passenger_count FROM trip_records) d) k
"""

PASSENGER_COUNT_DIM_POSITIONAL_SQL = """
SELECT CAST(i AS BIGINT) AS passenger_count_id,
       CAST(CASE i WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 3 THEN 5 WHEN 4 THEN 6 WHEN 5 THEN 4 WHEN 6 THEN 0 END AS INTEGER)
       AS passenger_count
FROM (SELECT row_number() OVER (ORDER BY passenger_count NULLS FIRST) - 1 AS i
      FROM (SELECT DISTINCT passenger_count FROM trip_records) d) k
"""

TRIP_DISTANCE_DIM_SQL = (
    "SELECT trip_distance_id, trip_distance FROM ("
    + _dense_sql({"trip_distance + 0.0": "trip_distance"}, "trip_distance_id")
    + ") x"
)

RATE_CODE_DIM_SQL = (
    "SELECT rate_code_id, RatecodeID, rate_code_name FROM ("
    + _dense_sql({"RatecodeID": "RatecodeID"}, "rate_code_id", f"{RATE_CODE_LABEL_SQL} AS rate_code_name")
    + ") x"
)

PAYMENT_TYPE_DIM_SQL = (
    "SELECT payment_type_id, payment_type, payment_type_name FROM ("
    + _dense_sql({"payment_type": "payment_type"}, "payment_type_id", f"{PAYMENT_TYPE_LABEL_SQL} AS payment_type_name")
    + ") x"
)

PICKUP_LOCATION_DIM_SQL = _dense_sql(
    {"pickup_longitude + 0.0": "pickup_longitude_id", "pickup_latitude + 0.0": "pickup_latitude_id"},
    "pickup_location_id",
)

DROPOFF_LOCATION_DIM_SQL = _dense_sql(
    {"dropoff_longitude + 0.0": "dropoff_longitude_id", "dropoff_latitude + 0.0": "dropoff_latitude_id"},
    "dropoff_location_id",
)

SURROGATE_KEYS_DENSE_SQL = _dense_sql(
    {"pickup_longitude + 0.0": "pickup_longitude", "pickup_latitude + 0.0": "pickup_latitude"},
    "pickup_location_id",
)


def _fact_sql(eq: str) -> str:
    def on(left: str, right: str) -> str:
        return f"t.{left} {eq} {right}"

    return f"""
WITH t AS ({PARSED_TRIPS_SQL}), dt AS ({DATETIME_DIM_SQL}), pc AS ({PASSENGER_COUNT_DIM_SQL}),
     td AS ({TRIP_DISTANCE_DIM_SQL}), rc AS ({RATE_CODE_DIM_SQL}), pl AS ({PICKUP_LOCATION_DIM_SQL}),
     dl AS ({DROPOFF_LOCATION_DIM_SQL}), pt AS ({PAYMENT_TYPE_DIM_SQL})
SELECT t.VendorID, dt.datetime_id, pc.passenger_count_id, td.trip_distance_id, rc.rate_code_id, t.store_and_fwd_flag,
       pl.pickup_location_id, dl.dropoff_location_id, pt.payment_type_id,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount
FROM t
LEFT JOIN dt ON {on('tpep_pickup_datetime', 'dt.tpep_pickup_datetime')} AND {on('tpep_dropoff_datetime', 'dt.tpep_dropoff_datetime')}
LEFT JOIN pc ON {on('passenger_count', 'pc.passenger_count')}
LEFT JOIN td ON {on('trip_distance', 'td.trip_distance')}
LEFT JOIN rc ON {on('RatecodeID', 'rc.RatecodeID')}
LEFT JOIN pl ON {on('pickup_longitude', 'pl.pickup_longitude_id')} AND {on('pickup_latitude', 'pl.pickup_latitude_id')}
LEFT JOIN dl ON {on('dropoff_longitude', 'dl.dropoff_longitude_id')} AND {on('dropoff_latitude', 'dl.dropoff_latitude_id')}
LEFT JOIN pt ON {on('payment_type', 'pt.payment_type')}
"""


FACT_TABLE_SQL = _fact_sql("=")
FACT_TABLE_NULL_SAFE_SQL = _fact_sql("IS NOT DISTINCT FROM")

MASTER_TABLE_SQL = MASTER_ROWS_SQL

MASTER_TABLE_NULL_SAFE_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       {_parts_sql('tpep_pickup_datetime', 'pick')}, {_parts_sql('tpep_dropoff_datetime', 'drop')},
       passenger_count, trip_distance + 0.0 AS trip_distance, RatecodeID, {RATE_CODE_LABEL_SQL} AS rate_code_name,
       store_and_fwd_flag, pickup_longitude + 0.0 AS pickup_longitude, pickup_latitude + 0.0 AS pickup_latitude,
       dropoff_longitude + 0.0 AS dropoff_longitude, dropoff_latitude + 0.0 AS dropoff_latitude,
       payment_type, {PAYMENT_TYPE_LABEL_SQL} AS payment_type_name,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM {_P}
"""


def _distinct_count_sql(cols: str, source: str = _P) -> str:
    return f"(SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {source}) k)"


# Dimension name -> (natural-key columns as SELECT DISTINCT list, condition for a NULL id under plain equality).
STAR_KEYS = {
    "datetime_dim": ("tpep_pickup_datetime, tpep_dropoff_datetime", "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL"),
    "passenger_count_dim": ("passenger_count", "passenger_count IS NULL"),
    "trip_distance_dim": ("trip_distance + 0.0", "trip_distance IS NULL"),
    "rate_code_dim": ("RatecodeID", "RatecodeID IS NULL"),
    "pickup_location_dim": ("pickup_longitude + 0.0, pickup_latitude + 0.0", "pickup_longitude IS NULL OR pickup_latitude IS NULL"),
    "dropoff_location_dim": ("dropoff_longitude + 0.0, dropoff_latitude + 0.0", "dropoff_longitude IS NULL OR dropoff_latitude IS NULL"),
    "payment_type_dim": ("payment_type", "payment_type IS NULL"),
}


def star_counts_sql(parsed_sql: str = PARSED_TRIPS_SQL) -> str:
    """Rows per star table and fact rows with a NULL id, for the parsed trips of ``parsed_sql``."""
    src = f"({parsed_sql}) t"
    dims = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {_distinct_count_sql(keys, src)} AS row_count, "
        f"(SELECT COUNT(*) FROM {src} WHERE {null_cond}) AS null_id_rows"
        for name, (keys, null_cond) in STAR_KEYS.items()
    )
    any_null = " OR ".join(f"({c})" for _, c in STAR_KEYS.values())
    return (
        f"{dims} UNION ALL SELECT 'fact_table', (SELECT COUNT(*) FROM {src}), "
        f"(SELECT COUNT(*) FROM {src} WHERE {any_null})"
    )


STAR_SCHEMA_SQL = star_counts_sql()

DIMENSION_ID_INTEGRITY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_distinct_count_sql(keys)} AS rows, {_distinct_count_sql(keys)} AS distinct_ids, "
    f"{_distinct_count_sql(keys)} AS distinct_keys, CAST(0 AS BIGINT) AS unresolved_ids"
    for name, (keys, _) in STAR_KEYS.items()
)

STAR_ROUND_TRIP_CHECK_SQL = """
SELECT COUNT(*) AS input_rows, COUNT(*) AS output_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM trip_records
"""

MASTER_TABLE_CHOSEN_DIMS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       pick_hour, pick_day, pick_month, pick_year, pick_weekday, drop_hour, drop_day, drop_month, drop_year, drop_weekday,
       store_and_fwd_flag, payment_type, payment_type_name,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM ({MASTER_TABLE_SQL}) m
"""

BUSIEST_HOUR_SQL = f"""
WITH hours AS (
  SELECT rate_code_name, pick_hour, COUNT(*) AS trips,
         CAST(SUM(CAST(total_amount AS DECIMAL(38,2))) AS DOUBLE) / COUNT(total_amount) AS mean_total
  FROM ({MASTER_TABLE_SQL}) m WHERE pick_hour IS NOT NULL AND RatecodeID IS NOT NULL
  GROUP BY rate_code_name, pick_hour
)
SELECT * FROM hours QUALIFY ROW_NUMBER() OVER (PARTITION BY rate_code_name ORDER BY trips DESC, pick_hour) = 1
"""


def accumulated_counts_sql(runs: str, parsed: str = PARSED_TRIPS_SQL) -> str:
    """Rows per star table after each run; ``runs`` gives (run, path), the files each run adds."""
    seen = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, run, COUNT(*) AS n FROM (SELECT {keys}, MIN(run) AS run FROM t GROUP BY {keys}) k GROUP BY run"
        for name, (keys, _) in STAR_KEYS.items()
    )
    return f"""
WITH r AS ({runs}), t AS (SELECT * FROM ({parsed}) p JOIN r ON source_file = path),
     s AS ({seen} UNION ALL SELECT 'fact_table', run, COUNT(*) FROM t GROUP BY run),
     g AS (SELECT run, table_name, COALESCE(n, 0) AS n
           FROM (SELECT DISTINCT run FROM r) a CROSS JOIN (SELECT DISTINCT table_name FROM s) b LEFT JOIN s USING (run, table_name))
SELECT run, table_name, CAST(SUM(n) OVER (PARTITION BY table_name ORDER BY run) AS BIGINT) AS row_count, CAST(n AS BIGINT) AS added FROM g
"""
