"""The landing folder: which files a load may pick, which one it picks, and per-file checks.

A listing is a DataFrame ``(path, modificationTime, length)``, whether it came
from the file system (``sources.landing``) or from a stored listing table. The
loader considers only names lying directly in its folder (no subfolders), with
the case-sensitive suffix ``.csv``; the newest by modification time wins, ties
going to the smallest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timestamps import is_unparsed, parse_trip_time
from starforge.operators.lookup import (
    BROADCAST_MAX_BYTES,
    ROW_SALT,
    hot_threshold,
    lookup,
    with_row_salt,
)
from starforge.plans.quality import dealt_by_content
from starforge.plans.taxi import DROPOFF, PICKUP

CSV_SUFFIX = ".csv"
LATE_AFTER_DAYS = 31


class NoCandidateError(ValueError):
    """The landing folder holds no file the loader may pick."""


def directly_in(path: F.Column, folder: str) -> F.Column:
    """True for paths inside ``folder`` with no further ``/`` (no subfolders)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & (rest != "") & (F.instr(rest, "/") == 0)


def list_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Objects lying directly in ``folder``, whatever their name or size."""
    return listing.where(directly_in(F.col("path"), folder))


def csv_candidates(listing: DataFrame, folder: str, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Files the loader may pick: directly in ``folder``, name ending in ``suffix`` (case-sensitive)."""
    return list_folder(listing, folder).where(F.col("path").endswith(suffix))


def newest_first() -> list:
    """Order of preference: newest modification time, then smallest path."""
    return [F.col("modificationTime").desc(), F.col("path").asc()]


def latest_file(listing: DataFrame, folder: str) -> DataFrame:
    """The one file the loader picks, as a one-row DataFrame; an error if there is none.

    ``orderBy(...).limit(1)`` plans as a top-1 per partition merged once.
    """
    top = csv_candidates(listing, folder).orderBy(*newest_first()).limit(1)
    if top.first() is None:
        raise NoCandidateError(f"no '{CSV_SUFFIX}' file directly in {folder}")
    return top


def latest_path(listing: DataFrame, folder: str) -> str:
    """Path of the file the loader picks (a single value brought to the driver)."""
    return latest_file(listing, folder).first()["path"]


def attach_file(
    trips: DataFrame, files: DataFrame, broadcast_max_bytes: int = BROADCAST_MAX_BYTES, value: str = "modificationTime"
) -> DataFrame:
    """Trip rows with ``_file_path`` and ``_file_time`` (the file's modificationTime, or ``value``), via a skew-aware lookup.

    The listing is broadcast when its exact row count allows; otherwise files
    holding many rows are resolved by broadcast and the rest shuffle-joined.
    """
    files = files.select("path", value)
    size = files.agg(F.count(F.lit(1)).alias("rows"), F.ceil(F.avg(F.octet_length("path"))).alias("path_bytes")).first()

    def hot() -> DataFrame:
        counts = trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
        total = trips.count()
        frequent = counts.where(F.col("_n") >= hot_threshold(total)).select(F.col("source_file").alias("path"))
        return files.join(F.broadcast(frequent), "path", "left_semi")

    salted = trips if ROW_SALT in trips.columns else with_row_salt(trips)
    return lookup(
        salted,
        files,
        ["source_file"],
        ["path"],
        {value: "_file_time", "path": "_file_path"},
        table_rows=size["rows"],
        hot=hot,
        broadcast_max_bytes=broadcast_max_bytes,
        string_bytes=int(size["path_bytes"] or 0),
        name="file",
    )


def late_trip_records(
    raw_trips: DataFrame, files: DataFrame, days: int = LATE_AFTER_DAYS, broadcast_max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Per file, trips picked up more than ``days`` x 24 hours before the file was written."""
    keep = [c for c in ("source_file", PICKUP, ROW_SALT) if c in raw_trips.columns]
    t = attach_file(raw_trips.select(*keep), files, broadcast_max_bytes)
    t = t.where(F.col("_file_path").isNotNull())
    pick = parse_trip_time(PICKUP)
    late = pick < (F.col("_file_time") - F.expr(f"INTERVAL {days * 24} HOURS"))
    return (
        t.groupBy(F.col("_file_path").alias("path"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, F.lit(1))).alias("late_rows"),
            F.min(F.when(late, pick)).alias("earliest_pickup"),
        )
        .where(F.col("late_rows") > 0)
    )


def impossible_trip_times(
    raw_trips: DataFrame, files: DataFrame, broadcast_max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Per file, trips whose pickup or dropoff lies after the file was written."""
    keep = [c for c in ("source_file", PICKUP, DROPOFF, ROW_SALT) if c in raw_trips.columns]
    t = attach_file(raw_trips.select(*keep), files, broadcast_max_bytes)
    t = t.where(F.col("_file_path").isNotNull())
    pick, drop = parse_trip_time(PICKUP), parse_trip_time(DROPOFF)
    mtime = F.col("_file_time")
    pick_bad, drop_bad = pick > mtime, drop > mtime
    offending = F.greatest(F.when(pick_bad, pick), F.when(drop_bad, drop))
    return (
        t.where(F.coalesce(pick_bad, F.lit(False)) | F.coalesce(drop_bad, F.lit(False)))
        .groupBy(F.col("_file_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("impossible_rows"), F.max(offending).alias("latest_time"))
    )


def per_file_load_summary(raw_trips: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: rows, repeated rows, unparsable pickups and pickup time range.

    Rows are first grouped by all their columns, then per file; the result is one row per file, joined to the listing.
    """
    cols = raw_trips.columns
    distinct_rows = dealt_by_content(raw_trips).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    pick = parse_trip_time(PICKUP)
    copies = F.col("_copies")
    per_file = distinct_rows.groupBy(F.col("source_file").alias("path")).agg(
        F.sum(copies).cast("long").alias("rows"),
        F.sum(copies - 1).cast("long").alias("repeated_rows"),
        F.sum(F.when(is_unparsed(F.col(PICKUP)), copies).otherwise(0)).cast("long").alias("bad_pickup"),
        F.min(pick).alias("first_pickup"),
        F.max(pick).alias("last_pickup"),
    )
    zero = F.lit(0).cast("long")
    return files.select("path", "modificationTime", "length").join(per_file, "path", "left").select(
        "path",
        "modificationTime",
        "length",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("repeated_rows", zero).alias("repeated_rows"),
        F.coalesce("bad_pickup", zero).alias("bad_pickup"),
        "first_pickup",
        "last_pickup",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The landing folder of the stored listing is file:/data/landing/input/.

_IN_FOLDER_SQL = (
    "starts_with(path, 'file:/data/landing/input/') AND length(path) > length('file:/data/landing/input/') "
    "AND strpos(substr(path, length('file:/data/landing/input/') + 1), '/') = 0"
)
_CANDIDATE_SQL = f"{_IN_FOLDER_SQL} AND ends_with(path, '.csv')"

LIST_LANDING_FILES_SQL = f"SELECT path, modificationTime, length FROM landing_files WHERE {_IN_FOLDER_SQL}"

CSV_LANDING_CANDIDATES_SQL = f"SELECT path, modificationTime, length FROM landing_files WHERE {_CANDIDATE_SQL}"

LATEST_LANDING_FILE_SQL = f"""
SELECT path, modificationTime, length FROM landing_files WHERE {_CANDIDATE_SQL}
ORDER BY modificationTime DESC, path LIMIT 1
"""

LATEST_FILE_TRIPS_SQL = f"""
SELECT * EXCLUDE (source_file) FROM trip_records
WHERE source_file = (SELECT path FROM ({LATEST_LANDING_FILE_SQL}) l)
"""


def _parsed(col: str) -> str:
    from starforge.plans.taxi import _parse_sql

    return _parse_sql(col)


PER_FILE_LOAD_SUMMARY_SQL = f"""
WITH d AS (SELECT *, COUNT(*) AS copies FROM trip_records GROUP BY ALL),
     f AS (SELECT source_file, SUM(copies) AS rows, SUM(copies - 1) AS repeated_rows,
                  SUM(CASE WHEN tpep_pickup_datetime IS NOT NULL AND ({_parsed('tpep_pickup_datetime')}) IS NULL THEN copies ELSE 0 END) AS bad_pickup,
                  MIN({_parsed('tpep_pickup_datetime')}) AS first_pickup, MAX({_parsed('tpep_pickup_datetime')}) AS last_pickup
           FROM d GROUP BY source_file)
SELECT l.path, l.modificationTime, l.length, CAST(COALESCE(f.rows, 0) AS BIGINT) AS rows,
       CAST(COALESCE(f.repeated_rows, 0) AS BIGINT) AS repeated_rows, CAST(COALESCE(f.bad_pickup, 0) AS BIGINT) AS bad_pickup,
       f.first_pickup, f.last_pickup
FROM landing_files l LEFT JOIN f ON f.source_file = l.path
"""

LATE_TRIP_RECORDS_SQL = f"""
WITH t AS (SELECT l.path, l.modificationTime AS mtime, {_parsed('tpep_pickup_datetime')} AS pick
           FROM trip_records r JOIN landing_files l ON r.source_file = l.path)
SELECT path, COUNT(*) AS rows, COUNT(CASE WHEN pick < mtime - INTERVAL 744 HOUR THEN 1 END) AS late_rows,
       MIN(CASE WHEN pick < mtime - INTERVAL 744 HOUR THEN pick END) AS earliest_pickup
FROM t GROUP BY path HAVING COUNT(CASE WHEN pick < mtime - INTERVAL 744 HOUR THEN 1 END) > 0
"""

IMPOSSIBLE_TRIP_TIMES_SQL = f"""
WITH t AS (SELECT l.path, l.modificationTime AS mtime, {_parsed('tpep_pickup_datetime')} AS pick,
                  {_parsed('tpep_dropoff_datetime')} AS drop_
           FROM trip_records r JOIN landing_files l ON r.source_file = l.path)
SELECT path, COUNT(*) AS impossible_rows,
       MAX(greatest(CASE WHEN pick > mtime THEN pick END, CASE WHEN drop_ > mtime THEN drop_ END)) AS latest_time
FROM t WHERE pick > mtime OR drop_ > mtime GROUP BY path
"""
