"""Storage notifications: deduplication, rebuild triggers and reconciliation with the listing.

Notifications are delivered at least once: the same ``event_id`` can arrive
several times (with a later ``delivered_at``), and whole rows can be logged
twice. An event is one ``event_id``; its first delivery is the earliest
``delivered_at``. An object's path is ``file:/data/<bucket>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.operators.asof import asof_last
from starforge.plans.landing import attach_file, csv_candidates
from starforge.plans.model import StarModel
from starforge.plans.quality import natural_keys
from starforge.plans.taxi import STAR_KEYS, PARSED_TRIPS_SQL
from starforge.session import materialize

EVENT_COLUMNS = ("event_id", "bucket", "name", "event_type", "generation", "size", "time_created", "delivered_at")
FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"
STORAGE_ROOT = "file:/data/"
LANDING_BUCKET = "landing"
INPUT_PREFIX = "input/"


def object_path(bucket: F.Column | str = "bucket", name: F.Column | str = "name", root: str = STORAGE_ROOT) -> F.Column:
    bucket = F.col(bucket) if isinstance(bucket, str) else bucket
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(root), bucket, F.lit("/"), name)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest delivery, other columns as delivered.

    A grouped aggregate (partial aggregation collapses redeliveries before the
    shuffle); ``min_by`` takes every column from the earliest delivery.
    """
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id",)]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col("delivered_at"))
    return events.groupBy("event_id").agg(first.alias("_e")).select("event_id", *[f"_e.{c}" for c in rest])


def is_trigger(bucket: str = LANDING_BUCKET, prefix: str = INPUT_PREFIX, suffix: str = ".csv") -> F.Column:
    """Events that start a rebuild: an upload finished for a CSV directly under the input folder."""
    name = F.col("name")
    rest = F.substring(name, len(prefix) + 1, 1 << 30)
    return (
        (F.col("event_type") == FINALIZE)
        & (F.col("bucket") == bucket)
        & name.startswith(prefix)
        & (rest != "")
        & (F.instr(rest, "/") == 0)
        & name.endswith(suffix)
    )


def upload_triggers(deduped: DataFrame) -> DataFrame:
    """Rebuild triggers among deduplicated events: event_id, path, generation, delivered_at."""
    return deduped.where(is_trigger()).select("event_id", object_path().alias("path"), "generation", "delivered_at")


def newest_file_per_trigger(triggers: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """For each trigger: the newest candidate file not modified after it, and whether tables change.

    Triggers and candidate files form one timeline; a candidate counts for a
    trigger when its modificationTime is not after the trigger's delivered_at.
    Along the timeline the best candidate so far is simply the last one in
    (time, then path descending) order, so this is an as-of lookup. The tables
    change when the chosen file differs from the one chosen at the previous
    trigger (the chosen file only ever moves forward).
    """
    files = csv_candidates(listing, folder)
    ident = F.struct(F.col("path"), F.col("modificationTime"), F.col("length"))
    points = files.select(
        F.col("modificationTime").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("path").alias("_tie"),
        F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
        ident.alias("_ident"),
    )
    events = triggers.select(
        F.col("delivered_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_tie"),
        "event_id",
        "delivered_at",
        F.lit(None).cast(points.schema["_ident"].dataType).alias("_ident"),
    )
    timeline = points.unionByName(events)
    order = [F.col("_t").asc(), F.col("_kind").asc(), F.col("_tie").desc(), F.col("event_id").asc()]
    looked = asof_last(timeline, order, F.col("_kind") == 0, F.col("_ident"))
    chosen = F.col("asof_point")
    changed = chosen.isNotNull() & ~chosen.eqNullSafe(F.col("asof_previous"))
    return looked.select(
        "event_id",
        "delivered_at",
        chosen["path"].alias("chosen_path"),
        changed.alias("rebuild"),
    )


def landing_notification_reconciliation(listing: DataFrame, deduped: DataFrame) -> DataFrame:
    """Paths listed without an upload notice, and notices about objects not listed.

    Per path: listed or not, and its finalize, delete and other events (``deduped`` has one row per event).
    Returned only where the path is not listed or never had a finalize event.
    """
    per_path = deduped.groupBy(object_path().alias("path")).agg(
        F.count(F.when(F.col("event_type") == FINALIZE, F.col("event_id"))).alias("finalize_events"),
        F.count(F.when(F.col("event_type") == DELETE, F.col("event_id"))).alias("delete_events"),
        F.count(
            F.when(~F.col("event_type").isin(FINALIZE, DELETE), F.col("event_id"))
        ).alias("other_events"),
    )
    listed = listing.select("path", F.lit(True).alias("_listed"))
    zero = F.lit(0).cast("long")
    joined = listed.join(per_path, "path", "full_outer").select(
        "path",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        F.coalesce("finalize_events", zero).alias("finalize_events"),
        F.coalesce("delete_events", zero).alias("delete_events"),
        F.coalesce("other_events", zero).alias("other_events"),
    )
    return joined.where(~F.col("listed") | (F.col("finalize_events") == 0))


def delivery_latency_percentiles(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail delay (seconds) between object creation and notification, per bucket."""
    delay = F.timestamp_diff("MICROSECOND", "time_created", "delivered_at") / F.lit(1_000_000.0)
    pct = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return deduped.groupBy("bucket").agg(F.count(F.lit(1)).alias("events"), pct.alias("_p")).select(
        "bucket",
        "events",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p95"),
        F.col("_p")[2].alias("p99"),
    )


def fact_rows_per_trigger(choices: DataFrame, trips: DataFrame) -> DataFrame:
    """What each trigger published and how large the fact table was then.

    ``choices`` comes from :func:`newest_file_per_trigger`. The chosen file only moves
    forward, and a trigger that rebuilds nothing chose the file that is published, so the
    fact table after any trigger holds the trips of its chosen file.
    """
    sizes = trips.groupBy(F.col("source_file").alias("chosen_path")).agg(F.count(F.lit(1)).alias("trips"))
    rows = F.when(F.col("chosen_path").isNotNull(), F.coalesce("trips", F.lit(0)))
    return choices.join(sizes, "chosen_path", "left").select(
        "event_id",
        "delivered_at",
        F.col("chosen_path").alias("source_path"),
        "rebuild",
        F.when(F.col("rebuild"), rows).otherwise(F.lit(0)).cast("long").alias("published_trips"),
        rows.cast("long").alias("fact_rows"),
    )


def dimension_growth_by_load(choices: DataFrame, trips: DataFrame, model: StarModel) -> DataFrame:
    """Keys of every dimension per published load, and how many the load just before lacked.

    ``trips`` are prepared trips with source_file and a row salt. All keys of a trip are
    taken in one scan and counted once per load before the shuffle. A key's loads in
    order show its runs: it is new wherever the load before is not the preceding one.
    """
    in_order = W.orderBy("delivered_at", "event_id")  # one row per published file
    loads = choices.where("rebuild").withColumn("load", F.row_number().over(in_order)).withColumnRenamed("chosen_path", "path")
    loads = materialize(loads, "loads")
    placed = attach_file(trips, loads, value="load").where("_file_path is not null")
    keys = placed.select(F.col("_file_time").alias("load"), F.explode(natural_keys(placed, model)).alias("key")).select("load", "key.*").distinct()
    before = F.lag("load").over(W.partitionBy("table_name", "natural_key").orderBy("load"))
    new = F.coalesce(before, F.lit(-1)) != F.col("load") - 1
    counted = keys.withColumn("new", new).groupBy("load", "table_name").agg(F.count(F.lit(1)).alias("keys"), F.count_if("new").alias("new_keys"))
    every = loads.withColumn("table_name", F.explode(F.array(*[F.lit(d.name) for d in model.dimensions])))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(counted, ["load", "table_name"], "left").select(
        "event_id", "delivered_at", F.col("path").alias("source_path"), "table_name", none("keys"), none("new_keys")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

UPLOAD_EVENT_DEDUP_SQL = """
SELECT event_id, arg_min(bucket, delivered_at) AS bucket, arg_min(name, delivered_at) AS name,
       arg_min(event_type, delivered_at) AS event_type, arg_min(generation, delivered_at) AS generation,
       arg_min(size, delivered_at) AS size, arg_min(time_created, delivered_at) AS time_created,
       MIN(delivered_at) AS delivered_at
FROM upload_events GROUP BY event_id
"""

UPLOAD_TRIGGERS_SQL = f"""
SELECT event_id, 'file:/data/' || bucket || '/' || name AS path, generation, delivered_at
FROM ({UPLOAD_EVENT_DEDUP_SQL}) e
WHERE event_type = 'OBJECT_FINALIZE' AND bucket = 'landing' AND starts_with(name, 'input/')
  AND length(name) > 6 AND strpos(substr(name, 7), '/') = 0 AND ends_with(name, '.csv')
"""

NEWEST_FILE_PER_TRIGGER_SQL = f"""
WITH tr AS ({UPLOAD_TRIGGERS_SQL}),
     c AS (SELECT * FROM landing_files
           WHERE starts_with(path, 'file:/data/landing/input/') AND length(path) > 25
             AND strpos(substr(path, 26), '/') = 0 AND ends_with(path, '.csv')),
     ch AS (SELECT tr.event_id, tr.delivered_at,
                   (SELECT struct_pack(path := c.path, mt := c.modificationTime, len := c.length) FROM c
                    WHERE c.modificationTime <= tr.delivered_at ORDER BY c.modificationTime DESC, c.path LIMIT 1) AS pick
            FROM tr)
SELECT event_id, delivered_at, pick.path AS chosen_path,
       COALESCE(pick IS NOT NULL AND pick IS DISTINCT FROM lag(pick) OVER (ORDER BY delivered_at, event_id), FALSE) AS rebuild
FROM ch
"""

LANDING_NOTIFICATION_RECONCILIATION_SQL = f"""
WITH e AS (SELECT 'file:/data/' || bucket || '/' || name AS path, event_id, event_type FROM ({UPLOAD_EVENT_DEDUP_SQL}) d),
     p AS (SELECT path, COUNT(DISTINCT CASE WHEN event_type = 'OBJECT_FINALIZE' THEN event_id END) AS finalize_events,
                  COUNT(DISTINCT CASE WHEN event_type = 'OBJECT_DELETE' THEN event_id END) AS delete_events,
                  COUNT(DISTINCT CASE WHEN event_type NOT IN ('OBJECT_FINALIZE', 'OBJECT_DELETE') THEN event_id END) AS other_events
           FROM e GROUP BY path),
     j AS (SELECT COALESCE(l.path, p.path) AS path, l.path IS NOT NULL AS listed,
                  CAST(COALESCE(p.finalize_events, 0) AS BIGINT) AS finalize_events,
                  CAST(COALESCE(p.delete_events, 0) AS BIGINT) AS delete_events,
                  CAST(COALESCE(p.other_events, 0) AS BIGINT) AS other_events
           FROM landing_files l FULL OUTER JOIN p ON l.path = p.path)
SELECT * FROM j WHERE NOT listed OR finalize_events = 0
"""

FACT_ROWS_PER_TRIGGER_SQL = f"""
WITH n AS (SELECT source_file, COUNT(*) AS trips FROM trip_records GROUP BY source_file)
SELECT event_id, delivered_at, chosen_path AS source_path, rebuild,
       CAST(CASE WHEN rebuild THEN COALESCE(trips, 0) ELSE 0 END AS BIGINT) AS published_trips,
       CAST(CASE WHEN chosen_path IS NOT NULL THEN COALESCE(trips, 0) END AS BIGINT) AS fact_rows
FROM ({NEWEST_FILE_PER_TRIGGER_SQL}) c LEFT JOIN n ON source_file = chosen_path
"""


def _growth_sql(name: str, keys: str) -> str:
    key = f"row({keys})"
    return f"""
SELECT l.event_id, l.delivered_at, l.chosen_path AS source_path, '{name}' AS table_name,
       (SELECT COUNT(DISTINCT {key}) FROM p WHERE source_file = l.chosen_path) AS keys,
       (SELECT COUNT(DISTINCT {key}) FROM p WHERE source_file = l.chosen_path AND CAST({key} AS VARCHAR) NOT IN
           (SELECT CAST({key} AS VARCHAR) FROM p WHERE source_file = l.before)) AS new_keys
FROM l"""


DIMENSION_GROWTH_BY_LOAD_SQL = f"""
WITH p AS MATERIALIZED ({PARSED_TRIPS_SQL}),
     l AS MATERIALIZED (SELECT *, COALESCE(lag(chosen_path) OVER (ORDER BY delivered_at, event_id), '') AS before
                        FROM ({NEWEST_FILE_PER_TRIGGER_SQL}) c WHERE rebuild)
""" + " UNION ALL ".join(_growth_sql(name, keys) for name, (keys, _) in STAR_KEYS.items())
