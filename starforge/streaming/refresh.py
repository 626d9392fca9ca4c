"""Rebuild the published star and its master table when a new CSV has landed.

``refresh_on_folder_change`` looks at the folder alone; ``refresh_on_upload`` waits for
upload notifications. For the latter, a Structured Streaming query drains new notifications into a trigger log
(deduplicated, exactly once per checkpoint). The tables always hold the rows of
one file: the newest CSV directly in the landing folder whose modification time
is not after the latest trigger. Listing the folder again on every run, and
bounding it by the trigger time, means a replayed or late notification about an
older file can never roll the tables back.

The identity ``(path, modificationTime, length)`` of the last published file is
kept in the state folder, so a run with nothing new changes nothing, and a file
uploaded again under the same name (new time or size) does rebuild. Triggers
drained in one run are coalesced: only the last one's choice would stay
visible, so the star is built once per run at most.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.plans.landing import NoCandidateError, csv_candidates, newest_first
from starforge.plans.model import StarModel
from starforge.plans.pipeline import MASTER_TABLE, load_file, refresh_master_table
from starforge.plans.taxi import TAXI_MODEL
from starforge.plans.uploads import dedup_events
from starforge.sinks.tables import quoted
from starforge.sources.landing import full_path, list_files
from starforge.streaming.uploads import read_notifications, run_to_parquet, trigger_stream

IDENTITY_SCHEMA = "path string, modificationTime timestamp_ntz, length long, published_at_ms long"


def _last_published(spark: SparkSession, state_dir: str):
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/published")
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return None
    records = spark.read.schema(IDENTITY_SCHEMA).parquet(f"{state_dir}/published/*")
    return records.orderBy(F.col("published_at_ms").desc()).first()


def _record_published(spark: SparkSession, state_dir: str, chosen) -> None:
    now = int(time.time() * 1000)
    row = [(chosen["path"], chosen["modificationTime"], chosen["length"], now)]
    spark.createDataFrame(row, IDENTITY_SCHEMA).coalesce(1).write.parquet(
        f"{state_dir}/published/{now:013d}-{uuid.uuid4().hex}"
    )


def refresh_on_upload(
    spark: SparkSession,
    notifications_dir: str,
    notification_schema: StructType,
    folder: str,
    namespace: str,
    state_dir: str,
    prefix: str = "",
    model: StarModel = TAXI_MODEL,
) -> DataFrame:
    """Drain new notifications and republish the star if the newest landing file changed.

    The master table is rebuilt with it. Returns one row per star table: table_name, row_count, source_path.
    """
    stream = trigger_stream(read_notifications(spark, notifications_dir, notification_schema))
    log = dedup_events(run_to_parquet(stream, f"{state_dir}/triggers", f"{state_dir}/checkpoint"))
    latest_trigger = log.agg(F.max("delivered_at")).first()[0]
    if latest_trigger is not None:
        listing = list_files(spark, folder, "*.csv").where(F.col("modificationTime") <= F.lit(latest_trigger))
        # A file overwritten since the last notice has a notice of its own to come.
        if not csv_candidates(listing, full_path(spark, folder)).isEmpty():
            _publish_newest(spark, listing, folder, namespace, state_dir, prefix, model)

    last = _last_published(spark, state_dir)
    if last is None:
        return spark.createDataFrame([], "table_name string, row_count long, source_path string")
    return _stored_counts(spark, model.table_names, namespace, prefix).withColumn("source_path", F.lit(last["path"]))


def refresh_on_folder_change(
    spark: SparkSession,
    folder: str,
    namespace: str,
    state_dir: str,
    prefix: str = "",
    model: StarModel = TAXI_MODEL,
) -> DataFrame:
    """Republish the star and the master table if the newest CSV in ``folder`` is not the one published last.

    Needs no notifications: call it as often as the tables should be checked.
    Returns one row per stored table: table_name, row_count, source_path and rebuilt
    (whether this call published). A folder without any CSV file is an error.
    """
    rebuilt = _publish_newest(spark, list_files(spark, folder, "*.csv"), folder, namespace, state_dir, prefix, model)
    source = _last_published(spark, state_dir)["path"]
    counts = _stored_counts(spark, (*model.table_names, MASTER_TABLE), namespace, prefix)
    return counts.withColumns({"source_path": F.lit(source), "rebuilt": F.lit(rebuilt)})


def _publish_newest(spark, listing, folder, namespace, state_dir, prefix, model) -> bool:
    """Publish the newest listed CSV unless it is the published one; true if it did."""
    chosen = csv_candidates(listing, full_path(spark, folder)).orderBy(*newest_first()).limit(1).first()
    last = _last_published(spark, state_dir)
    if chosen is None:
        if last is None:
            raise NoCandidateError(f"no '.csv' file directly in {folder}")
        return False
    if last is not None and all(chosen[c] == last[c] for c in ("path", "modificationTime", "length")):
        return False
    load_file(spark, chosen["path"], namespace, prefix, "replace", model)
    refresh_master_table(spark, namespace, prefix, model)
    _record_published(spark, state_dir, chosen)
    return True


def _stored_counts(spark: SparkSession, names, namespace: str, prefix: str) -> DataFrame:
    counts = [(name, spark.table(quoted(f"{namespace}.{prefix}{name}")).count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count long")
