"""Refresh on upload: what changes the published star and what must not."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zoneinfo

from starforge.streaming.refresh import refresh_on_upload

from test_files_and_tables import HEADER, ROWS

EVENT_SCHEMA = (
    "event_id long, bucket string, name string, event_type string, generation long, size long, "
    "time_created timestamp_ntz, delivered_at timestamp_ntz"
)
BASE = 1_700_000_000


def _wall(spark, epoch: int) -> dt.datetime:
    tz = zoneinfo.ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    return dt.datetime.fromtimestamp(epoch, tz).replace(tzinfo=None)


def _file(folder: str, name: str, rows: list[str], epoch: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(HEADER + "\n" + "".join(r + "\n" for r in rows))
    os.utime(path, (epoch, epoch))


def _notify(spark, folder: str, batch: int, events: list[tuple]) -> None:
    # made-up upload notifications for the files written by the test
    rows = [
        (eid, "landing", f"input/{name}", "OBJECT_FINALIZE", gen, 1, _wall(spark, created), _wall(spark, delivered))
        for eid, name, gen, created, delivered in events
    ]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch{batch}"))


def test_refresh_on_upload_follows_the_newest_file(spark):
    root = tempfile.mkdtemp(prefix="run-refresh-")
    landing = os.path.join(root, "input")
    os.makedirs(landing)
    notes, state = os.path.join(root, "notes"), os.path.join(root, "state")
    folder = "file:" + landing + "/"
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema

    def run():
        out = refresh_on_upload(spark, notes + "/*", schema, folder, "refresh_ns", state).collect()
        return {r["table_name"]: r["row_count"] for r in out}, {r["source_path"] for r in out}

    _file(landing, "a.csv", ROWS[:2], BASE + 100)
    _file(landing, "b.csv", ROWS, BASE + 200)
    _notify(spark, notes, 0, [(1, "a.csv", 1, BASE + 100, BASE + 101), (2, "b.csv", 1, BASE + 200, BASE + 205)])
    counts, source = run()
    assert counts["fact_table"] == 6 and source == {folder + "b.csv"}

    assert run() == (counts, source)  # restart with nothing new: unchanged
    published = len(os.listdir(os.path.join(state, "published")))

    _file(landing, "old.csv", ROWS[:1], BASE + 50)  # an older file arrives late
    _notify(spark, notes, 1, [(3, "old.csv", 1, BASE + 50, BASE + 300)])
    assert run() == (counts, source)
    assert len(os.listdir(os.path.join(state, "published"))) == published

    _file(landing, "b.csv", ROWS[2:4], BASE + 400)  # the same name uploaded again
    _notify(spark, notes, 2, [(4, "b.csv", 2, BASE + 400, BASE + 402), (4, "b.csv", 2, BASE + 400, BASE + 460)])
    counts, source = run()
    assert counts["fact_table"] == 2 and source == {folder + "b.csv"}

    _file(landing, "z.csv", ROWS[4:5], BASE + 500)  # a newer, smaller file: no old rows stay
    _notify(spark, notes, 3, [(5, "z.csv", 1, BASE + 500, BASE + 501)])
    counts, source = run()
    assert counts["fact_table"] == 1 and counts["datetime_dim"] == 1 and source == {folder + "z.csv"}
    assert spark.table("refresh_ns.fact_table").count() == 1
