"""Tables kept over all landing files: ids that never change, replaced and deleted files, one-step publication."""

from __future__ import annotations

import os
import tempfile

import pytest
from starforge.plans.taxi import TRIP_COLUMN_NAMES
from starforge.sinks import table_sets

HEADER = ",".join(TRIP_COLUMN_NAMES)


def trip(hour: int, riders: object = 1, rate: int = 1, lon: float = -73.97, pay: object = 1) -> str:
    """A made-up trip row."""
    return f"1,2024-03-03 {hour:02}:00:00,2024-03-03 {hour:02}:10:00,{riders},2.5,{lon},40.76,{rate},N,-74.0,40.74,{pay},9.0,0.5,0.5,2.0,0.0,0.3,12.3"


def write(folder: str, name: str, rows: list[str], mtime: int, header: str = HEADER) -> None:
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([header, *rows]) + "\n" if header else "")
    os.utime(f.name, (mtime, mtime))


@pytest.fixture()
def folder():
    path = tempfile.mkdtemp(prefix="run-landing-")
    write(path, "a+b %.csv", [trip(8), trip(8), trip(9, riders=9, pay="")], 1_700_000_100)
    write(path, "_empty.csv", [], 1_700_000_100, header="")
    write(path, "note.txt", [trip(1)], 1_700_000_100)
    return path


def test_a_set_changes_at_once_or_not_at_all(spark):
    folder = tempfile.mkdtemp(prefix="run-set-")
    tables = lambda n: {name: spark.range(n) for name in ("x", "y")}
    assert table_sets.current_version(spark, folder).tables == {}
    first = table_sets.publish_set(tables(1), folder, {"from": "one"})
    table_sets.store(spark.range(5), folder, "x")  # a publication that went no further
    seen = table_sets.current_version(spark, folder)
    assert seen == first and [df.count() for df in seen.read(spark).values()] == [1, 1]
    table_sets.publish_set(tables(2), folder)
    assert [df.count() for df in table_sets.current_version(spark, folder).read(spark).values()] == [2, 2]
    assert [df.count() for df in seen.read(spark).values()] == [1, 1]
    with pytest.raises(table_sets.StaleVersionError):
        table_sets.publish_version(spark, folder, first.tables, first)
