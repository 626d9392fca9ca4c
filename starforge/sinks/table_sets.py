"""Sets of tables that change together.

A set is a folder to which files are only ever added. Numbered records in it name,
for each table, the folders that make it up. A reader opens one version and sees
tables that belong together, whatever is published meanwhile; a publication that
breaks off leaves no record, so the version before it stays current.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StaleVersionError(RuntimeError):
    """Another writer published a version since this one began."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the folders that hold its rows."""

    schema: str
    paths: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.schema))
        return spark.read.schema(schema).parquet(*self.paths) if self.paths else spark.createDataFrame([], schema)

    def plus(self, added: StoredTable) -> StoredTable:
        return StoredTable(added.schema, self.paths + added.paths)


@dataclass(frozen=True)
class Version:
    """What one record says: the tables, and notes that their writer needs next time."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: table.read(spark) for name, table in self.tables.items()}


def store(df: DataFrame, folder: str, name: str) -> StoredTable:
    """Write rows below ``folder``; no reader sees them until a version names them."""
    path = f"{folder.rstrip('/')}/data/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return StoredTable(df.schema.json(), (path,))


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, StoredTable]:
    """Write several tables side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(store, df, folder, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _records(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/versions")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, folder: str) -> Version:
    """The newest version of a set; number 0 without tables if nothing was published."""
    fs, records = _records(spark, folder)
    numbers = [int(n) for s in (fs.listStatus(records) if fs.exists(records) else []) if (n := s.getPath().getName()).isdigit()]
    if not numbers:
        return Version()
    text = spark.read.text(f"{records.toString()}/{max(numbers):09d}", wholetext=True).first()[0]
    record = json.loads(text)
    tables = {name: StoredTable(t["schema"], tuple(t["paths"])) for name, t in record["tables"].items()}
    return Version(max(numbers), tables, record["notes"])


def publish_version(
    spark: SparkSession, folder: str, tables: Mapping[str, StoredTable], replaces: Version, notes: Mapping[str, object] | None = None
) -> Version:
    """Make ``tables`` the current version in one step: a complete record gets its name by a rename.

    ``replaces`` is the version that the writer began with; if another one has been
    published since, this is an error and nothing changes.
    """
    fs, records = _records(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    version = Version(replaces.number + 1, dict(tables), dict(notes or {}))
    written = {name: {"schema": t.schema, "paths": t.paths} for name, t in tables.items()}
    draft, final = path(records, f"draft-{uuid.uuid4().hex}"), path(records, f"{version.number:09d}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps({"tables": written, "notes": version.notes}), "utf-8"))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise StaleVersionError(f"version {version.number} of {folder} exists")
    return version


def publish_set(tables: Mapping[str, DataFrame], folder: str, notes: Mapping[str, object] | None = None) -> Version:
    """Replace all tables of a set by ``tables`` at once."""
    spark = next(iter(tables.values())).sparkSession
    before = current_version(spark, folder)
    return publish_version(spark, folder, store_all(tables, folder), before, notes)

