"""Publishing tables: every write goes to a new snapshot folder, then the name moves.

Each table version is written as Parquet to a folder of its own below a base
location (by default ``<warehouse>/_snapshots``), and the catalog name is then
pointed at it as an external table. Nothing is overwritten in place, so a job
may read a table while writing its replacement, a failed write leaves the
published table untouched, and no folder is ever deleted (old snapshots are left
for the operator's retention policy).

``publish_tables`` stages all tables of a set before switching any name, which
narrows the window in which readers see old and new tables mixed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

IF_EXISTS = ("replace", "fail")


class TableExistsError(RuntimeError):
    """A target table exists and the mode forbids replacing it."""


def quoted(name: str) -> str:
    """A dotted table name with every part quoted, so that parts may be reserved words."""
    return ".".join(f"`{part}`" for part in name.split("."))


def _check_name(name: str) -> None:
    """An error for names that the session catalog refuses, before any data is written."""
    if not all(re.fullmatch(r"\w+", part, re.ASCII) for part in name.split(".")):
        raise ValueError(f"table names hold letters, digits and _ only, not {name!r}")


def snapshot_base(spark: SparkSession) -> str:
    """Folder for table versions; an error on a cluster that names no shared warehouse folder."""
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().get("spark.sql.warehouse.dir"):
        raise RuntimeError("set spark.sql.warehouse.dir to a folder shared by all executors; tables are written there")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_snapshots"


def _qualified(namespace: str | None, name: str) -> str:
    return f"{namespace}.{name}" if namespace else name


def _stage(df: DataFrame, base: str, name: str) -> str:
    path = f"{base}/{name.replace('.', '/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)  # returns once every task has committed
    return path


def _switch(spark: SparkSession, name: str, path: str, df: DataFrame) -> None:
    """Point ``name`` at ``path``. A table with the same columns is moved, so that readers always find it."""
    table = quoted(name)
    if spark.catalog.tableExists(table):
        if _columns(spark.table(table)) == _columns(df):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def overwrite_table(df: DataFrame, name: str, base_location: str | None = None) -> DataFrame:
    """Replace the table ``name`` with the rows of ``df``; returns the table read back.

    Returns only after the write has completed. Earlier contents are no longer
    visible under the name.
    """
    _check_name(name)
    spark = df.sparkSession
    base = base_location or snapshot_base(spark)
    path = _stage(df, base, name)
    _switch(spark, name, path, df)
    return spark.table(quoted(name))


def publish_tables(
    tables: Mapping[str, DataFrame],
    namespace: str,
    prefix: str = "",
    if_exists: str = "replace",
    base_location: str | None = None,
) -> DataFrame:
    """Write every table as ``<namespace>.<prefix><name>``; one row per table with its row count.

    ``if_exists``: ``replace`` swaps existing tables for the new ones; ``fail``
    raises before anything is written if any target exists; ``append`` is
    rejected, because surrogate ids hold only within one load.
    """
    if if_exists not in IF_EXISTS:
        raise ValueError(f"if_exists must be one of {IF_EXISTS}, not {if_exists!r}")
    if not tables:
        raise ValueError("no tables to publish")
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}")
    targets = {name: _qualified(namespace, prefix + name) for name in tables}
    for target in targets.values():
        _check_name(target)
    if if_exists == "fail":
        existing = [t for t in targets.values() if spark.catalog.tableExists(quoted(t))]
        if existing:
            raise TableExistsError(f"tables exist: {', '.join(existing)}")
    base = base_location or snapshot_base(spark)
    # The writes are independent jobs; running them side by side lets small tables share the cluster with the fact.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(_stage, df, base, targets[name]) for name, df in tables.items()}
        staged = {name: f.result() for name, f in futures.items()}
    for name, df in tables.items():
        _switch(spark, targets[name], staged[name], df)
    counts = [(prefix + name, spark.table(quoted(targets[name])).count()) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def overwrite_split(df: DataFrame, flag: str, when_true: str, when_false: str, base_location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace two tables at once with the rows of ``df`` split by the boolean column ``flag``.

    One pass: the rows are written once, partitioned by ``flag``, and each table
    points at its half (without the flag column). Returns both tables read back.
    """
    spark = df.sparkSession
    base = base_location or snapshot_base(spark)
    path = f"{base}/{when_true.replace('.', '/')}+{when_false.replace('.', '/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    schema = df.drop(flag).schema
    for value, name in (("true", when_true), ("false", when_false)):
        part = f"{path}/{flag}={value}"
        hadoop_path = jvm.org.apache.hadoop.fs.Path(part)
        hadoop_path.getFileSystem(conf).mkdirs(hadoop_path)  # an empty half still gets a folder
        _switch(spark, name, part, spark.createDataFrame([], schema))
    return spark.table(quoted(when_true)), spark.table(quoted(when_false))
