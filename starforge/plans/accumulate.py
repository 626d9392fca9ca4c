"""Tables over all files of a landing folder, kept current by working on changed files only.

Both jobs here keep a table set (``sinks.table_sets``). Next to its tables a set stores
which files it holds, each as (source_path, modificationTime, length) with the number of
the version that loaded it. Rows carry source_path and that number. A file loaded again
or deleted is noted as replaced, and readers leave its earlier rows out; stored rows are
never rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import dense_ids
from starforge.operators.lookup import ROW_SALT
from starforge.plans.landing import csv_candidates
from starforge.plans.model import Dimension, StarModel
from starforge.plans.star import ROWS, BuiltDimension, build_fact
from starforge.plans.taxi import TAXI_MODEL, prepare_trips, trip_view
from starforge.session import materialize
from starforge.sinks.table_sets import StoredTable, Version, current_version, publish_version, store, store_all
from starforge.sources.csv import read_trip_csvs
from starforge.sources.landing import full_path, list_files

FILES, REPLACED = "_files", "_replaced_files"
SOURCE, LOAD = "source_path", "load"
MASTER = "master_table"


def current_rows(spark: SparkSession, version: Version, name: str) -> DataFrame:
    """Rows of a table without those of replaced files; they keep source_path and load."""
    rows = version.tables[name].read(spark)
    if not version.tables[REPLACED].paths:
        return rows
    return rows.join(version.tables[REPLACED].read(spark), [SOURCE, LOAD], "left_anti")


def read_accumulated_star(spark: SparkSession, version: Version, model: StarModel = TAXI_MODEL) -> dict[str, DataFrame]:
    """The star tables of a version, as its model declares them."""
    tables = {d.name: version.tables[d.name].read(spark) for d in model.dimensions if d.name in version.tables}
    if model.fact_name in version.tables:
        tables[model.fact_name] = current_rows(spark, version, model.fact_name).select(*model.fact_columns)
    return tables


def file_changes(spark: SparkSession, before: Version, listing: DataFrame, deletions: bool) -> tuple[DataFrame, DataFrame]:
    """Listed files that the set lacks as they are now, and (source_path, load) of files whose rows must go.

    A file is as it was if path, modificationTime and length are. With ``deletions`` files
    that are no longer listed go as well.
    """
    listed = listing.select(F.col("path").alias(SOURCE), "modificationTime", "length")
    if FILES not in before.tables:
        return listed, spark.createDataFrame([], f"{SOURCE} string, {LOAD} int")
    held = current_rows(spark, before, FILES)
    fresh = listed.join(held, [SOURCE, "modificationTime", "length"], "left_anti")
    gone = held.join(fresh, SOURCE, "left_semi")
    if deletions:
        gone = gone.union(held.join(listed, SOURCE, "left_anti"))
    return fresh, gone.select(SOURCE, LOAD)


def _changed(spark, folder: str, set_dir: str, listing: DataFrame | None, deletions: bool):
    """The set as it is, its successor's number, the fresh files' paths, and the file tables to publish."""
    before = current_version(spark, set_dir)
    listing = list_files(spark, folder, "*.csv") if listing is None else listing
    fresh, gone = file_changes(spark, before, csv_candidates(listing, full_path(spark, folder)), deletions)
    load = before.number + 1
    paths = [r[SOURCE] for r in fresh.collect()]  # names of the files to load
    removed = not gone.isEmpty()
    if not paths and not removed and before.number:
        return before, load, None, {}
    files = {FILES: fresh.withColumn(LOAD, F.lit(load)), REPLACED: gone}
    stored = store_all({name: df for name, df in files.items() if name == FILES or removed}, set_dir)
    stored.setdefault(REPLACED, StoredTable(gone.schema.json()))
    return before, load, paths, stored


def _extended(before: Version, added: Mapping[str, StoredTable]) -> dict[str, StoredTable]:
    """The tables of ``before`` with what was added to each."""
    return {**before.tables, **{n: before.tables[n].plus(t) if n in before.tables else t for n, t in added.items()}}


def add_keys(
    spark: SparkSession, trips: DataFrame, dim: Dimension, stored: StoredTable | None, next_id: int, set_dir: str
) -> tuple[BuiltDimension, StoredTable, int]:
    """Give ids to the keys of ``trips`` that a stored dimension lacks.

    Returns the dimension restricted to the keys of ``trips``, for their lookups, the rows
    to add to the stored one, and the next free id. Keys are counted before they are
    joined, so a key of very many trips is one row.
    """
    counted = trips.groupBy(*dim.keys).agg(F.count(F.lit(1)).alias(ROWS)).withColumnsRenamed(dict(dim.renames))
    if stored is None:
        held = counted.withColumn(dim.id_col, F.lit(None).cast("long"))
    else:
        table = stored.read(spark).select(*[F.col(k).alias(f"_{k}") for k in dim.table_keys], dim.id_col)
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in dim.table_keys]
        held = counted.join(table, same, "left").drop(*[f"_{k}" for k in dim.table_keys])
    held = materialize(held, dim.name)
    lacking = held.where(F.col(dim.id_col).isNull()).drop(dim.id_col)
    pinned = dim.pinned_id() if dim.pinned_id else None
    new = dense_ids(lacking, dim.table_keys, dim.id_col, start=next_id, pinned_id=pinned, label=dim.name).df
    attributes = dict(dim.attributes()) if dim.attributes else {}
    with_attributes = lambda df: df.withColumns(attributes) if attributes else df
    added = store(with_attributes(new).select(*dim.columns), set_dir, dim.name)
    size = held.agg(F.count(F.lit(1)), F.sum(ROWS)).first()
    last = added.read(spark).agg(F.max(dim.id_col)).first()[0]
    used = with_attributes(held.where(F.col(dim.id_col).isNotNull()).unionByName(new))
    built = BuiltDimension(used.select(*dim.columns), size[0], None, used, size[1] or 0).with_hot_keys(size[1] or 0)
    return built, added, max(next_id, -1 if last is None else last + 1)


def accumulate_star(
    spark: SparkSession, folder: str, set_dir: str, listing: DataFrame | None = None, model: StarModel = TAXI_MODEL
) -> Version:
    """Add the new and changed CSV files of ``folder`` to one star; returns its current version.

    Keys keep the ids they got first; dimensions gain only keys they lacked. A changed
    file's facts replace those it gave before (its keys stay), and a run that finds nothing
    new changes nothing. Everything a run adds becomes visible at once. ``listing`` stands
    for the folder's present content, if given. One run at a time: a second one that ends
    later fails and can be repeated.
    """
    before, load, paths, files = _changed(spark, folder, set_dir, listing, deletions=False)
    if paths is None:
        return before
    trips = materialize(prepare_trips(read_trip_csvs(spark, paths), keep=[SOURCE]), "trips")
    free = before.notes.get("next_ids", {})
    with ThreadPoolExecutor(max_workers=len(model.dimensions)) as pool:
        work = {
            d.name: pool.submit(add_keys, spark, trips, d, before.tables.get(d.name), free.get(d.name, d.start_id), set_dir)
            for d in model.dimensions
        }
        done = {name: f.result() for name, f in work.items()}
    kept = replace(model, fact_columns=(*model.fact_columns, SOURCE))
    fact = build_fact(trips, kept, {name: built for name, (built, _, _) in done.items()}).drop(ROW_SALT)
    added = {name: part for name, (_, part, _) in done.items()} | {model.fact_name: store(fact.withColumn(LOAD, F.lit(load)), set_dir, model.fact_name)}
    notes = {"next_ids": {name: following for name, (_, _, following) in done.items()}}
    return publish_version(spark, set_dir, _extended(before, {**files, **added}), before, notes)


def update_master_table(spark: SparkSession, folder: str, set_dir: str, listing: DataFrame | None = None) -> Version:
    """Bring a stored master table over all CSV files of ``folder`` up to date.

    Only files that were added or changed are read; rows of changed and deleted files leave
    the table. Without changes nothing is written. :func:`read_master_table` gives the rows.
    """
    before, load, paths, files = _changed(spark, folder, set_dir, listing, deletions=True)
    if paths is None:
        return before
    rows = trip_view(prepare_trips(read_trip_csvs(spark, paths), keep=[SOURCE]), keep=[SOURCE])
    added = store(rows.withColumn(LOAD, F.lit(load)), set_dir, MASTER)
    return publish_version(spark, set_dir, _extended(before, {**files, MASTER: added}), before)


def read_master_table(spark: SparkSession, version: Version) -> DataFrame:
    """source_path and the master-table columns of every trip."""
    return current_rows(spark, version, MASTER).select(SOURCE, *TAXI_MODEL.master_columns)
