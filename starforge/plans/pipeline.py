"""Batch loads: CSV file -> star schema -> published tables, and the master-table refresh.

One Spark application does the whole load: the CSV is parsed once into a
columnar copy in the shared checkpoint folder, every dimension and the fact are
built from that copy, and executors write the tables. No table passes through
the driver; only the chosen file's path and row counts do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.landing import latest_path
from starforge.plans.model import StarModel
from starforge.plans.star import Star, denormalize, load_dimensions, star_schema
from starforge.plans.taxi import TAXI_MODEL, prepare_trips
from starforge.session import materialize
from starforge.sinks.tables import overwrite_table, publish_tables, quoted
from starforge.sources.csv import read_trip_csv
from starforge.sources.landing import full_path, list_files

MASTER_TABLE = "master_table"


def star_from_csv(spark: SparkSession, path: str, model: StarModel = TAXI_MODEL, *, null_safe: bool = False) -> Star:
    """Parse one trip CSV (declared schema, columns bound by header) and normalize it."""
    parsed = materialize(prepare_trips(read_trip_csv(spark, path)), "trips")
    return star_schema(parsed, model, null_safe=null_safe)


def load_file(
    spark: SparkSession,
    path: str,
    namespace: str,
    prefix: str = "",
    if_exists: str = "replace",
    model: StarModel = TAXI_MODEL,
) -> DataFrame:
    """Load one CSV file into the star and publish its tables; one row per table."""
    star = star_from_csv(spark, path, model)
    return publish_tables(star.tables, namespace, prefix, if_exists)


def latest_file_load(
    spark: SparkSession,
    folder: str,
    namespace: str,
    prefix: str = "",
    if_exists: str = "replace",
    model: StarModel = TAXI_MODEL,
) -> DataFrame:
    """Load the newest CSV lying directly in ``folder`` and publish the star.

    The newest file has the greatest modification time; ties go to the
    smallest path. A folder without any CSV file is an error.
    """
    path = latest_path(list_files(spark, folder, "*.csv"), full_path(spark, folder))
    return load_file(spark, path, namespace, prefix, if_exists, model).withColumn("source_path", F.lit(path))


def read_star(spark: SparkSession, namespace: str, prefix: str = "", model: StarModel = TAXI_MODEL) -> dict[str, DataFrame]:
    """The published tables of a star, by their unprefixed names."""
    return {name: spark.table(quoted(f"{namespace}.{prefix}{name}")) for name in model.table_names}


def refresh_master_table(
    spark: SparkSession,
    namespace: str,
    prefix: str = "",
    model: StarModel = TAXI_MODEL,
    name: str = MASTER_TABLE,
) -> DataFrame:
    """Rebuild ``<namespace>.<prefix><name>`` from the published star; returns it read back.

    Running it twice gives the same table: the master table is a function of
    the published tables only.
    """
    tables = read_star(spark, namespace, prefix, model)
    fact = tables[model.fact_name]
    dims = load_dimensions(tables, model, fact)
    master = denormalize(fact, model, dims)
    return overwrite_table(master, f"{namespace}.{prefix}{name}")
