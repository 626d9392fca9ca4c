"""Session helpers: where intermediate tables live and how a session is built.

Jobs never pick a machine-local folder on a cluster. Intermediate tables that cut
lineage (for example the dense surrogate keys) are written below the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables of this session.

    Order of preference: the SparkContext's checkpoint folder, then the
    ``spark.checkpoint.dir`` setting, then (local mode only) a fresh temporary
    folder. A cluster session without the setting is an error, because a
    driver-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "intermediate tables are written there"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint folder for one intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starforge-{uuid.uuid4().hex}/{label}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage so that every later use sees exactly the same rows,
    survives executor loss (the files are on shared storage), and gives the
    optimizer true file-size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_session(app_name: str = "starforge", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
