"""Listing a landing folder as a DataFrame ``(path, modificationTime, length)``.

Only the folder itself is listed (no recursion), through the Hadoop file
system the session uses, so any URI scheme the cluster supports works. Spark's
file sources hide names starting with ``_`` or ``.`` and empty files; a loader
that must consider every object therefore lists the folder itself. The listing
is metadata of one folder, the same work Spark's own file index does on the
driver before any scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An object as a file system describes it; folders have no length.
_OBJECT = re.compile(
    r"\w+\{path=(?P<path>.*?); isDirectory=(?:true|false); (?:length=(?P<length>\d+); )?.*?modification_time=(?P<time>\d+);", re.DOTALL
)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as its file system writes it in listings, so that ``/in`` and ``file:///in/`` are one folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Files directly in ``folder`` whose name fits the pattern; modificationTime as wall-clock in the session time zone.

    Names are filtered while listing, and the listing comes as one text, so that a folder
    of very many objects costs one call.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(path, jvm.org.apache.hadoop.fs.GlobFilter(names)))
    entries = [(m["path"], int(m["time"]), int(m["length"])) for m in _OBJECT.finditer(listed) if m["length"]]
    listing = spark.createDataFrame(entries, "path string, mtime_ms long, length long")
    return listing.select(
        "path",
        F.timestamp_millis("mtime_ms").cast("timestamp_ntz").alias("modificationTime"),
        "length",
    )
