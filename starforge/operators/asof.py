"""As-of lookup: for each event, the last reference point at or before it.

Events and points share one timeline ordered by ``order`` (points sort before
events at equal positions when the caller puts a kind column first in the tie
break). For each event the result holds the last point before it and the point
that was last at the previous event, which tells whether anything new arrived
in between.

Plan: range-partition the timeline so each partition is a contiguous,
balanced slice; compute running values inside each slice with window
functions; write the slices to the shared checkpoint folder (range bounds are
sampled, so a recomputation could slice differently); fold one summary row
per slice on the driver (bounded by the partition count) into carry-in values;
broadcast them back. No task ever sees more than its slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starforge.session import materialize

PART = "_sf_part"
SEQ = "_sf_seq"


def asof_last(
    timeline: DataFrame,
    order: Sequence[Column],
    is_point: Column,
    point: Column,
) -> DataFrame:
    """Add ``asof_point`` and ``asof_previous`` to every event row of ``timeline``.

    ``is_point`` marks reference rows; ``point`` is the value (any type,
    typically a struct) a reference row carries. For an event row,
    ``asof_point`` is the ``point`` of the last reference row before it in
    ``order`` (NULL if none) and ``asof_previous`` is the ``asof_point`` of the
    previous event row (NULL for the first event). Only event rows are returned,
    with the timeline's columns.
    """
    spark = timeline.sparkSession
    cols = timeline.columns
    is_event = ~F.col("_sf_is_point")
    staged = (
        timeline.withColumn("_sf_is_point", is_point)
        .withColumn("_sf_point", F.when(is_point, point))
        .repartitionByRange(*order)
        .withColumn(PART, F.spark_partition_id())
    )
    w = Window.partitionBy(PART).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # One windowed pass per slice gives, for every row: the last point so far, and for
    # the last event before it, its position and its in-slice value.
    staged = (
        staged.withColumn(SEQ, F.row_number().over(w))
        .withColumn("_sf_within", F.last("_sf_point", ignorenulls=True).over(upto))
        .withColumn("_sf_event_within", F.when(is_event, F.col("_sf_within")))
        .withColumn("_sf_prev_event_seq", F.last(F.when(is_event, F.col(SEQ)), ignorenulls=True).over(before))
        .withColumn(
            "_sf_prev_event_within",
            F.last(F.when(is_event, F.struct(F.col("_sf_within").alias("v"))), ignorenulls=True).over(before)["v"],
        )
    )
    stored = materialize(staged, "asof_timeline")

    # One summary row per slice: its last point, its last event's in-slice value, whether it has events.
    summary = stored.groupBy(PART).agg(
        F.max_by("_sf_point", F.when(F.col("_sf_is_point"), F.col(SEQ))).alias("last_point"),
        F.max_by("_sf_within", F.when(is_event, F.col(SEQ))).alias("last_event_within"),
        F.count(F.when(is_event, F.lit(1))).alias("events"),
    )
    point_type = stored.schema["_sf_point"].dataType
    carries, carry_point, carry_prev = [], None, None
    for row in sorted(summary.collect(), key=lambda r: r[PART]):  # one row per partition
        carries.append((row[PART], carry_point, carry_prev))
        if row["events"]:
            carry_prev = row["last_event_within"] if row["last_event_within"] is not None else carry_point
        if row["last_point"] is not None:
            carry_point = row["last_point"]
    carry_schema = StructType(
        [
            StructField(PART, IntegerType()),
            StructField("_sf_carry_point", point_type),
            StructField("_sf_carry_prev", point_type),
        ]
    )
    carry_df = spark.createDataFrame(carries, carry_schema)  # one row per partition

    events = stored.where(is_event).join(F.broadcast(carry_df), PART, "left")
    asof_point = F.coalesce(F.col("_sf_within"), F.col("_sf_carry_point"))
    previous = F.when(F.col("_sf_prev_event_seq").isNull(), F.col("_sf_carry_prev")).otherwise(
        F.coalesce(F.col("_sf_prev_event_within"), F.col("_sf_carry_point"))
    )
    return events.select(*cols, asof_point.alias("asof_point"), previous.alias("asof_previous"))
