"""Dense, reproducible surrogate keys.

``dense_ids`` numbers the rows of a table of distinct keys 0, 1, 2, ... in
ascending key order (NULL before any value), without funnelling the table
through one task:

1. range-partition the keys and sort each partition, so partition ``p`` holds a
   contiguous, ordered slice of the key space (AQE may merge neighbouring
   partitions, which keeps the order);
2. record each row's partition and its position inside the partition;
3. write the result to the shared checkpoint folder, because range bounds are
   sampled and a recomputation could cut the slices differently;
4. count rows per partition (one small row per partition, brought to the
   driver) and add each partition's running offset, looked up in an array
   literal indexed by partition id.

The ids depend only on the set of keys, never on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

# monotonically_increasing_id() keeps the row number inside a partition in its low 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1

PART = "_sf_part"
POS = "_sf_pos"
PINNED = "_sf_pinned"


@dataclass(frozen=True)
class KeyedTable:
    """A materialized table with surrogate ids, its exact row count and a summed column."""

    df: DataFrame
    rows: int
    total: int | None = None  # sum of ``sum_col`` over all rows, when asked for


def dense_ids(
    keys_df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    *,
    start: int = 0,
    pinned_id: Column | None = None,
    sum_col: str | None = None,
    label: str = "keys",
) -> KeyedTable:
    """Add ``id_col``: ``start`` + the rank of each key among the unpinned keys.

    ``keys_df`` must hold each key once. Rows where ``pinned_id`` is not NULL keep
    that id instead and do not use up a number; the caller makes sure pinned ids
    and ``start`` do not collide. ``sum_col`` (optional) is summed in the same
    pass that counts rows, e.g. to learn how many input rows the keys stand for.
    """
    order = [F.col(c).asc_nulls_first() for c in key_cols]
    staged = keys_df.withColumn(PINNED, pinned_id.cast("long") if pinned_id is not None else F.lit(None).cast("long"))
    # Pinned rows sort last inside each partition so unpinned positions stay contiguous.
    within = [F.col(PINNED).isNotNull()] + order
    ranged = (
        staged.repartitionByRange(*order)
        .sortWithinPartitions(*within)
        .withColumn(PART, F.spark_partition_id())
        .withColumn(POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_NUMBER_MASK)))
    )
    stored = materialize(ranged, label)

    aggs = [F.count(F.when(F.col(PINNED).isNull(), F.lit(1))).alias("n"), F.count(F.lit(1)).alias("all")]
    if sum_col:
        aggs.append(F.sum(sum_col).alias("s"))
    # One row per partition: bounded by the partition count, safe to bring to the driver.
    per_part = sorted(stored.groupBy(PART).agg(*aggs).collect(), key=lambda r: r[PART])
    offsets = [0] * ((per_part[-1][PART] + 1) if per_part else 1)
    running = start
    for r in per_part:
        offsets[r[PART]] = running
        running += r["n"]
    rows = sum(r["all"] for r in per_part)
    total = sum(r["s"] or 0 for r in per_part) if sum_col else None

    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(PART) + 1)
    new_id = F.coalesce(F.col(PINNED), offset + F.col(POS))
    out = stored.withColumn(id_col, new_id.cast("long")).drop(PART, POS, PINNED)
    return KeyedTable(out, rows, total)


def dense_rank_ids(df: DataFrame, key_cols: Sequence[str], id_col: str, *, label: str = "keys") -> DataFrame:
    """Distinct keys of ``df`` numbered densely in key order (a convenience over ``dense_ids``)."""
    return dense_ids(df.select(*key_cols).distinct(), key_cols, id_col, label=label).df
