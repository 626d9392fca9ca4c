"""Left lookup joins that survive hot keys.

A lookup fetches columns (usually a surrogate id) from a table holding each key
once. Three plans, chosen from facts rather than guesses:

* the lookup table's size, its exact row count times the fixed widths of the
  columns the join needs, is at most ``broadcast_max_bytes``: broadcast it, and
  the big side is never shuffled;
* otherwise a shuffle join, where the keys that carry many rows (``hot``, a set
  whose size is bounded by construction) are first resolved by a broadcast join,
  and those rows, like rows whose key can never match (a NULL part under plain
  equality), are spread over the reducers by a per-row salt instead of all
  landing on the reducer of one key;
* AQE's skew-join splitting stays on as a second line of defence.

``resolve_keys`` replaces keys by ids and those ids by the table's columns. Both of its
joins find their rows in the same place, so the big side is shuffled once and not twice.

The salt is derived from the row's position in the scan that produced it, which
is fixed for a given input, so a recomputed task sends every row to the same
reducer as before.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_SALT = "_sf_row_salt"
SALT_BUCKETS = 64
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 1000

# Bytes per value by type, as Spark's row format stores them, plus a per-row allowance.
_TYPE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "int": 4, "date": 4, "float": 4}
_DEFAULT_BYTES = 8
_STRING_BYTES = 32
_ROW_OVERHEAD = 24


def estimated_bytes(df: DataFrame, rows: int, string_bytes: int = _STRING_BYTES) -> int:
    """Estimate of ``rows`` rows of ``df`` held in a broadcast hash table, with strings of ``string_bytes`` each."""
    width = _ROW_OVERHEAD
    for field in df.schema.fields:
        name = field.dataType.typeName()
        width += string_bytes if name in ("string", "binary") else _TYPE_BYTES.get(name, _DEFAULT_BYTES)
    return rows * width


def fits_broadcast(df: DataFrame, rows: int | None, limit: int = BROADCAST_MAX_BYTES, string_bytes: int = _STRING_BYTES) -> bool:
    """True when ``rows`` (an exact count) rows of ``df`` are small enough to broadcast."""
    return rows is not None and estimated_bytes(df, rows, string_bytes) <= limit


def salt_buckets(spark) -> int:
    """How many ways to spread rows that no reducer needs: as many as the shuffle has partitions."""
    conf = spark.conf
    parts = int(conf.get("spark.sql.shuffle.partitions", "200"))
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    if initial:
        parts = max(parts, int(initial))
    return max(SALT_BUCKETS, parts)


def with_row_salt(df: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add a per-row spread value in [0, buckets), by default one per shuffle partition.

    Call it directly on a file scan (before any shuffle): the row's position in
    its file split is then deterministic, so retries reproduce the same value.
    """
    n = buckets or salt_buckets(df.sparkSession)
    return df.withColumn(ROW_SALT, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int"))


def hot_threshold(total_rows: int, max_hot_keys: int = MAX_HOT_KEYS) -> int:
    """Row count from which a key is hot; at most ``max_hot_keys`` keys can reach it."""
    return max(1, math.ceil(total_rows / max_hot_keys))


def _key_condition(left_keys: Sequence[str], right_keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        part = F.col(lk).eqNullSafe(F.col(rk)) if null_safe else F.col(lk) == F.col(rk)
        cond = part if cond is None else cond & part
    return cond


def lookup(
    left: DataFrame,
    table: DataFrame,
    left_keys: Sequence[str],
    table_keys: Sequence[str],
    take: Mapping[str, str],
    *,
    null_safe: bool = False,
    table_rows: int | None = None,
    hot: DataFrame | Callable[[], DataFrame] | None = None,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    string_bytes: int = _STRING_BYTES,
    name: str = "lk",
) -> DataFrame:
    """Left-join ``table`` onto ``left`` by key and add the ``take`` columns.

    ``take`` maps a column of ``table`` to its name in the result. ``table`` must
    hold each key at most once, so the result has exactly the rows of ``left``.
    ``hot`` is an optional subset of ``table`` (same columns) with the keys that
    carry many rows of ``left``; it must be small. Given as a function it is only
    worked out when the join shuffles. ``string_bytes`` is the measured width of the
    table's strings. ``left`` should carry
    ``ROW_SALT`` when the shuffle plan may be used.
    """
    tmp_keys = [f"_{name}_k{i}" for i in range(len(table_keys))]
    right = table.select(
        *[F.col(k).alias(t) for k, t in zip(table_keys, tmp_keys)],
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    cond = _key_condition(left_keys, tmp_keys, null_safe)

    if fits_broadcast(right, table_rows, broadcast_max_bytes, string_bytes):
        return left.join(F.broadcast(right), cond, "left").drop(*tmp_keys)

    hot = hot() if callable(hot) else hot
    out = left
    hot_cols: dict[str, str] = {}
    hit = F.lit(False)
    if hot is not None:
        hot_keys = [f"_{name}_h{i}" for i in range(len(table_keys))]
        hot_cols = {dst: f"_{name}_hv_{dst}" for dst in take.values()}
        hot_right = hot.select(
            *[F.col(k).alias(t) for k, t in zip(table_keys, hot_keys)],
            *[F.col(src).alias(hot_cols[dst]) for src, dst in take.items()],
            F.lit(True).alias(f"_{name}_hot"),
        )
        out = out.join(F.broadcast(hot_right), _key_condition(left_keys, hot_keys, null_safe), "left").drop(*hot_keys)
        hit = F.coalesce(F.col(f"_{name}_hot"), F.lit(False))

    matchable = F.lit(True)
    if not null_safe:
        for k in left_keys:
            matchable = matchable & F.col(k).isNotNull()
    if ROW_SALT in out.columns:
        spread = F.col(ROW_SALT) + F.lit(1)
    else:
        spread = F.lit(1)
    salt_l, salt_r = f"_{name}_ls", f"_{name}_rs"
    out = out.withColumn(salt_l, F.when(~hit & matchable, F.lit(0)).otherwise(spread))
    right = right.withColumn(salt_r, F.lit(0))
    out = out.join(right, cond & (F.col(salt_l) == F.col(salt_r)), "left").drop(*tmp_keys, salt_l, salt_r)

    if hot is not None:
        for dst, hot_col in hot_cols.items():
            out = out.withColumn(dst, F.coalesce(F.col(hot_col), F.col(dst)))
        out = out.drop(*hot_cols.values(), f"_{name}_hot")
    return out


def _same(left: Column, right: Column) -> Column:
    """Null-safe equality as a condition on joined rows, by which Spark does not deal them out."""
    return F.coalesce(left == right, left.isNull() & right.isNull())


def resolve_keys(
    left: DataFrame,
    table: DataFrame,
    left_keys: Sequence[str],
    table_keys: Sequence[str],
    id_col: str,
    take: Mapping[str, str],
    *,
    null_safe: bool = False,
    hot: DataFrame | None = None,
    derived: Mapping[str, Column] | None = None,
    name: str = "rk",
) -> DataFrame:
    """Replace the keys of ``left`` by ids of ``table``, and each id by the ``take`` columns of its row.

    The result is that of one ``lookup`` from key to id, which drops the keys, and a second one from
    id to columns. Both joins deal rows out by the same hash of the key and compare keys or ids
    where the hashes meet, so ``left`` is shuffled and sorted once. Rows with a ``hot`` key
    (see ``lookup``) or one that can't match are spread by ``ROW_SALT``, which ``left`` must carry.
    Columns of ``table`` that follow from its keys can be given as ``derived``: they are worked out where
    the rows meet, so only keys and ids are shuffled, once for both joins.
    """
    derived = dict(derived or {})
    place, table_place, key_id, row_id, hot_id = (f"_{name}_{x}" for x in ("place", "tp", "id", "rid", "hid"))
    tmp_keys = [f"_{name}_k{i}" for i in range(len(table_keys))]
    hot_cols = {dst: f"_{name}_hv_{dst}" for dst in take.values()}
    hot = table.limit(0) if hot is None else hot
    placed = table.drop(*derived).withColumn(table_place, F.hash(*table_keys)).repartition(table_place)
    matchable = F.lit(True)
    if not null_safe:
        for k in left_keys:
            matchable = matchable & F.col(k).isNotNull()

    # From key to id.
    by_key = [F.col(k).alias(t) for k, t in zip(table_keys, tmp_keys)]
    hot_ids = F.broadcast(hot.select(*by_key, F.col(id_col).alias(hot_id)))
    out = left.join(hot_ids, _key_condition(left_keys, tmp_keys, null_safe), "left").drop(*tmp_keys)
    out = out.withColumn(place, F.when(F.col(hot_id).isNull() & matchable, F.hash(*left_keys)).otherwise(F.col(ROW_SALT)))
    met = F.col(place) == F.col(table_place)
    for k, t in zip(left_keys, tmp_keys):
        met = met & _same(F.col(k), F.col(t))
    out = out.join(placed.select(*by_key, F.col(id_col).alias(key_id), table_place), met, "left")
    out = out.withColumn(key_id, F.coalesce(hot_id, F.when(matchable, F.col(key_id))))
    out = out.drop(*left_keys, *tmp_keys, table_place, hot_id)

    # From id to columns.
    hot_rows = hot.select(F.col(id_col).alias(hot_id), *[F.col(src).alias(hot_cols[dst]) for src, dst in take.items()])
    out = out.join(F.broadcast(hot_rows), F.col(key_id) == F.col(hot_id), "left")
    rows = placed.withColumns(derived).select(*[F.col(src).alias(dst) for src, dst in take.items()], F.col(id_col).alias(row_id), table_place)
    met = (F.col(place) == F.col(table_place)) & F.col(key_id).isNotNull() & _same(F.col(key_id), F.col(row_id))
    out = out.join(rows, met, "left")
    is_hot = F.col(hot_id).isNotNull()
    out = out.withColumns({dst: F.when(is_hot, F.col(h)).otherwise(F.col(dst)) for dst, h in hot_cols.items()})
    return out.drop(place, table_place, key_id, row_id, hot_id, *hot_cols.values())
