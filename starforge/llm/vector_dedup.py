"""Find near-duplicate vectors by binary codes of their randomly rotated values."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.session import materialize

#: Bits of a code. A vector is rotated into a space of so many dimensions; each bit is a sign there.
CODE_BITS = 256
#: Vectors compared in one task, and in a bucket on average if vectors are spread evenly.
SLOT, BUCKET = 2048, 512
#: A pair is dropped unchecked only if its cosine lies this many standard errors above the estimate.
SURE = 5.0
#: Share of pairs with exactly the least cosine that meet in some bucket.
RECALL = 0.999


@lru_cache(4)
def rotation(width: int, bits: int = CODE_BITS) -> np.ndarray:
    """A random matrix with orthonormal columns: it keeps lengths and angles of vectors of ``width`` values."""
    bits = max(bits, width)
    return np.linalg.qr(np.random.default_rng(width).standard_normal((bits, width)))[0]


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of the rotated unit vectors, and each code's correction: the inner product of vector and code."""
    turned = units @ turn.T
    return turned > 0, np.abs(turned).sum(axis=1) / math.sqrt(len(turn))


def possible(units: np.ndarray, signs: np.ndarray, correction: np.ndarray, turn: np.ndarray, least: float) -> np.ndarray:
    """Which pairs (row, column) may reach the cosine ``least``.

    The product of a rotated vector with another's code, divided by the code's
    correction, estimates their cosine without bias; its error depends on the correction.
    """
    bits = len(turn)
    codes = np.where(signs, 1.0, -1.0).astype(np.float32) / (math.sqrt(bits) * correction[:, None]).astype(np.float32)
    error = np.sqrt((1 - correction**2).clip(0) / (correction**2 * max(1, bits - 1)))
    estimate = (units @ turn.T).astype(np.float32) @ codes.T
    return estimate >= (least - SURE * error - 1e-5)[None, :]


def tables_for(group: int, least: float) -> tuple[int, int]:
    """Bits of a bucket's key and number of tables for groups of ``group`` vectors."""
    bits = max(0, math.ceil(math.log2(max(1, group) / BUCKET)))
    agree = (1 - math.acos(least) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def links_between(asking: pd.DataFrame, held: pd.DataFrame, least: float, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asking``, row of ``held``) with the least cosine that meet in no earlier table."""
    a, b = np.stack(asking["unit"]), np.stack(held["unit"])
    turn = rotation(a.shape[1])
    signs = np.unpackbits(np.stack([np.frombuffer(c, dtype=np.uint8) for c in held["code"]]), axis=1)[:, : len(turn)].astype(bool)
    left, right = np.nonzero(possible(a, signs, held["correction"].to_numpy(), turn, least))
    keys_a, keys_b = np.stack(asking["keys"]), np.stack(held["keys"])
    found, step = [], max(1, (1 << 23) // a.shape[1])
    for i in range(0, len(left), step):
        x, y = left[i : i + step], right[i : i + step]
        linked = np.einsum("ij,ij->i", a[x], b[y]) >= least
        x, y = x[linked], y[linked]
        first = (keys_a[x] == keys_b[y]).argmax(axis=1) == table
        found.append((x[first], y[first]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (left, right)


def _smallest_reachable(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each of ``ids`` reaches over the links (a, b)."""
    label = ids.copy()
    while True:
        nearer = label.copy()
        np.minimum.at(nearer, a, label[b])
        np.minimum.at(nearer, b, label[a])
        if (nearer == label).all():
            return label
        label = nearer


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding and label. Signs of a random rotation make a
    binary code. Vectors that agree in some bits of it meet in a bucket, in as many
    tables as find nearly all pairs. There the code, its correction and a bound on the
    error rule out most pairs; cosines are calculated only for the rest. A bucket of very many
    vectors is cut into parts, and every two parts are compared in a task. Tasks give
    counts and one connection a vector, not pairs.

    Equal vectors are handled as one and linked with each other. Vectors that are null,
    zero or hold null or non-finite components, or have no label, link with nothing; so do vectors of
    different lengths. ``kept`` is true for one vector of each component. Every row gets a
    result; rows that repeat a vec_id are vectors of their own in one component.
    """
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    takes_part = F.coalesce(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    usable = rows.where(takes_part)
    largest = F.array_max(F.transform("v", F.abs))
    usable = usable.withColumn("v", F.transform("v", lambda x: x / largest + 0.0))  # squares can't overflow; -0.0 becomes 0.0
    distinct = usable.groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = materialize(distinct.withColumn("width", F.size("v")).withColumn("hash", F.xxhash64("label", "v")), "distinct-vectors")
    group = distinct.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    bits, tables = tables_for(group, least)
    chosen = np.random.default_rng(0)
    picks = np.stack([chosen.choice(CODE_BITS, bits, replace=False) for _ in range(tables)])

    def codes(batches):
        for rows in batches:
            for width, part in rows.groupby("width"):
                v = np.stack(part["v"])
                units = v / np.linalg.norm(v, axis=1)[:, None]
                signs, correction = encode(units, rotation(width))
                keys = (signs[:, picks].astype(np.int64) << np.arange(bits)).sum(axis=2)
                packed = [c.tobytes() for c in np.packbits(signs, axis=1)]
                yield part.drop(columns="v").assign(unit=list(units), code=packed, correction=correction, keys=list(keys))

    schema = "label {0},copies long,first long,width int,hash long,unit array<double>,code binary,correction double,keys array<long>"
    coded = materialize(distinct.mapInPandas(codes, schema.format(vectors.schema["label"].dataType.simpleString())), "codes")
    place = ["label", "width", "table", "key"]
    placed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    full = placed.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / SLOT).cast("int"))
    own = F.pmod("hash", "parts").cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(own, p).alias("low"), F.greatest(own, p).alias("high")))
    dealt = placed.join(full.drop("n"), place).withColumn("own", own).select("*", F.inline(pair))

    def compare(key: tuple, met: pd.DataFrame) -> pd.DataFrame:
        table, low, high = int(key[2]), key[4], key[5]
        met = met.reset_index(drop=True)
        asking, held = (np.flatnonzero(met["own"] == part) for part in (low, high))
        x, y = links_between(met.iloc[asking], met.iloc[held], least, table) if len(asking) and len(held) else (asking[:0], held[:0])
        x, y = asking[x], held[y]
        if low == high:
            x, y = x[x < y], y[x < y]
        copies, ids = met["copies"].to_numpy(), met["first"].to_numpy()
        count = np.zeros(len(met), dtype=np.int64)
        np.add.at(count, x, copies[y])
        np.add.at(count, y, copies[x])
        out = pd.DataFrame({"hash": met["hash"], "first": ids, "n": count, "reached": _smallest_reachable(x, y, ids)})
        return out[count > 0]

    found = materialize(dealt.groupBy(*place, "low", "high").applyInPandas(compare, "hash long,first long,n long,reached long"), "found")
    roots = connected_components(found.select(F.col("first").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy("hash").agg(F.sum("n").alias("n"))
    linked = distinct.select("label", "v", "first", "copies", "hash").join(counts, "hash", "left").join(roots.withColumnRenamed("id", "first"), "first", "left")
    linked = linked.select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    members = usable.select("vec_id", "label", "v").join(linked, ["label", "v"]).select("vec_id", "n_links", "component_id")
    others = rows.where(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
