"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.session import materialize

PIVOTS = 32
#: Vectors in a slot of the index, and queries that meet it at once, are about this many at most.
SLOT = 2048
#: Rings around one pivot at most, so that a list of all rings stays small.
RINGS = 64
#: A query searches one ring first, then this many times more in each further step.
WIDEN = 8


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: doubles while they hold every sum, else 64-bit integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def distances(vectors: np.ndarray, lift: np.ndarray, pivots: np.ndarray, pivot_lift: np.ndarray) -> np.ndarray:
    """Distances to the pivots when every vector has one more component, its lift."""
    both, others = np.column_stack([vectors, lift]), np.column_stack([pivots, pivot_lift])
    squares = (both**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * both @ others.T
    return np.sqrt(np.maximum(squares, 0))


def open_rings(to_pivots: np.ndarray, reach: np.ndarray, rings: pd.DataFrame, start: int, stop: int) -> list[np.ndarray]:
    """Per query the rings at places ``start`` to ``stop`` of its order that may hold a vector within ``reach``.

    A ring is ordered by the least distance that the triangle inequality leaves for its
    vectors, so a query whose next ring is out of reach is done with all later ones.
    """
    apart = to_pivots[:, rings["pivot"].to_numpy()]
    least = np.maximum(np.maximum(apart - rings["outer"].to_numpy(), rings["inner"].to_numpy() - apart), 0)
    chosen = np.lexsort((apart, least))[:, start:stop]
    near = np.take_along_axis(least, chosen, 1) <= reach[:, None]
    return [row[keep] for row, keep in zip(chosen, near)]


def best_of_slot(queries: pd.DataFrame, slot: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each query with the vectors of a slot, its own left out, ties to the smaller id."""
    if queries.empty or slot.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    ids, asking = slot["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    scores = products(matrix(queries["v"]), matrix(slot["v"]))
    others = asking[:, None] != ids
    scores[~others] = np.iinfo(np.int64).min
    last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else scores.min(axis=1)
    query, found = np.nonzero((scores >= last[:, None]) & others)
    hits = pd.DataFrame({"query_id": asking[query], "vec_id": ids[found], "score": scores[query, found]})
    hits = hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return hits.groupby("query_id").head(k)


def nearest_by_product(vectors: DataFrame, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; components become floor(scale * x). Queries
    are the rows whose id is divisible by ``every``, candidates all rows but the
    query's own id. Vectors that are null or hold null or non-finite components take
    no part; of rows that repeat an id the largest vector counts. A last column,
    n_compared, tells how many vectors the query had to be compared with.

    A component is added to every vector that gives all the same length (zero for a
    query), after which the highest products are the smallest distances. Vectors are
    kept by nearest pivot and by distance to it, in rings. A query searches the ring
    nearest to it, then ever more rings outwards. After each step its ``k``-th best
    product so far sets how far it still has to reach, and it stops at the first ring
    that the triangle inequality puts beyond that.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where("vec_id is not null").where(finite)
    whole = whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    whole = whole.groupBy("vec_id").agg(F.max("v").alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = materialize(whole.withColumn("square", square), "vectors")
    top = rows.agg(F.max("square"), F.count_if(F.col("vec_id") % every == 0)).first()
    longest, chunks = top[0] or 0.0, max(1, math.ceil(top[1] / SLOT))

    placed = materialize(_placed(rows, longest, every), "placed")
    index, rings = _in_rings(placed)
    queries = placed.where("to_pivots is not null").select("vec_id", "v", "square", "to_pivots", F.lit(0).cast("long").alias("n_compared"))
    best, reach = None, F.lit(float("inf"))
    start, stop = 0, 1
    while start < len(rings):
        queries = materialize(_next_rings(queries.withColumn("reach", reach), rings, start, stop), "queries")
        if queries.where(F.size("rings") > 0).isEmpty():
            break
        found = _search(queries, index, chunks, k)
        rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found = found.union(best.select(*found.columns)) if best else found
        best = materialize(found.withColumn("rank", rank).where(F.col("rank") <= k), "best")
        # Slack for rounding: a ring too many does no harm.
        within = F.sqrt(F.greatest(F.col("square") + longest - 2 * F.col("last"), F.lit(0.0))) * (1 + 1e-9) + 1e-6
        reach = F.when(F.col("last").isNull(), float("inf")).otherwise(within)
        last = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
        queries = queries.drop("rings", "reach").join(last, "vec_id", "left")
        start, stop = stop, stop + (stop - start) * WIDEN
    if best is None:
        return rows.select(*[F.lit(0).cast(t).alias(c) for c, t in _RESULT.items()]).limit(0)
    compared = queries.select(F.col("vec_id").alias("query_id"), "n_compared")
    return best.join(compared, "query_id").select(*[F.col(c).cast(t).alias(c) for c, t in _RESULT.items()])


_RESULT = {"query_id": "long", "rank": "int", "vec_id": "long", "score": "long", "n_compared": "long"}


def _placed(rows: DataFrame, longest: float, every: int) -> DataFrame:
    """``rows`` with nearest pivot and distance to it (radius); queries also with their distances to all pivots."""
    pivot_rows = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = matrix(pivot_rows["v"])
    pivot_lift = np.sqrt(np.maximum(longest - pivot_rows["square"].to_numpy(), 0))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            v = matrix(rows["v"])
            width = max(v.shape[1], pivots.shape[1])
            v, p = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (v, pivots))
            apart = distances(v, np.sqrt(np.maximum(longest - rows["square"].to_numpy(), 0)), p, pivot_lift)
            nearest = apart.argmin(axis=1)
            from_query = list(distances(v, np.zeros(len(v)), p, pivot_lift))
            yield rows.assign(pivot=nearest, radius=apart[np.arange(len(v)), nearest], to_pivots=from_query)

    placed = rows.mapInPandas(place, "vec_id long,v array<long>,square double,pivot int,radius double,to_pivots array<double>")
    return placed.withColumn("to_pivots", F.when(F.col("vec_id") % every == 0, F.col("to_pivots")))


def _in_rings(placed: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """The index (vec_id, v, ring, part) and its rings: pivot, inner and outer radius, and size, at most PIVOTS * RINGS rows.

    Rings of one pivot hold about equally many vectors. Large ones are split into parts.
    """
    cuts = [i / RINGS for i in range(1, RINGS)]
    edges = placed.groupBy("pivot").agg(F.percentile_approx("radius", cuts).alias("edges"), F.ceil(F.count("*") / SLOT).alias("rings"))
    step = F.size(F.filter("edges", lambda e: e < F.col("radius")))
    place = F.floor(step * F.least("rings", F.lit(RINGS)) / RINGS).cast("int")
    ringed = placed.join(F.broadcast(edges), "pivot").select("vec_id", "v", "radius", (F.col("pivot") * RINGS + place).alias("ring"))  # one row per pivot
    rings = ringed.groupBy("ring").agg(F.min("radius").alias("inner"), F.max("radius").alias("outer"), F.count("*").alias("size"))
    rings = rings.orderBy("ring").toPandas()
    rings["pivot"], rings["parts"] = rings["ring"] // RINGS, np.ceil(rings["size"] / SLOT).astype(int)
    parts = F.broadcast(placed.sparkSession.createDataFrame(rings[["ring", "parts"]], "ring int,parts int"))
    part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part")
    return materialize(ringed.join(parts, "ring").select("vec_id", "v", "ring", part), "index"), rings


def _next_rings(queries: DataFrame, rings: pd.DataFrame, start: int, stop: int) -> DataFrame:
    """``queries`` with the rings to search now, and with their vectors counted in n_compared."""

    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, parts, sizes = (rings[c].to_numpy() for c in ("ring", "parts", "size"))
        for batch in batches:
            chosen = open_rings(np.stack(batch["to_pivots"]), batch["reach"].to_numpy(), rings, start, stop) if len(batch) else []
            slots = [[{"ring": names[i], "parts": parts[i]} for i in row] for row in chosen]
            yield batch.assign(rings=slots, n_compared=batch["n_compared"] + [int(sizes[row].sum()) for row in chosen])

    columns = "vec_id long,v array<long>,square double,to_pivots array<double>,n_compared long,reach double"
    names = [c.split()[0] for c in columns.split(",")]
    return queries.select(*names).mapInPandas(ask, columns + ",rings array<struct<ring:int,parts:int>>")


def _search(queries: DataFrame, index: DataFrame, chunks: int, k: int) -> DataFrame:
    """The best ``k`` of every slot for the queries that ask for it: query_id, vec_id, score.

    Queries meet a slot in ``chunks`` groups; a slot is copied only to groups that ask for it.
    """
    key = ["ring", "part", "chunk"]
    asked = queries.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), F.explode("rings").alias("at"))
    asked = asked.select("vec_id", "v", "chunk", F.col("at.ring").alias("ring"), F.explode(F.sequence(F.lit(0), F.col("at.parts") - 1)).alias("part"))
    groups = asked.select(*key).distinct().groupBy("ring", "part").agg(F.collect_set("chunk").alias("chunks"))
    held = index.join(groups, ["ring", "part"]).select("vec_id", "v", "ring", "part", F.explode("chunks").alias("chunk"))

    def best(queries: pd.DataFrame, slot: pd.DataFrame) -> pd.DataFrame:
        return best_of_slot(queries, slot, k)

    return asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(best, "query_id long,vec_id long,score long")
