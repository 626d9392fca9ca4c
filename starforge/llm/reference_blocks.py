"""Where long passages of documents occur elsewhere: an exact index of content-defined blocks.

Every document is cut into overlapping blocks by its content. A passage of the
wanted length always lies in one block, at an anchor that depends on the passage
alone, so equal passages meet under equal anchors. Blocks that occur elsewhere as a
whole are settled at once. Where blocks under one anchor differ, they are cut into
pieces of a few passages and treated likewise; only pieces in which a match begins or
ends are looked up passage by passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_path

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Passages are cut from texts in parts of so many units, which bounds memory for very long texts.
PART = 1 << 19
#: Passages in a piece of a block.
PIECE = 8
#: Spark's setting that deletes a query's shuffle files as soon as it has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RollingHash:
    """64-bit polynomial hashes of any range of a sequence, from its prefix sums."""

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(RollingHash._up) < n:
            RollingHash._up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _BASE)]), dtype=np.uint64)
            RollingHash._down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _BASE_INVERSE)]), dtype=np.uint64)
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values * RollingHash._up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * RollingHash._down[: len(self.sums)][start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def blocks_of(values: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks as (anchor, content, first start, number of starts, place of the anchor after the first start), part by part.

    The anchor of a passage is its ``gram`` consecutive units with the smallest hash,
    the leftmost of equals. A block is a run of passage starts with one anchor.
    """
    place = np.uint64(PART * 2 - 1)
    for base in range(0, len(values) - length + 1, PART):
        part = values[base : base + PART + length - 1]
        rolling, grams = RollingHash(part), len(part) - gram + 1
        hashes = rolling.of(slice(0, grams), slice(gram, None))
        ranked = (hashes & ~place) | np.arange(grams, dtype=np.uint64)
        anchor = (window_minimum(ranked, length - gram + 1) & place).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:], [len(anchor)]])
        content = rolling.of(first, last - 1 + length) + (anchor[first] - first).astype(np.uint64)
        yield hashes[anchor[first]], content, first + base, last - first, anchor[first] - first


def passages_of(rolling: RollingHash, runs: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of all runs (start, starts) begin: (number of the run, start), within the text."""
    start, starts = (np.array([r[k] for r in runs], dtype=np.int64) for k in ("start", "starts"))
    starts = np.clip(len(rolling.sums) - length - start, 0, starts)
    run = np.repeat(np.arange(len(runs)), starts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(starts) - starts, starts) + start[run]


def pieces_of(rolling: RollingHash, blocks: list[dict], length: int) -> tuple[np.ndarray, ...]:
    """Cut blocks into pieces: (block, core, whole, start, starts).

    Pieces are laid out from the anchor, so equal passages lie in pieces of one
    number. A piece's core is the text that all its passages share: no passage of it
    occurs elsewhere unless the core does.
    """
    block, passage = passages_of(rolling, blocks, length)
    anchor = np.array([b["start"] + b["at"] for b in blocks], dtype=np.int64)[block]
    number = (passage - anchor) // PIECE
    first = np.flatnonzero(np.diff(block, prepend=-1) | np.diff(number, prepend=number[:1]))
    last = np.append(first[1:], len(block)) - 1
    origin = anchor[first] + number[first] * PIECE
    core = rolling.of(origin + PIECE - 1, origin + length) + number[first].astype(np.uint64)
    whole = rolling.of(passage[first], passage[last] + length) + (passage[first] - origin).astype(np.uint64)
    return block[first], core, whole, passage[first], last - first + 1


def _map(rows: DataFrame, schema: str, make: Callable[[pa.RecordBatch, int], Iterator[list[np.ndarray]]]) -> DataFrame:
    """Give each row's arrays as rows of ``schema``."""
    names = [f.split()[0] for f in schema.split(",")]
    types = [_TYPES[f.split()[1]] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                for part in make(batch, i):
                    held.append(part)
                    size += len(part[-1])
                    if size > 200_000:
                        yield _batch(held, names, types)
                        held, size = [], 0
            if held:
                yield _batch(held, names, types)

    return rows.mapInArrow(run, schema)


def _batch(held: list[list[np.ndarray]], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    """One batch of all parts."""
    columns = [np.concatenate(c) for c in zip(*held)]
    columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names)


_TYPES = {"long": pa.int64(), "int": pa.int32()}


class Steps:
    """Tables between the steps of one run, in the session's shared folder, dropped once no later step reads them."""

    def __init__(self):
        self.paths: dict[str, str] = {}

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back. No later step needs the shuffle files of the write, so they go at once."""
        spark = rows.sparkSession
        self.paths[name] = path = scratch_path(spark, name)
        before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
        return spark.read.schema(rows.schema).parquet(path)

    def drop(self, spark: SparkSession, *names: str) -> None:
        for name in names:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def repeated_starts(docs: DataFrame, units: Callable[[str], np.ndarray], length: int, gram: int, earlier: bool) -> DataFrame:
    """Passages of ``length`` units that occur elsewhere: (doc_id, found), found being an array of (start, starts).

    ``units`` turns a text into an array of 64-bit values, one per unit. With
    ``earlier`` a passage counts if it also starts in a document with a smaller id,
    else if it starts at any other place. Each (start, starts) is a run of starts.
    With ``earlier`` a run also has ``first`` and ``first_start``: the first document
    that holds it, and where it starts there.
    """
    steps, spark = Steps(), docs.sparkSession
    first = [F.min("doc_id").alias("first"), *([F.min_by("start", "doc_id").alias("first_start")] if earlier else [])]
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def cut(batch: pa.RecordBatch, i: int) -> Iterator[list[np.ndarray]]:
        values = units(batch.column(1)[i].as_py())
        for block in blocks_of(values, length, gram):
            yield [np.full(len(block[0]), batch.column(0)[i].as_py()), *block]

    blocks = steps.keep(_map(texts, "doc_id long,anchor long,content long,start int,starts int,at int", cut), "blocks")
    shared = blocks.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") < F.max("content")).alias("differ")).where("n > 1")
    met = steps.keep(blocks.join(steps.keep(shared.drop("n"), "anchors"), "anchor"), "met")
    known = met.groupBy("anchor", "content").agg(*first, F.count("*").alias("places"))
    settled = F.col("first") < F.col("doc_id") if earlier else F.col("places") > 1
    looked_up = steps.keep(met.join(steps.keep(known, "known"), ["anchor", "content"]).withColumn("settled", settled), "looked-up")

    steps.drop(spark, "blocks", "anchors", "met", "known")

    # Every content is asked about once more where it is open, or at one place that stands for all settled ones.
    one_place = looked_up.where("differ and settled").groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "starts", "at")).alias("p"))
    asked = looked_up.where("differ and not settled").select("doc_id", "anchor", "start", "starts", "at", F.lit(1).alias("open"))
    if not earlier:  # else the first document's own block is open
        asked = asked.union(one_place.select("p.doc_id", "anchor", "p.start", "p.starts", "p.at", F.lit(0)))
    asked = asked.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "starts", "at", "open")).alias("blocks"))

    def cut_finer(batch: pa.RecordBatch, i: int) -> Iterator[list[np.ndarray]]:
        asked_blocks = batch.column(2)[i].as_py()
        block, core, whole, start, starts = pieces_of(RollingHash(units(batch.column(1)[i].as_py())), asked_blocks, length)
        anchor, is_open = (np.array([b[k] for b in asked_blocks], dtype=np.int64)[block] for k in ("anchor", "open"))
        yield [np.full(len(block), batch.column(0)[i].as_py()), anchor, core, whole, is_open, start, starts]

    schema = "doc_id long,anchor long,core long,whole long,open int,start int,starts int"
    pieces = steps.keep(_map(texts.join(asked, "doc_id"), schema, cut_finer), "pieces")
    wholes = pieces.groupBy("anchor", "core", "whole").agg(*first, F.count("*").alias("places"))
    wholes = steps.keep(wholes, "wholes")
    differ = F.count("*") > 1
    differ = differ if earlier else differ & (F.min("places") == 1)  # else all are settled
    cores = wholes.groupBy("anchor", "core").agg(F.sum("places").alias("n"), differ.alias("differ")).where("n > 1").drop("n")
    wholes = steps.keep(wholes.join(steps.keep(cores, "cores"), ["anchor", "core"]), "shared-wholes")
    matched = steps.keep(pieces.join(wholes, ["anchor", "core", "whole"]).withColumn("settled", settled), "matched")
    steps.drop(spark, "pieces", "wholes", "cores", "shared-wholes")

    # Of equal pieces those in the first document stand for all.
    is_asked = (F.col("open") == 1) & ~F.col("settled")
    asked = matched.where("differ and doc_id = first").select("doc_id", "anchor", "start", "starts", is_asked.cast("int").alias("open"))
    asked = asked.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "starts", "open")).alias("pieces"))

    def cut_passages(batch: pa.RecordBatch, i: int) -> Iterator[list[np.ndarray]]:
        rolling, asked_pieces = RollingHash(units(batch.column(1)[i].as_py())), batch.column(2)[i].as_py()
        piece, start = passages_of(rolling, asked_pieces, length)
        anchor, is_open = (np.array([p[k] for p in asked_pieces], dtype=np.int64)[piece] for k in ("anchor", "open"))
        yield [np.full(len(piece), batch.column(0)[i].as_py()), anchor, is_open, start, rolling.of(start, start + length)]

    single = steps.keep(_map(texts.join(asked, "doc_id"), "doc_id long,anchor long,open int,start int,passage long", cut_passages), "passages")
    elsewhere = single.groupBy("anchor", "passage").agg(*first, F.count("*").alias("places")).where("places > 1")
    single = single.where("open = 1").join(steps.keep(elsewhere, "elsewhere"), ["anchor", "passage"])
    single = single.where("first < doc_id") if earlier else single
    found = [looked_up.where("settled"), matched.where("settled and open = 1"), single.withColumn("starts", F.lit(1))]
    columns = ["start", "starts", *(["first", "first_start"] if earlier else [])]
    runs = reduce(DataFrame.union, [f.select("doc_id", *columns) for f in found])
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found"))


def covered(found: list[dict] | None, length: int, units: int) -> np.ndarray:
    """Which of a text's units lie in a passage that starts in one of the runs ``found``."""
    steps = np.zeros(units + 1, dtype=np.int64)
    if found:
        runs = np.array([(r["start"], r["start"] + r["starts"] - 1 + length) for r in found])
        np.add.at(steps, np.minimum(runs[:, 0], units), 1)
        np.add.at(steps, np.minimum(runs[:, 1], units), -1)
    return np.cumsum(steps[:-1]) > 0


def stretches(chosen: np.ndarray) -> int:
    """Number of maximal runs of chosen units."""
    return int(np.count_nonzero(np.diff(chosen.astype(np.int8), prepend=0) == 1))
