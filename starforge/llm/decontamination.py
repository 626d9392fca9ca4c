"""Find passages of benchmark items in documents, also with words replaced."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.text import row_key
from starforge.session import materialize

#: Word positions that each mask compares; the positions between them may differ.
MASKS = ((0, 1, 3, 5, 6), (0, 1, 3, 6, 7), (0, 2, 3, 7, 8))
SPAN = 1 + max(max(m) for m in MASKS)
#: Bits of the filter that documents are read against: 2 MB, whatever the size of the benchmark.
FILTER_BITS = 24
#: Benchmark items that are laid on a document at once; for more, the document is read several times.
ITEMS = 64
_WORDS = re.compile(r"\w+")


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in lower case and without punctuation."""
    words = _WORDS.findall((text or "").lower())
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))


def masked_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each mask the hash of the compared words at every position where ``SPAN`` words follow."""
    n, out = max(0, len(words) - SPAN + 1), []
    for number, mask in enumerate(MASKS):
        h = np.full(n, number + 1, dtype=np.uint64)
        for offset in mask:
            h = (h ^ words[offset : offset + n]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(31)
        out.append(h)
    return out


def _seeds(rows: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """(id, seed, at) for every masked hash of each row's text; with ``known`` only those whose filter bit is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for i, text in enumerate(batch.column(1)):
                for h in masked_hashes(word_hashes(text.as_py())):
                    at = np.arange(len(h)) if known is None else np.flatnonzero(_in_filter(known, h))
                    found.append((np.full(len(at), i), h[at].view(np.int64), at))
                    size += len(at)
                if size > 200_000 or (size and i == batch.num_rows - 1):
                    row, seed, at = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(seed), pa.array(at)], ["id", "seed", "at"])
                    found, size = [], 0

    return rows.mapInArrow(run, StructType([rows.schema["id"], *StructType.fromDDL("seed long,at long").fields]))


def _in_filter(known: np.ndarray, h: np.ndarray) -> np.ndarray:
    place = h & np.uint64(2**FILTER_BITS - 1)
    return (known[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap with one bit per seed value modulo 2**FILTER_BITS; at most 2**18 rows reach the driver."""
    place = F.col("seed").bitwiseAND(F.lit(2**FILTER_BITS - 1))
    words = seeds.select(place.alias("p")).selectExpr("shiftright(p, 6) as word", "shiftleft(1L, cast(p & 63 as int)) as bit")
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    known = np.zeros(2 ** (FILTER_BITS - 6), dtype=np.uint64)
    known[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return known


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int, window: int) -> tuple[float, int, int, int]:
    """How well the item agrees with the document when laid on it at ``shift``: (share, run, equal words, start).

    The share is the largest of equal words in any ``window`` words of the item, which
    start at document word ``start``; the run is the longest of equal words in a row.
    """
    window = min(window, len(item))
    at = np.arange(len(item)) + shift
    inside = (at >= 0) & (at < len(doc))
    equal = np.zeros(len(item), dtype=np.int64)
    equal[inside] = doc[at[inside]] == item[inside]
    sums = np.cumsum(np.concatenate([[0], equal]))
    shares = sums[window:] - sums[:-window]
    start = int(np.argmax(shares))
    edges = np.flatnonzero(np.diff(equal, prepend=0, append=0))
    run = int((edges[1::2] - edges[::2]).max(initial=0))
    return float(shares[start] / window), run, int(sums[-1]), max(0, start + shift)


def _overlaps(docs: DataFrame, benchmark: DataFrame, least_share: float, window: int, least_run: int) -> DataFrame:
    """Verified overlaps by the keys of both rows: (id, item, start, share, run, equal_words)."""
    items = benchmark.select(row_key(F.col("item_id").cast("long"), F.col("text")).alias("id"), "text").where("text is not null").distinct()
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("id"), "text").where("text is not null")
    wanted = materialize(_seeds(items), "benchmark-seeds")
    hits = materialize(_seeds(texts, seed_filter(wanted)), "document-seeds")
    lain = hits.join(wanted.toDF("item", "seed", "item_at"), "seed")
    shifts = lain.select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = shifts.groupBy("id", "item").agg(F.collect_list("shift").alias("shifts"))
    parts = F.ceil(F.count("*").over(W.partitionBy("id")) / ITEMS)
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("item"), parts)).join(items.toDF("item", "item_text"), "item")
    asked = pairs.groupBy("id", "part").agg(F.collect_list(F.struct("item", "item_text", "shifts")).alias("items"))
    rows = texts.join(asked, "id").select("id", "text", "items")
    fields = [rows.schema["id"], items.withColumnRenamed("id", "item").schema["item"]]
    fields += StructType.fromDDL("start long,share double,run long,equal_words long").fields

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, item, results = [], [], []
            for i in range(batch.num_rows):
                words = word_hashes(batch.column(1)[i].as_py())
                for c in batch.column(2)[i].as_py():
                    item_words = word_hashes(c["item_text"])
                    laid = [best_overlap(words, item_words, s, window) for s in c["shifts"]]
                    laid = [x for x in laid if x[0] >= least_share or x[1] >= least_run]
                    if laid:
                        row.append(i)
                        item.append(c["item"])
                        results.append(max(laid, key=lambda x: (*x[:3], -x[3])))
            share, run, equal, start = zip(*results) if results else [()] * 4
            ids = batch.column(0).take(pa.array(row, pa.int64()))
            items_found = pa.array(item, type=batch.column(2).type.value_type.field("item").type)
            numbers = [pa.array(start, pa.int64()), pa.array(share, pa.float64()), pa.array(run, pa.int64()), pa.array(equal, pa.int64())]
            yield pa.RecordBatch.from_arrays([ids, items_found, *numbers], [f.name for f in fields])

    return rows.mapInArrow(verify, StructType(fields))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, window: int = 20, least_run: int = 13) -> DataFrame:
    """Benchmark passages in documents: (doc_id, item_id, start, share, run, equal_words), one row per document and item.

    Documents and items are hashed under fixed masks that skip some word positions,
    so that a replaced word spoils few of the hashes. Equal hashes name a document,
    an item and how the two lie on each other; there, some ``window`` words of the
    item (all, if it has fewer) must agree in at least ``least_share`` of their
    places, or ``least_run`` words in a row must be equal. Words are compared in lower
    case without punctuation.

    ``benchmark`` has item_id and text. Items and documents with fewer than nine words
    give no evidence; null texts count as such. Exact repeats of a row are one; rows
    that only share an id, or have none, are judged each by its own text.
    """
    found = _overlaps(docs, benchmark, least_share, window, least_run).distinct()
    return found.select(F.col("id.id").alias("doc_id"), F.col("item.id").alias("item_id"), "start", "share", "run", "equal_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage (see ``benchmark_overlaps``), with all their columns.

    Rows are judged by their own text: null texts stay, repeated rows stay or go together.
    """
    found = _overlaps(docs, benchmark, 0.8, 20, 13).select(F.col("id").alias("_found")).distinct()
    return docs.join(found, row_key(docs["doc_id"], docs["text"]) == F.col("_found"), "left_anti")
