"""Remove passages that an earlier document already has, by parsing documents against all others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.reference_blocks import repeated_starts

#: Words whose hash anchors a block.
ANCHOR_WORDS = 8


def word_values(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def parse(found: list[dict], min_words: int) -> list[tuple[int, int, int, int]]:
    """Greedy factors of a text: (start, end, source document, start in the source), in order and disjoint.

    ``found`` are runs of passages with the place of an equal run in an earlier document.
    Runs that continue each other in the source are one copy. Each factor takes the
    copy that reaches furthest from where the factor before it ended.
    """
    copies = []
    for shift, r in sorted(((r["first"], r["first_start"] - r["start"]), (r["start"], r["starts"])) for r in found):
        start, end = r[0], r[0] + r[1] - 1 + min_words
        if copies and copies[-1][2] == shift and start <= copies[-1][1]:
            copies[-1][1] = max(end, copies[-1][1])
        else:
            copies.append([start, end, shift])
    copies.sort()
    factors, at, i = [], 0, 0
    while i < len(copies):
        at, best = max(at, copies[i][0]), copies[i]
        while i < len(copies) and copies[i][0] <= at:
            best = max(best, copies[i], key=lambda copy: copy[1])
            i += 1
        _, end, (source, shift) = best
        if end > at:
            factors.append((at, end, source, at + shift))
            at = end
    return factors


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut every passage of ``min_words`` or more words that also starts in a document with a smaller doc_id.

    A relative Lempel-Ziv parse with the whole table as reference: documents are cut
    into reference blocks, all of them indexed; a document's blocks found in earlier
    documents are copied whole, and where a copy begins or ends inside a block each
    passage across that boundary is looked up as well. Copies are then taken greedily
    as factors, each naming the document and the word that it is copied from.

    Returns doc_id, n_words, n_removed, factors (start, end, source, source_start; in
    words, end exclusive) and kept (the other words joined by one space). Null texts are
    empty. ``doc_id`` names a document: rows that repeat it share what is found.
    """
    found = repeated_starts(docs, word_values, min_words, ANCHOR_WORDS, earlier=True)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(found, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [cut_text(t.as_py(), f.as_py(), min_words) for t, f in zip(batch.column(1), batch.column(2))]
            arrays = [pa.array([r[i] for r in out], type=t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    names = ["doc_id", "n_words", "n_removed", "factors", "kept"]
    factor = pa.struct([(name, pa.int64()) for name in ("start", "end", "source", "source_start")])
    types = [pa.int64(), pa.int64(), pa.list_(factor), pa.string()]
    fields = "array<struct<start:long,end:long,source:long,source_start:long>>"
    return rows.mapInArrow(cut, f"doc_id long,n_words long,n_removed long,factors {fields},kept string")


def cut_text(text: str, found: list[dict] | None, min_words: int) -> tuple[int, int, list, str]:
    words = text.encode("utf-8", "replace").split()
    factors, kept, at = parse(found or [], min_words), [], 0
    for start, end, *_ in factors:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), factors, b" ".join(kept).decode()


def kept_text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words that stay."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
