"""Remove byte strings that occur more than once in a collection of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.reference_blocks import covered, repeated_starts, stretches

#: Bytes whose hash anchors a block.
ANCHOR_BYTES = 32
#: A fixed random value for every byte.
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)


def byte_values(text: str) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Cut every byte covered by a string of ``min_bytes`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; matches never cross documents; strings are judged on
    the texts as they came. Returns doc_id, n_bytes, n_removed, n_spans (removed runs)
    and kept (the other bytes). Null texts are empty. ``doc_id`` names a document:
    rows that repeat it share what is found, and exact repeats of a row are copies.
    """
    found = repeated_starts(docs, byte_values, min_bytes, ANCHOR_BYTES, earlier=False)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(found, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [cut_bytes(t.as_py(), f.as_py(), min_bytes) for t, f in zip(batch.column(1), batch.column(2))]
            arrays = [pa.array([r[i] for r in out], type=t) for i, t in enumerate([pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, "doc_id long,n_bytes long,n_removed long,n_spans long,kept binary")


def cut_bytes(text: str, found: list[dict] | None, min_bytes: int) -> tuple[int, int, int, bytes]:
    data = text.encode("utf-8", "replace")
    gone = covered(found, min_bytes, len(data))
    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
    return len(data), int(gone.sum()), stretches(gone), kept


def kept_bytes_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay."""
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
