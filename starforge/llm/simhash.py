"""Near-duplicate groups by SimHash fingerprints and an inverted index over their byte positions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import map_texts
from starforge.operators.components import connected_components
from starforge.session import materialize

BYTES = 8
#: Fingerprints link up to this many differing bits.
DISTANCE = 2
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased and words are joined by one space. A bit is set if more than
    half of the shingles' XXH64 values have it. Texts with fewer words have one
    shingle; texts without words have fingerprint 0.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    last = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, last)])
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BYTES)
    counts = sum(np.unpackbits(rows[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(rows), 65536))
    return int.from_bytes(np.packbits(counts * 2 > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""

    def make() -> Callable[[str], tuple]:
        return lambda text: (_signed(fingerprint(text, shingle)),)

    return map_texts(docs.select("doc_id", "text"), "bits long", make)


#: The two byte positions that the lists of each number leave open.
OPEN_BYTES = np.array(list(combinations(range(BYTES), DISTANCE)))
#: Every change of one or two bits in two bytes.
FLIPS = np.array([1 << a | 1 << b for a in range(8 * DISTANCE) for b in range(a + 1)])
#: Members of posting lists that are connected at once.
MEMBERS = 1 << 18


def connect_lists(positions: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) inside posting lists: every member but one of each group of near fingerprints, with that one.

    ``positions`` and ``sizes`` have a value per list, ``bits`` the members of all lists
    one after another. Members differ in two bytes only, so a member's neighbours are
    looked up by value, one lookup for every way to change two bits.
    """
    shift = 8 * np.repeat(OPEN_BYTES[positions], sizes, axis=0)
    value = (bits >> shift[:, 0] & 0xFF) << 8 | bits >> shift[:, 1] & 0xFF
    key = np.repeat(np.arange(len(sizes)), sizes) << 16 | value
    order = np.argsort(key)
    key, bits = key[order], bits[order]
    ends = []
    for flip in FLIPS:
        there = np.minimum(np.searchsorted(key, key ^ flip), len(key) - 1)
        near = np.flatnonzero((key[there] == key ^ flip) & (there > np.arange(len(key))))
        ends.append((near, there[near]))
    left, right = (np.concatenate(e) for e in zip(*ends))
    first, before = np.arange(len(key)), None
    while before is None or (first != before).any():
        before = first.copy()
        np.minimum.at(first, right, before[left])
        np.minimum.at(first, left, before[right])
    linked = np.flatnonzero(first < np.arange(len(key)))
    return bits[linked], bits[first[linked]]


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``bits``) within two bits of each other.

    Fingerprints within two bits share at least six of eight bytes at their positions.
    The inverted index is keyed by every choice of six positions with their values, so
    exactly the pairs that reach this count meet in a list, which thus holds at most
    65,536 members. Distances are verified there, and a list gives at most one link a
    member, however many are alike.
    """
    keys = []
    for number, open_bytes in enumerate(OPEN_BYTES.tolist()):
        mask = ~sum(0xFF << (8 * byte) for byte in open_bytes) & (2**64 - 1)
        keys.append(F.struct(F.lit(number).alias("positions"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("shared")))
    postings = prints.select("bits", F.inline(F.array(*keys)))
    lists = postings.groupBy("positions", "shared").agg(F.count("*").alias("members")).where("members > 1")
    # Spark sizes the postings as if each fingerprint had one, so left alone it would broadcast millions of lists.
    met = postings.join(lists.drop("members").hint("merge"), ["positions", "shared"])
    met = met.groupBy("positions", "shared").agg(F.collect_list("bits").alias("members")).select("positions", "members")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, members = batch.column(0).to_numpy(), batch.column(1)
            ends = np.cumsum(sizes := np.asarray(members.value_lengths()))
            bits, start = members.flatten().to_numpy(), 0
            while start < len(sizes):
                done = ends[start] - sizes[start]
                stop = max(start + 1, int(np.searchsorted(ends, done + MEMBERS, side="right")))
                links = connect_lists(positions[start:stop], sizes[start:stop], bits[done : ends[stop - 1]])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])
                start = stop

    return met.mapInArrow(connect, "a long,b long").distinct()


def _signed(value: int) -> int:
    return (value ^ (1 << 63)) - (1 << 63)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked; component_id
    is the smallest doc_id reachable over links, the document's own included. Equal
    fingerprints are handled as one until the end. Null and empty texts share
    fingerprint 0; repeated rows get a row each.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("bits"))).withColumnRenamed("id", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    firsts = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = materialize(rooted.join(firsts, "component").select("bits", "component_id"), "groups")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; all columns stay.

    Of rows that repeat id and text one stays. Rows without an id cannot be told apart
    by group and stay as they are.
    """
    named = docs.where("doc_id is not null")
    first = near_duplicate_groups(named, shingle).where("doc_id = component_id").select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))
