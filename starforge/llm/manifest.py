"""Merkle manifest of a dataset: a digest per row, one root, and for every row the digests that prove it belongs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import dense_ids
from starforge.session import materialize

#: Nodes under one parent, as a power of two.
FAN_BITS = 3
#: Levels nested into one row: a block holds up to 8 ** 4 nodes.
BLOCK_LEVELS = 4
_NO_PATH = "cast(array() as array<struct<before:string,after:string>>)"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values as text: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    written = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in written]
    return F.sha2(F.concat(*parts), 256)


def levels_above(nodes: Column) -> Column:
    """How often so many nodes must be grouped until one remains."""
    return F.when(nodes > 1, F.floor((F.char_length(F.bin(nodes - 1)) + FAN_BITS - 1) / FAN_BITS)).otherwise(0).cast("int")


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """Group away the digits of ``place``, last one first, until one row per block is left.

    ``nodes`` has tree, place (from 0), rest (levels above) and node, a struct that
    begins with its digest. A group's digest is that of its children's, unless its tree
    needs no further level. All groupings use one shuffle, by block.
    """
    digits = [f"digit{i}" for i in range(BLOCK_LEVELS)]
    digit = lambda i: F.shiftright("place", FAN_BITS * i).bitwiseAND(F.lit(2**FAN_BITS - 1)).cast("int")
    block = F.shiftright("place", FAN_BITS * BLOCK_LEVELS)
    rows = nodes.select("tree", "rest", block.alias("block"), *[digit(i).alias(d) for i, d in enumerate(digits)], "node")
    rows = rows.repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        above = digits[level + 1 :]
        children = F.sort_array(F.collect_list(F.struct(digits[level], "node")))
        rows = rows.groupBy("tree", "rest", "block", *above).agg(F.transform(children, lambda c: c["node"]).alias("children"))
        own = F.transform("children", lambda c: c["digest"])
        digest = F.when(F.col("rest") > level, F.sha2(F.array_join(own, ""), 256)).otherwise(F.get(own, F.lit(0)))
        rows = rows.select("tree", "rest", "block", *above, F.struct(digest.alias("digest"), F.col("children")).alias("node"))
    return rows.select("tree", "rest", F.col("block").alias("place"), "node")


def roll_up(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks over ``nodes``, blocks over those blocks and so on, until every tree has one."""
    tiers = []
    while True:
        tiers.append(materialize(nested_blocks(nodes), "blocks"))
        levels -= BLOCK_LEVELS
        if levels <= 0:
            return tiers
        rest = F.greatest(F.col("rest") - BLOCK_LEVELS, F.lit(0))
        nodes = tiers[-1].select("tree", "place", rest.alias("rest"), F.struct("node.digest").alias("node"))


def paths_down(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, node, path) for all nodes; ``tops`` has the path above each tree.

    Inside a block the children are exploded level by level, each with the digests before
    and after it, so that only whole blocks are joined to what lies above them.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        rows = tier.join(above, ["tree", "place"])
        for level in reversed(range(BLOCK_LEVELS)):
            own = F.transform("node.children", lambda c: c["digest"])
            rows = rows.select("tree", "rest", "place", "path", own.alias("own"), F.posexplode("node.children").alias("at", "node"))
            before, after = F.slice("own", F.lit(1), F.col("at")), F.slice("own", F.col("at") + 2, F.size("own"))
            step = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
            path = F.when(F.col("rest") > level, F.concat(step, "path")).otherwise(F.col("path"))
            rows = rows.select("tree", "rest", (F.shiftleft("place", FAN_BITS) + F.col("at")).alias("place"), "node", path.alias("path"))
        above = rows.select("tree", "place", "path")
    return rows.select("tree", "place", "node", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a digest leads to along its path."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def proofs(leaves: DataFrame) -> DataFrame:
    """A Merkle tree per group and one over all groups: the columns of ``leaves``, subroot, root and path.

    ``leaves`` has group, id, digest and further columns, which are carried along; its
    rows stand in the order of group, id and digest, nulls first. While more than one
    node remains, every eight consecutive ones become the digest of their digests; what
    remains is the group's subroot, and the subroots lead to the root likewise. ``path``
    lists from the leaf upwards the digests before and after its own. Rows that repeat
    are leaves of their own; an empty table gives no rows.
    """
    numbered = dense_ids(leaves, ["group", "id", "digest"], "number", label="leaves").df
    sizes = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("leaves"))
    trees = dense_ids(sizes.withColumn("rest", levels_above(F.col("leaves"))), ["group"], "tree", label="trees")
    deepest = trees.df.agg(F.max("rest")).first()[0] or 0
    first = trees.df.select(F.col("group").alias("of"), "first", "rest", "tree")
    carried = F.struct("digest", *[c for c in leaves.columns if c != "digest"])
    nodes = numbered.join(first, F.col("group").eqNullSafe(F.col("of")))
    tiers = roll_up(nodes.select("tree", (F.col("number") - F.col("first")).alias("place"), "rest", carried.alias("node")), deepest)

    height = levels_above(F.lit(trees.rows))
    subroots = tiers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), height.alias("rest"), F.struct("node.digest").alias("node"))
    top_levels = 0
    while 2 ** (FAN_BITS * top_levels) < trees.rows:
        top_levels += 1
    top = roll_up(subroots, top_levels)
    roots = top[-1].select("tree", F.col("node.digest").alias("root"))
    none = roots.select("tree", F.expr(_NO_PATH).alias("path"))
    above = paths_down(top, none).select(F.col("place").alias("tree"), F.col("node.digest").alias("subroot"), "path")
    found = paths_down(tiers, above.select("tree", "path"))
    ends = above.drop("path").crossJoin(roots.select("root"))  # one root
    return found.join(ends, "tree").select(*[F.col("node")[c].alias(c) for c in leaves.columns], "subroot", "root", "path")


def document_leaves(docs: DataFrame) -> DataFrame:
    """Leaves of a table of documents, grouped by language."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return docs.select(F.col("lang").cast("string").alias("group"), F.col("doc_id").alias("id"), row_digest(columns).alias("digest"))


def tamper_check(docs: DataFrame) -> DataFrame:
    """Prove every document after a third of them had A-Z in their text put in lower case.

    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the digests beside the
    path), folded_root (where the text as it is now leads to) and verified (whether that
    is the root). Nulls are values of their own; repeated rows are listed each.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    now = F.when(altered, row_digest([*columns, lowered]))
    leaves = docs.select(
        F.col("lang").cast("string").alias("group"),
        F.col("doc_id").alias("id"),
        row_digest([*columns, F.col("text")]).alias("digest"),
        now.alias("altered"),
    )
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = proofs(leaves).withColumn("folded_root", fold(F.coalesce("altered", "digest"), F.col("path")))
    return folded.select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(beside, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
