"""Mix sources to target weights: how many words of every document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.llm.text import word_count
from starforge.session import materialize

#: Each source's documents are sorted inside this many equal ranges of their random keys. Keys are uniform, so
#: the largest source is spread as evenly as the others.
KEY_RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """One row per source: source_no, source, source_size and its target number of words.

    Sources in code-point order, null last, take the ``weights`` in turn. A target is
    the source's weight times one common level, but at most ``max_epochs`` times its
    size. With sources sorted by the level at which they reach that limit, the common
    level is the highest of "what is left after filling all sources before this one,
    divided by the weights from here on".
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = total.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    capped = numbered.withColumn("weight", F.get(cycle, F.col("source_no") % len(weights))).withColumn(
        "cap", F.col("source_size") * float(max_epochs)
    )
    by_level = W.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = W.partitionBy()
    wanted = F.sum("source_size").over(everything) * float(share)
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    level = capped.withColumn("level", (wanted - before) / rest)
    return level.select(
        "source_no",
        "source",
        "source_size",
        F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """Words each document gives to a mix that holds ``share`` times all words of ``docs``.

    ``docs`` has doc_id, text and source. Every document gets a random key from a hash
    of its id; a source's documents are taken in key order, whole passes first
    (epochs), then a last partial pass that ends exactly at the source's budget, so
    that its last document may give only its first words. Running totals are sums per
    key range plus sums inside each range, hence no source passes through one task.

    Returns doc_id, size, source_size, target, taken (words taken, repeats counted)
    and text_hash (XXH64 of the text, to tell rows with a null or repeated id apart). Null texts have size 0 and give nothing; repeated rows count each;
    a table without rows gives none. Reruns give the same result.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("key"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "sizes",
    ).withColumn("key_range", F.shiftrightunsigned("key", 64 - KEY_RANGE_BITS))
    targets = source_targets(sizes, weights, share, max_epochs).withColumnRenamed("source", "target_source")
    keyed = sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("source", "target_source")

    ranges = keyed.groupBy("source_no", "key_range").agg(F.sum("size").alias("range_size"))
    earlier = W.partitionBy("source_no").orderBy("key_range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.select("source_no", "key_range", F.sum("range_size").over(earlier).alias("in_ranges"))
    inside = W.partitionBy("source_no", "key_range").orderBy("key", "doc_id", "text_hash").rowsBetween(W.unboundedPreceding, -1)
    placed = (
        keyed.withColumn("in_range", F.sum("size").over(inside))
        .join(ranges, ["source_no", "key_range"])
        .withColumn("before", F.coalesce("in_ranges", F.lit(0)) + F.coalesce("in_range", F.lit(0)))
        .withColumn("budget", F.round("target").cast("long"))
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    last_pass = F.col("budget") - F.col("epochs") * F.col("source_size")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), last_pass - F.col("before")))
    return placed.withColumn("epochs", epochs).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + partial).cast("long").alias("taken"),
        "text_hash",
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The documents that :func:`mix` takes words of: their columns, then size, source_size, target and taken."""
    plan = mix(docs, weights, share, max_epochs).where("taken > 0").dropDuplicates(["doc_id", "text_hash"])
    added = ["size", "source_size", "target", "taken"]
    own = [F.col(f"d.{c}") for c in docs.columns if c not in added]
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.xxhash64("d.text") == F.col("p.text_hash"))
    return docs.alias("d").join(plan.alias("p"), same).select(*own, *[F.col(f"p.{c}") for c in added])
