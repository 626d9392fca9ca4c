"""Text columns shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A word is a run of characters other than the space and the ASCII control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is calculated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_chunks(values: Column, size: int = 64) -> Column:
    """An array cut into arrays of ``size`` values; an empty one gives one empty chunk."""
    last = F.greatest(F.lit(0), F.floor((F.size(values) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(values, c * size + 1, F.lit(size)))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of some ints what ``add`` makes of 0 and all ints before it.

    ``add`` must be associative. Totals are taken per chunk first: appending to an array
    copies it, so that a single walk would take the square of its length.
    """
    none = F.expr("cast(array() as array<int>)")

    def walk(ints: Column, start: Column) -> Column:
        step = lambda s, x: F.struct(add(s["at"], x).cast("int").alias("at"), F.array_append(s["seen"], s["at"]).alias("seen"))
        return F.aggregate(ints, F.struct(start.cast("int").alias("at"), none.alias("seen")), step)["seen"]

    total = lambda chunk: F.aggregate(chunk, F.lit(0), lambda s, x: add(s, x).cast("int"))
    return let(in_chunks(values), lambda chunks: F.flatten(F.zip_with(chunks, walk(F.transform(chunks, total), F.lit(0)), walk)))


def row_key(doc_id: Column, text: Column) -> Column:
    """A key by which results find their row again.

    Exact repeats of a row share the key (and so share results); rows that only
    repeat the id do not.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("hash"), text.isNull().alias("missing"))


def map_texts(docs: DataFrame, results: str, make: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """Apply a function of one text to every row of ``docs`` (a carried column of any type, then the text).

    ``make`` runs once per task and returns the function; it gives the values of
    the columns ``results``, which follow the carried one. Null texts are passed as ``""``.
    """
    fields = [f.split() for f in results.split(",")]
    carried = docs.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            texts = batch.column(1)
            rows = [score(texts[i].as_py() or "") for i in range(batch.num_rows)]
            columns = list(zip(*rows)) if rows else [()] * len(fields)
            arrays = [pa.array(c, type=_ARROW[kind]) for (_, kind), c in zip(fields, columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [carried, *[name for name, _ in fields]])

    return docs.mapInArrow(run, StructType([docs.schema[0], *StructType.fromDDL(results).fields]))


_ARROW = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "int": pa.int32()}
