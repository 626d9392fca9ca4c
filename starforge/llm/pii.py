"""Find and remove personal data: patterns first, then the words that give a protected value away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import in_chunks, let, row_key, running
from starforge.session import materialize

#: Patterns by kind. Each begins where a run of its characters begins (or the last match ended) and never gives
#: characters back, so that long runs without a match are read once.
PATTERNS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kind of the spans that the co-occurrence estimate adds.
TERM = "term"
#: A term is a run of at least three letters. Its neighbours are no letters, digits or signs of an address.
BEFORE_TERM, AFTER_TERM = r"(?<![\p{L}\p{M}\p{N}@._%+-])", r"(?![\p{L}\p{M}\p{N}@_%+-])"
TERM_PATTERN = BEFORE_TERM + r"\p{L}{3,}+" + AFTER_TERM
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def matches_at(text: Column, pattern: Column | str) -> Column:
    """All matches of a pattern as an array of (start, end, value), in code points from 0.

    The text between the matches gives their positions.
    """
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.split(text, pattern, -1), lambda value, gap: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))

    def span(step: Column, before: Column) -> Column:
        start = before + step["gap"]
        return F.struct(start.alias("start"), (start + F.char_length(step["value"])).alias("end"), step["value"].alias("value"))

    def placed(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: s["gap"] + F.char_length(s["value"]))
        return F.zip_with(steps, running(lengths, lambda a, b: a + b), span)

    # The text after the last match has no value.
    walked = let(F.filter(steps, lambda s: s["value"].isNotNull()), placed)
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check (every second digit from the right doubled)."""

    def digit(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda s, i: s + digit(i))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return F.regexp_like(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(8, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Valid matches of all patterns as an array of (kind, start, end, value), by kind as listed, then by start."""

    def spans_of(kind: str, pattern: str) -> Column:
        valid = F.filter(matches_at(text, pattern), lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))

    return F.concat(*[spans_of(kind, pattern) for kind, pattern in PATTERNS.items()]).cast(f"array<{_SPAN}>")


def terms_of(text: Column) -> Column:
    """The distinct terms of a whole text, as written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0)))


def lower_terms(text: Column) -> Column:
    return F.array_distinct(F.transform(terms_of(text), F.lower))


def revealing_terms(found: DataFrame, docs: DataFrame, disclosure: float, support: int) -> DataFrame:
    """Per row of ``found`` the terms that give away at least ``disclosure`` of the information of a protected value in it.

    The information of a protected value (an entity) is -log2 of the share of documents
    that hold it. What a term reveals is the pointwise mutual information of the two,
    counted over whole documents. Pairs seen in fewer than ``support`` documents are no
    evidence. Entities that stand in the same documents count as one, and so do terms:
    a list of thousands of addresses is thus not paired with each of its words.
    """
    same_rows = [F.expr("bit_xor(distinct xxhash64(row))").alias("rows_hash"), F.expr("count(distinct xxhash64(row))").alias("rows"), F.count("*").alias("times")]
    held = found.select("row", F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"])))).alias("entity"))
    entities = held.groupBy("entity").agg(*same_rows).where(F.col("rows") >= support)
    asked = held.join(entities.select("entity", F.struct("rows_hash", "times").alias("entities")), "entity").select("row", "entities").distinct()
    asked = materialize(asked, "entities-in-rows")
    words = found.join(asked.select("row").distinct(), "row").select("row", F.explode(lower_terms(F.col("text"))).alias("term"))
    words = materialize(words, "terms-in-rows")
    terms = words.groupBy("term").agg(*same_rows).where(F.col("rows") >= support).select("term", F.struct("rows_hash", "times").alias("terms"))
    terms = materialize(terms, "terms")
    in_rows = words.join(terms, "term").groupBy("row", "term", "terms").agg(F.count("*").alias("copies")).groupBy("row", "terms").agg(F.max("copies").alias("copies"))

    together = in_rows.join(asked, "row").groupBy("entities", "terms").agg(F.count("*").alias("rows_together"), F.sum("copies").alias("together"))
    together = together.where(F.col("rows_together") >= support).join(terms, "terms")
    corpus = docs.select(F.explode(lower_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("in_corpus"))
    share = F.col("entities.times") / F.col("documents")
    telling = (
        together.join(corpus, "term")
        .join(F.broadcast(docs.agg(F.count("*").alias("documents"))))  # one row
        .withColumn("revealed", F.log2(F.col("together") / F.col("in_corpus") / share))
        .where((share < 1) & (F.col("revealed") >= -F.log2(share) * disclosure))
        .select("entities", "term")
    )
    return words.join(asked, "row").join(telling, ["entities", "term"]).groupBy("row").agg(F.collect_set("term").alias("telling"))


def term_spans(text: Column, spans: Column, telling: Column) -> Column:
    """Every occurrence of the ``telling`` terms in a text as spans, without those inside ``spans``."""
    written = F.filter(terms_of(text), lambda w: F.array_contains(telling, F.lower(w)))
    pattern = F.concat(F.lit(BEFORE_TERM + "(?:"), F.array_join(written, "|"), F.lit(")" + AFTER_TERM))
    outside = F.filter(matches_at(text, pattern), lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))
    return F.transform(outside, lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"], t["end"], F.lower(t["value"]).alias("value")))


def personal_spans(docs: DataFrame, disclosure: float = 0.9, support: int = 3) -> DataFrame:
    """Personal data in every document: row, doc_id, spans (patterns) and terms (spans that the estimate adds).

    ``docs`` has doc_id and text; null texts count as empty. ``row`` is the key of
    :func:`starforge.llm.text.row_key`; exact repeats of a row each get a result.
    """
    spans = pattern_spans(F.coalesce("text", F.lit("")))
    based = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("row"), spans.alias("spans"))
    kept = F.when(F.size("spans") > 0, F.col("text")).alias("text")
    found = materialize(based.select("doc_id", "row", "spans", kept), "pattern-spans")
    some = found.where(F.size("spans") > 0)
    telling = revealing_terms(some, docs, disclosure, support)
    terms = term_spans(F.col("text"), F.col("spans"), F.col("telling")).cast(f"array<{_SPAN}>")
    added = some.join(telling, "row").select("row", terms.alias("terms")).dropDuplicates(["row"])
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    return found.join(added, "row", "left").select("row", "doc_id", "spans", F.coalesce("terms", none).alias("terms"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each kind, a hash of the pattern spans and the list of all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_spans(docs).select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(span_list(F.col("spans")), 256).alias("base_sha256"),
        span_list(F.concat("spans", "terms")).alias("spans"),
    )


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; other columns stay.

    Pattern spans are generalised to ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``,
    telling words are removed as ``[term]``. Overlapping spans become one, named after
    the first. Texts without spans, null ones included, stay as they are.
    """
    spans = personal_spans(docs).select("row", F.array_sort(F.transform(F.concat("spans", "terms"), lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("cuts"))
    spans = spans.where(F.size("cuts") > 0).dropDuplicates(["row"])
    columns = docs.columns
    keyed = docs.select(F.struct(*columns).alias("doc"), row_key(F.col("doc_id"), F.col("text")).alias("row")).join(spans, "row", "left")
    text = F.col("doc.text")

    def written(chunk: Column) -> Column:
        """The text from where the cuts before this chunk end, up to its last cut, with the cuts replaced."""
        begin, last = F.get(chunk, F.lit(0))["after"], F.element_at(chunk, -1)["start"]

        def replaced(part: Column) -> Column:
            kept = lambda s: F.concat(F.substring(part, s["after"] - begin + 1, s["start"] - s["after"]), F.lit("["), s["kind"], F.lit("]"))
            return F.array_join(F.transform(chunk, lambda s: F.when(s["start"] >= s["after"], kept(s)).otherwise("")), "")

        return let(F.substring(text, begin + 1, F.greatest(last - begin, F.lit(0))), replaced)

    ends = F.transform("cuts", lambda s: s["end"])
    placed = F.zip_with("cuts", running(ends, F.greatest), lambda s, after: F.struct(s["start"], s["kind"], after.alias("after")))
    done = F.array_join(let(placed, lambda p: F.transform(in_chunks(p), written)), "")
    cleaned = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(done, F.substring(text, F.array_max(ends) + 1, F.char_length(text))))
    return keyed.select(*[cleaned.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns])
