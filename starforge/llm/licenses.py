"""Find licence phrases and notices in documents by voting along diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starforge.llm.text import row_key

#: Phrases that name a licence wherever their words stand together, with their label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices. Most of their word pairs must be found near one diagonal.
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}
#: Everything but ASCII letters (in lower case), digits and characters outside ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2


def license_words(text: Column) -> Column:
    """The words of a text in lower case; ``lower`` maps no other letter onto one used in a template."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_pairs(words: Column) -> Column:
    """Hashes of all rolling word pairs."""
    return F.zip_with(words, F.slice(words, F.lit(GRAM), F.size(words)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def template_grams(templates: DataFrame) -> DataFrame:
    """One row per template and word pair: template, at (its position), hash, label, grams (pairs in all), phrase."""
    texts = templates.select(F.xxhash64("text", "label", "phrase").alias("template"), "label", "phrase", license_words(F.col("text")).alias("words"))
    pairs = texts.distinct().select("template", "label", "phrase", (F.size("words") - GRAM + 1).alias("grams"), F.posexplode(word_pairs(F.col("words"))).alias("at", "hash"))
    return pairs.where("hash is not null")


def common_templates(spark: SparkSession) -> DataFrame:
    """The phrases and notices above as a table (text, label, phrase)."""
    rows = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in NOTICES.items()]
    named = [F.struct(F.lit(t).alias("text"), F.lit(x).alias("label"), F.lit(p).alias("phrase")) for t, x, p in rows]
    return spark.range(1).select(F.inline(F.array(*named)))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, least_share: float = 0.8, drift: int = 2) -> DataFrame:
    """Licence phrases and notices of every document.

    All rolling word pairs are joined by hash to their positions in the templates. A hit
    votes for its diagonal: document position minus template position. A phrase stands
    where one diagonal has all its pairs. For notices the pairs on a diagonal and on the
    ``drift`` following ones count together, so that a few words may be missing or added.
    They lie within the template's length and the drift, each at most ``drift`` words
    from its place; at least ``least_share`` of the template's pairs must be there.

    ``notices`` (text, label) adds templates of any length, such as whole licence texts.
    Returns doc_id, n_words, n_base (places of phrases), first_word, last_word (their
    first and last start, null if none), base_labels, labels (notices too) and score
    (largest share of a template that was found). Null and empty texts have no words
    and no labels; repeated rows are reported each.
    """
    texts = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row"), license_words(F.col("text")).alias("words"))
    places = texts.select("row", F.posexplode(word_pairs(F.col("words"))).alias("position", "hash"))
    templates = common_templates(docs.sparkSession)
    if notices is not None:
        templates = templates.unionByName(notices.select("text", "label", F.lit(False).alias("phrase")))
    votes = places.join(template_grams(templates), "hash")
    template = ["row", "template", "label", "grams", "phrase"]
    diagonals = votes.groupBy(*template, (F.col("position") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("found"))
    along = W.partitionBy("row", "template").orderBy("start").rangeBetween(0, drift)
    together = F.array_distinct(F.flatten(F.collect_list("found").over(along)))
    merged = diagonals.withColumn("found", F.when(F.col("phrase"), F.col("found")).otherwise(together))
    merged = merged.withColumn("share", F.size("found") / F.col("grams"))
    is_base = F.col("phrase") & (F.col("share") == 1)
    is_hit = is_base | (~F.col("phrase") & (F.col("share") >= least_share))
    labelled = merged.groupBy("row").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set(F.when(is_hit, F.col("label")))), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"))
    return counted.join(labelled, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
