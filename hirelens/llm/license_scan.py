"""License scans by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and a template matches a block
that holds enough of the template's distinct words.  Template words are ordered
by how often they occur in all texts.  A block that reaches the threshold must
hold one of a template's few rarest words (its prefix), so only blocks with such a
word are joined with the templates and compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.textcolumns import ascii_lower

#: Phrases that name a license when their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Sentences of license texts and notices, matched by the words they share with a block.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance": "apache-2",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
#: Share of a template's distinct words that a block must hold.
CONTAINED = 0.8
#: Words at which the phrases and templates of one block may start; it goes on after that for the longest phrase, for templates for the longest template.
STRIDE = 64

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words in order: runs of ASCII letters and digits, in lower case, and of other characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAKS), "")


def _templates(docs: DataFrame, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """A row for each template and prefix word; their number is that of words in the given templates."""
    known = [(t.split(), label, t in phrases) for t, label in (phrases | templates).items()]
    vocabulary = sorted({w for words, _, _ in known for w in words})
    spark = docs.sparkSession
    counts = (
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .where(F.col("word").isin(vocabulary))
        .groupBy("word").count()
    )
    seen = {r["word"]: r["count"] for r in counts.collect()}
    reach = {kind: STRIDE - 1 + max(len(t.split()) for t in texts or [""]) for kind, texts in ((True, phrases), (False, templates))}
    rows = []
    for words, label, in_a_row in known:
        order = sorted(set(words), key=lambda w: (seen.get(w, 0), w))
        needed = math.ceil(CONTAINED * len(order))
        rows += [(w, words, order, needed, label, in_a_row, reach[in_a_row]) for w in order[: len(order) - needed + 1]]
    return spark.createDataFrame(
        rows, "prefix string, words array<string>, distinct array<string>, needed int, label string, in_a_row boolean, reach int"
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licenses named or quoted in each row's whole text.

    Returns ``doc_id``; ``n_words``; ``n_places``, ``first_word`` and ``last_word`` (how often the words of a
    phrase stand in a row, and where the first and last of these places start); ``phrase_labels``; ``labels``
    (of templates too); and ``score``, the largest share of a template's words in a block that matches.
    Null and empty texts have no words.  Repeated rows come out each; other columns are ignored.
    """
    table = _templates(docs, phrases, templates)
    prefixes = sorted({r["prefix"] for r in table.select("prefix").collect()})
    longest = max(len(t.split()) for t in phrases | templates)
    size = F.size("words")
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(STRIDE))
    blocks = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, STRIDE + longest - 1).alias("block")))
    found = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
        .select("row", "doc_id", size.cast("long").alias("n_words"), F.filter(blocks, lambda b: F.arrays_overlap(b["block"], F.lit(prefixes))).alias("blocks"))
        .select("row", "doc_id", "n_words", F.explode_outer("blocks").alias("at"))
        .select("row", "doc_id", "n_words", "at.start", "at.block", F.explode_outer(F.array_intersect("at.block", F.lit(prefixes))).alias("prefix"))
    )
    within = F.slice("block", F.lit(1), F.col("reach"))
    shared = F.size(F.array_intersect(within, "distinct"))
    length = F.size("words")
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.size("block") - length, F.lit(STRIDE - 1))),
        lambda i: F.slice("block", i + 1, length) == F.col("words"),
    )
    fits = F.col("in_a_row") & (F.size("block") >= length) & (F.col("shared") == F.size("distinct"))
    matched = (
        found.join(F.broadcast(table), "prefix", "left")
        .withColumn("shared", F.when(F.size("block") >= F.col("needed"), shared))
        .withColumn("matches", F.coalesce(F.col("shared") >= F.col("needed"), F.lit(False)))
        # Of the prefix words that a block holds, the first one speaks for the pair.
        .withColumn("matches", F.col("matches") & (F.array_intersect("distinct", within)[0] == F.col("prefix")))
        .withColumn("places", F.when(F.col("matches") & fits, F.transform(places, lambda i: (i + F.col("start")).cast("long"))))
    )
    some = F.coalesce(F.size("places") > 0, F.lit(False))
    # A phrase's words mean little unless they stand in a row: "mit" is also a German word.
    matches = F.col("matches") & (~F.col("in_a_row") | some)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        matched.groupBy("row", "doc_id", "n_words")
        .agg(
            F.coalesce(F.sum(F.when(some, F.size("places"))), F.lit(0)).cast("long").alias("n_places"),
            F.min(F.when(some, F.array_min("places"))).alias("first_word"),
            F.max(F.when(some, F.array_max("places"))).alias("last_word"),
            joined(F.collect_set(F.when(some, F.col("label")))).alias("phrase_labels"),
            joined(F.collect_set(F.when(matches, F.col("label")))).alias("labels"),
            F.coalesce(F.max(F.when(matches, F.col("shared") / F.size("distinct"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score",
    )
