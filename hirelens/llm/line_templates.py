"""Drop lines that recur across documents, found as templates of a fixed-depth tree.

A line's leaf is given by its number of words and its first words, as in log parsing;
words with digits count as variable fields from the start.  Where a leaf holds
different lines, the words that most of them have at a place form its template, the
other places being variable, and lines that agree with enough of it after the first
words belong to it.  The others are grouped by further words that they share, and each
group has its own template.  A line that agrees with none is a template of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.tables import pin

#: Leading words that lead to a leaf, and the share of a line's other words that must agree with a template of the leaf.
DEPTH, ALIKE = 3, 0.7
#: Different texts in which a template of few words recurs before it is dropped, the least for long ones, and the words that lower it by one.
TEXTS, LEAST_TEXTS, STEP = 6, 2, 4


def masked(line: Column) -> Column:
    """A trimmed line in which each word with a digit is a variable field."""
    line = F.trim(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*[0-9]\S*", "<*>")).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with its leaf and the texts it must recur in; ``copy`` names the text, so that equal texts count once.

    Lines too short for a template are compared as they are, and only if they have letters: numbers, brackets and
    rules recur by chance.
    """
    words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    short = F.col("words") <= DEPTH
    return (
        docs.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .withColumn("line", F.trim("line"))
        .withColumn("size", F.octet_length("line"))
        .withColumn("words", words)
        .where(~short | F.col("line").rlike(r"\p{L}"))
        .withColumn("line", F.when(short, F.col("line")).otherwise(masked(F.col("line"))))
        .withColumn("needed", F.greatest(F.lit(LEAST_TEXTS), TEXTS - F.floor(F.col("words") / STEP)).cast("int"))
        .withColumn("leaf", F.xxhash64("words", F.substring_index("line", " ", DEPTH)))
        .withColumn("whole", F.xxhash64("line"))
    )


def _generalised(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The template of each line (``whole``) that shares its leaf with different lines and agrees with one of its templates.

    Lines that don't agree with their node's template go on to a child of the node, by the most common word that
    some but not all lines of the node have at a place, until no lines with such a word are left.
    """
    kinds = lines.groupBy("leaf", "whole").agg(F.count(F.lit(1)).alias("seen"), F.any_value("needed").alias("needed"))
    mixed = kinds.groupBy("leaf").agg(F.count(F.lit(1)).alias("kinds"), F.sum("seen").alias("seen"), F.any_value("needed").alias("needed"))
    mixed = mixed.where("kinds > 1 and seen >= needed").select("leaf")
    words = pin(
        _lines(docs).join(mixed, "leaf").groupBy("leaf", "whole").agg(F.any_value("line").alias("line"))
        .select(F.col("leaf").alias("node"), "whole", F.posexplode(F.split("line", " ")).alias("place", "word"))
        .where(F.col("place") >= DEPTH)  # the words before are the same in all lines of a leaf
    )
    found = None
    while True:
        kinds = words.where(F.col("place") == DEPTH).groupBy("node").agg(F.count(F.lit(1)).alias("kinds"))
        counts = words.groupBy("node", "place", "word").agg(F.count(F.lit(1)).alias("n")).where("n > 1").join(kinds, "node")
        common = F.struct("n", "place", "word")
        sorted_out = pin(
            words.join(counts, ["node", "place", "word"], "left").groupBy("node", "whole")
            .agg(
                (F.count(F.when(2 * F.col("n") > F.col("kinds"), 1)) >= ALIKE * F.count(F.lit(1))).alias("agrees"),
                F.max(F.when(F.col("n") < F.col("kinds"), common)).alias("next"),
            )
        )
        part = sorted_out.where("agrees").select("whole", F.col("node").alias("template"))
        found = part if found is None else found.unionByName(part)
        left = sorted_out.where("not agrees and next is not null")
        if left.isEmpty():
            return found
        left = left.select("node", "whole", F.xxhash64("node", "next.place", "next.word").alias("child"))
        words = pin(words.join(left, ["node", "whole"]).select(F.col("child").alias("node"), "whole", "place", "word"))


def _copies(docs: DataFrame, repeated: DataFrame, share: float) -> DataFrame:
    """Texts (``copy``) that have at least ``share`` of their own bytes, and of another text's, in lines kept there."""
    lines = repeated.groupBy("copy", "keeper").agg(F.collect_set(F.struct("at", "size")).alias("lines"))
    lines = lines.select("copy", "keeper", F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["size"]).alias("shared"))
    sizes = docs.select(F.xxhash64("text").alias("copy"), F.octet_length("text").alias("size")).distinct()
    both = lines.join(sizes, "copy").where(F.col("shared") >= share * F.col("size")).drop("size")
    both = both.join(sizes.withColumnRenamed("copy", "keeper"), "keeper").where(F.col("shared") >= share * F.col("size"))
    return both.select("copy").distinct()


def drop_recurring_lines(docs: DataFrame, leave_copies: float | None = None) -> DataFrame:
    """The rows of ``docs`` without the lines whose template recurs in enough different texts.

    Enough is six for lines of one to three words, one less for every four words more, and two from 16 words on.

    The text of the smallest ``doc_id`` keeps such a line, and so do exact copies of that text, so no passage is
    lost altogether.  All columns are kept; ``n_chars``, if there is one, follows the new text.  Null and empty
    texts stay as they are, and a text can become empty.  Only DataFrame operations are used.

    With ``leave_copies``, a text whose recurring lines are those of one other text, for at least this share of
    both, is left whole.  It is a copy rather than a text with common lines; a later search for near copies can then
    recognise and drop it, where it would otherwise leave a few remaining lines behind.
    """
    lines = pin(_lines(docs).select("doc_id", "copy", "at", "size", "needed", "leaf", "whole"))
    named = lines.join(_generalised(docs, lines), "whole", "left").select("doc_id", "copy", "at", "size", "needed", F.coalesce("template", "whole").alias("template"))
    named = pin(named)
    texts = named.groupBy("template", "copy").agg(F.min("doc_id").alias("doc_id"), F.any_value("needed").alias("needed"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "copy"))["copy"]
    recurring = (
        texts.groupBy("template").agg(F.count(F.lit(1)).alias("texts"), F.any_value("needed").alias("needed"), first.alias("keeper"))
        .where("texts >= needed").select("template", "keeper")
    )
    repeated = named.join(recurring, "template").where("copy != keeper")
    if leave_copies is not None:
        repeated = repeated.join(_copies(docs, repeated, leave_copies), "copy", "left_anti")
    dropped = repeated.groupBy("copy").agg(F.collect_set("at").alias("_dropped")).withColumnRenamed("copy", "_copy")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_dropped", at))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    out = docs.join(dropped, F.xxhash64(docs["text"]) == F.col("_copy"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(length))
    return out.select(*docs.columns)


def run_line_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet"))
