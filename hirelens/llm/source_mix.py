"""Mix sources to target weights along a curriculum.

Each source has a weight that rises or falls in a straight line over training.  The
weight's integral is the source's demand for words; inverting it gives the
time at which each of the source's words is due, and documents are sorted by it.
A source that is asked for more than it holds is gone through again, up to a limit.

Documents stand in a random but fixed order within their source.  Their places in
it are found from sums over small buckets, so a source of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.textcolumns import count_words
from hirelens.sources.tables import pin

#: Weights of the sources in order, repeating, and how each changes: 0.5 falls from 1.5 to 0.5 times its mean.
WEIGHTS, FALLS = (5.0, 2.0, 1.0), (-0.5, 0.0, 0.5)
#: How often a document may be taken.
MOST_TIMES = 3
#: Rows of a bucket on average.
BUCKET = 20_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, falls: tuple = FALLS) -> DataFrame:
    """Words due from each source: ``source``, ``source_size``, ``target`` and ``fall``.

    ``sizes`` has ``source`` and ``size``.  Targets share the sum of all sizes by weight.  None exceeds
    ``MOST_TIMES`` its source's size; what is cut off goes to the others by weight.  Filling the sources in the
    order of limit per weight finds the common level at once.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = lambda values: F.element_at(F.lit([float(v) for v in values]), F.col("turn") + 1)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(listed) - 1) % len(weights))
        .select("source", "source_size", turn(weights).alias("weight"), turn(falls).alias("fall"))
        .withColumn("limit", F.lit(float(MOST_TIMES)) * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    every = Window.partitionBy()
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("level", left / weight_left)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    return level.withColumn("common", common).select(
        "source", "source_size", F.least("limit", F.coalesce("common", F.lit(0.0)) * F.col("weight")).alias("target"), "fall"
    )


def due(share: Column, fall: Column) -> Column:
    """The time from 0 to 1 by which ``share`` of a source's demand is used up.

    The weight at time ``t`` is ``1 + fall * (1 - 2 t)`` times its mean, so the demand by then is ``(1 + fall) t - fall t^2``.
    """
    root = F.sqrt(F.greatest((1 + fall) * (1 + fall) - 4 * fall * share, F.lit(0.0)))
    return F.when(fall == 0, share).otherwise((1 + fall - root) / (2 * fall))


def assign(docs: DataFrame, targets: DataFrame, buckets: int) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``positions`` to rows with ``doc_id``, ``source`` and ``size``.

    ``positions`` has a time from 0 to 1 for each time a document is taken; it is empty for those left out.
    """
    spot = F.xxhash64("doc_id")
    rows = docs.withColumns({"_spot": spot, "_bucket": F.pmod(spot, F.lit(buckets))})
    sums = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    offsets = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("_source"), F.col("_bucket").alias("_at"), "_offset", "source_size", "target", "fall"
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_at"))
    )
    start = F.col("_offset") + F.col("_before")
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - passes * F.col("source_size")
    # The last pass ends with the document that brings the source nearest to its target.
    times = F.when(F.col("size") > 0, passes + (start + F.col("size") / 2 <= rest).cast("int")).otherwise(0).cast("int")
    when = lambda i: due((i * F.col("source_size") + start) / F.col("target"), F.col("fall"))
    positions = F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1), lambda i: F.least(when(i), F.lit(1.0))))
    return placed.withColumns(
        {"taken": times * F.col("size"), "positions": F.coalesce(positions, F.array().cast("array<double>"))}
    ).drop("_spot", "_bucket", "_before", "_source", "_at", "_offset", "fall")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents in training order: a row for each time one is taken, sorted by its new column ``position``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all columns are kept, but one named ``position`` is replaced.
    Null is a source of its own and the last one.  Texts without words are left out.
    """
    rows = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    counted = pin(rows.select("source", "size"))
    placed = assign(rows, source_targets(counted), 1 + counted.count() // BUCKET)
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != "position"]
    return placed.select(*kept, F.explode("positions").alias("position")).orderBy("position", "doc_id")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, in training order; documents left out come last."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = pin(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    mixed = assign(sizes, source_targets(sizes), 1 + sizes.count() // BUCKET)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"), "positions"
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
