"""Rankings.

Top-k results are formed with ``orderBy(...).limit(k)``, which Spark plans as
a per-partition top-k followed by a merge of at most ``k`` rows per
partition; the 1-based rank is numbered over those ``k`` rows only.
Per-group top-k uses ``row_number`` over a partitioned window with a
``<= k`` filter, which Spark turns into a group limit on both sides of the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.sources.tables import pin


def top_k(df: DataFrame, order: list[Column], k: int | None, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows by ``order`` (all rows when ``k`` is None) with a 1-based rank.

    ``order`` must end with a unique key so that the cut is deterministic.
    With ``k`` None the rank is numbered over the whole result, which is only
    used for results whose size is bounded by a vocabulary (weeks,
    categories, brackets), never by the number of postings.
    """
    limited = df.orderBy(*order)
    if k is not None:
        limited = limited.limit(int(k))
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with a 1-based rank per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def ordered_names(df: DataFrame, group: list[str], order: list[Column], k: int, value: str, out: str):
    """Per group, an array of ``value`` for the first ``k`` rows by ``order``.

    Collects at most ``k`` short values per group, so the array is bounded.
    """
    ranked = top_k_per_group(df, group, order, k, "_rk")
    return ranked.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_rk"), F.col(value).alias("v")))),
            lambda x: x["v"],
        ).alias(out)
    )


def rank_all(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """A 1-based rank over every row by ``order`` without gathering rows in one task.

    The rows are sorted with a range-partitioned sort and pinned with
    ``checkpoint()`` (so both passes see the same partitions); each row's
    ``monotonically_increasing_id`` holds its partition and its position in
    it.  Per-partition row counts (one small row per partition) give each
    partition's offset, and the rank is offset plus position.  ``order`` must
    end with a unique key.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    pinned = pin(sorted_rows)
    part = F.shiftright(F.col("_mono"), 33)
    sizes = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = pinned.withColumn("_part", part).join(offsets, "_part").withColumn(
        rank,
        (F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_part"), 33)) + 1).cast("long"),
    )
    return ranked.drop("_part", "_mono", "_offset")
