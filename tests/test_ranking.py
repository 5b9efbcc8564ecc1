"""The distributed rank equals a plain ordered numbering, however the rows are split."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.functions.ranking import rank_all


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_rank_all_matches_row_number(spark, parts):
    df = spark.range(0, 2000, numPartitions=parts).select(
        (F.col("id") % 37).alias("g"), (F.col("id") * 7919 % 2000).alias("k")
    )
    order = [F.col("g").desc(), F.col("k").asc()]
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    got = rank_all(df, order)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_all_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert rank_all(df, [F.col("k")]).count() == 0
