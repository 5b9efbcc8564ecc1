"""Export results as newline-delimited JSON records for downstream clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.market import company_hiring
from hirelens.sources.tables import Tables, new_work_path


def export_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row: NULLs kept as null, dates as YYYY-MM-DD, decimals as numbers."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The written records, one row per object, as their JSON text."""
    return spark.read.text(path).select(F.col("value").alias("json"))


def run_export_records(spark, root):
    """Exports the employer ranking and returns the records as written."""
    path = new_work_path(spark, "export")
    export_records(company_hiring(Tables(spark, root).job_posts), path)
    return read_records(spark, path)
