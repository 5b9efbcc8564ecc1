"""Reading stored tables and catalogs.

A store is a folder holding one Parquet dataset per table (a single file
``name.parquet`` or a folder ``name``).  Every read uses the declared schema,
so filters and column selections reach the Parquet scan and an absent table
reads as an empty, typed DataFrame.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.schemas import SCHEMAS

# Catalogs are small lookup lists; they are collected to the driver to build
# expressions.  Anything larger than this is refused rather than collected.
CATALOG_ROW_LIMIT = 20_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from store ``root`` with its declared schema.

    Both ``root/name.parquet`` and ``root/name/`` layouts are accepted; a
    missing table gives an empty DataFrame with the declared columns.
    """
    schema = SCHEMAS[name]
    base = root.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if path_exists(spark, candidate):
            return spark.read.schema(schema).parquet(candidate)
    return spark.createDataFrame([], schema)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy accessor for the tables of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def collect_catalog(df: DataFrame, limit: int = CATALOG_ROW_LIMIT) -> list:
    """Collect a catalog to the driver, refusing one that is not small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"catalog has more than {limit} rows; refusing to collect it")
    return rows


def load_postings(posts: DataFrame, skills: DataFrame) -> DataFrame:
    """One typed row per stored posting, carrying its sorted distinct skills.

    Mentions whose posting is missing are not part of any row.  The skills
    are gathered per posting (bounded by the skills one posting lists) and
    joined back on ``job_id``; postings without mentions get an empty array.
    """
    per_job = (
        skills.where(F.col("skill").isNotNull())
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    )
    return posts.join(per_job, "job_id", "left").select(
        *[F.col(c) for c in posts.columns],
        F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"),
    )


def run_load_postings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load_postings(t.job_posts, t.job_skills)


def shared_work_dir(spark: SparkSession) -> str:
    """The scratch folder that all executors share, named by ``spark.checkpoint.dir``.

    A session in local mode without that setting gets a temporary folder, as
    driver and executors are one process there; on a cluster it is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext._jsc.sc()
    if not d and context.getCheckpointDir().isDefined():
        d = context.getCheckpointDir().get()
    if not d:
        if not context.isLocal():
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        d = tempfile.mkdtemp(prefix="hirelens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not context.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from a table of it in the shared folder.

    This cuts the lineage as ``checkpoint()`` does, but runs the last stage
    once instead of twice, and later reads fetch only the columns they use.
    Any executor can reread the table after another one is lost.
    """
    path = new_work_path(df.sparkSession, "pinned")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared scratch folder, unique per call."""
    import uuid

    return f"{shared_work_dir(spark)}/hirelens-{label}-{uuid.uuid4().hex[:12]}"


__all__ = [
    "CATALOG_ROW_LIMIT",
    "Tables",
    "collect_catalog",
    "empty_table",
    "load_postings",
    "new_work_path",
    "path_exists",
    "pin",
    "read_table",
    "run_load_postings",
    "shared_work_dir",
]
