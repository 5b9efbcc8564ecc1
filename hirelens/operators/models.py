"""Learned estimates: salary of every posting and role category of incoming postings.

Both models train and predict with Spark: the salary estimator is a set of
grouped medians with fallbacks (computed by distributed quantile sketches),
the role classifier a multinomial naive Bayes model over hashed words of
title and description (Spark ML), trained in one aggregation pass.  Held-out rows are never used for fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.exact import mid_decimal
from hirelens.functions.text import strip_ws
from hirelens.operators.filters import experience_level
from hirelens.sources.tables import Tables

MIN_GROUP = 3
QUANTILE_ACCURACY = 10_000


def _median(c: str):
    return F.percentile_approx(c, 0.5, QUANTILE_ACCURACY)


def salary_estimate(posts: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Predicted salary midpoint for every posting, disclosed or not.

    The estimate is the median training midpoint of the most specific group
    with at least ``MIN_GROUP`` training postings: (title, experience level,
    city), (title, experience level), (title), (experience level), else all
    training postings.  Titles are compared lower-cased and trimmed.
    """
    feats = posts.select(
        "job_id",
        F.lower(strip_ws("title")).alias("t"),
        experience_level().alias("lvl"),
        F.coalesce(F.col("city"), F.lit("")).alias("c"),
        mid_decimal().cast("double").alias("mid"),
        ((F.col("job_id") % holdout_mod) == 0).alias("_tenth"),
    ).withColumn("is_holdout", F.col("_tenth") & F.col("mid").isNotNull())
    train = feats.where(F.col("mid").isNotNull() & ~F.col("is_holdout"))
    levels = [["t", "lvl", "c"], ["t", "lvl"], ["t"], ["lvl"]]
    out = feats
    for i, keys in enumerate(levels):
        med = train.groupBy(*keys).agg(_median("mid").alias(f"_m{i}"), F.count(F.lit(1)).alias(f"_n{i}"))
        med = med.where(F.col(f"_n{i}") >= MIN_GROUP).drop(f"_n{i}")
        # There are only a few experience levels, so a join on them alone must not shuffle all postings.
        out = out.join(F.broadcast(med) if keys == ["lvl"] else med, keys, "left")
    overall = train.select(_median("mid")).scalar()
    pred = F.coalesce(*[F.col(f"_m{i}") for i in range(len(levels))], overall, F.lit(0.0))
    return out.select("job_id", pred.cast("double").alias("predicted_mid"), "is_holdout")


def role_classifier(raw: DataFrame, holdout_mod: int = 10, features: int = 1 << 18) -> DataFrame:
    """Role category of each raw posting with a title, learned from labelled scrapes.

    Two learned parts: the majority training label of each normalised title
    (titles seen in training), and for unseen titles a multinomial naive
    Bayes model over hashed words of title and description, trained in one
    aggregation pass.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    rows = raw.where(F.col("title").isNotNull()).select(
        "ingest_seq",
        "role_category",
        F.lower(strip_ws("title")).alias("_t"),
        F.concat_ws(" ", F.col("title"), F.col("title"), F.coalesce(F.col("description"), F.lit(""))).alias("text"),
        ((F.col("ingest_seq") % holdout_mod) == 0).alias("_tenth"),
    ).withColumn("is_holdout", F.col("_tenth") & F.col("role_category").isNotNull())
    train = rows.where(F.col("role_category").isNotNull() & ~F.col("is_holdout"))
    indexer = StringIndexer(inputCol="role_category", outputCol="label").fit(train)
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}+#]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=features)
    nb = NaiveBayes(smoothing=0.1, modelType="multinomial")
    model = Pipeline(stages=[tokens, tf, nb]).fit(indexer.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="_nb", labels=list(indexer.labelsArray[0]))
    by_title = (
        train.groupBy("_t", "role_category")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_t")
        .agg(F.max_by("role_category", F.struct(F.col("_n"), F.col("role_category"))).alias("_title_label"))
    )
    scored = back.transform(model.transform(rows)).join(by_title, "_t", "left")
    return scored.select(
        "ingest_seq", F.coalesce("_title_label", "_nb").alias("predicted_category"), "is_holdout"
    )


def run_salary_estimate(spark, root):
    return salary_estimate(Tables(spark, root).job_posts)


def run_role_classifier(spark, root):
    return role_classifier(Tables(spark, root).raw_postings)
