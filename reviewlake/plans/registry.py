"""The registry of production models: a table to which every registration appends one row.

Versions are numbered in the order of registration when the table is read, so two runs that register
at the same time never share a number.  No registered model is changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.text import clean_text
from reviewlake.plans import training
from reviewlake.sources.layers import utc_now, write_layer

_ENTRIES = (
    "entry string, variant_name string, f1_score double, train_rows bigint, model_path string, "
    "tags map<string,string>, registered_at timestamp"
)


def register_model(spark: SparkSession, registry: str, variant: training.Variant, f1_score: float, train_rows: int,
                   model_path: str) -> None:
    """Makes a saved model the current version."""
    tags = {"family": variant.family, variant.param_name: str(variant.param_value)}
    tags |= {k: str(v) for k, v in (("max_iter", variant.max_iter), ("class_weight", variant.class_weight)) if v is not None}
    row = (uuid.uuid4().hex, variant.variant_name, float(f1_score), train_rows, model_path, tags, utc_now())
    spark.createDataFrame([row], _ENTRIES).coalesce(1).write.mode("append").parquet(registry)


def model_versions(spark: SparkSession, registry: str) -> DataFrame:
    """One row per registered model: version from 1, what it is, and whether it is the current one."""
    entries = spark.read.schema(_ENTRIES).parquet(registry)
    registered = Window.orderBy("registered_at", "entry")  # one row per registration
    return entries.withColumns({
        "version": F.row_number().over(registered), "is_current": F.lead("entry").over(registered).isNull(),
    }).select("version", "variant_name", "f1_score", "train_rows", "model_path", "tags", "registered_at", "is_current")


def register_best(spark: SparkSession, gold: DataFrame, swept: training.SweepResult, root: str, **fitting) -> DataFrame:
    """Refits a sweep's best variant on all of gold, saves it under a new path and registers it.

    The saved model holds its featuriser, so it labels any clean_text by itself.
    """
    best = training.best_variant(swept)
    score = swept.scores.where(F.col("variant_name") == best.variant_name).first()["f1_score"]
    trained, fitted = training.fit_on_all(gold, [best], **fitting)
    path = training.save_model(training.full_model(trained.featurizer, fitted[best.variant_name]), f"{root}/models/{uuid.uuid4().hex}")
    trained.train.unpersist()
    register_model(spark, f"{root}/registry", best, score, trained.rows, path)
    return model_versions(spark, f"{root}/registry")


def label_reviews(spark: SparkSession, reviews: DataFrame, root: str) -> DataFrame:
    """Labels reviews without a rating by the current production model; writes and returns them.

    They get a table of their own, ``labelled_reviews`` below root, which neither gold nor any training reads.
    """
    current = model_versions(spark, f"{root}/registry").where("is_current").first()
    texts = reviews.select("review_id", "product_id", "customer_id", "review_date", clean_text("review_body").alias("clean_text"))
    labelled = PipelineModel.load(current["model_path"]).transform(texts).select(
        *texts.columns, "prediction", F.lit(current["version"]).cast("int").alias("model_version"))
    return spark.read.parquet(write_layer(labelled, root, "labelled_reviews"))
