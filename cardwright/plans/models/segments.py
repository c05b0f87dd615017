"""Marketing segmentation of users by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.outcomes import is_accepted
from cardwright.sources.catalog import PAYMENTS
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.scratch import materialize
from cardwright.sources.workspace import Workspace

MODEL_NAME = "segment_model"
RFM_COLUMNS = ("recency_days", "payment_count", "total_spent")


def segment_users(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the paying users into segments using k-means on their standardised RFM features.

    The fitted scaler and cluster centres are saved for :func:`assign_segments`, and ``segment_profiles``
    reports each segment's size and feature means.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    users = compute_rfm_features(read_rows(spark, input_dir, PAYMENTS))
    if users.isEmpty():
        segmented = users.withColumn("segment", F.lit(0))
    else:
        with workspace.table(MODEL_NAME).new_version() as model_dir:
            _build_pipeline(segments, seed).fit(users).save(str(model_dir / "stages"))
        segmented = assign_segments(users, model_dir)
    segmented = workspace.write("user_segments", segmented)
    means = (F.avg(feature).alias(f"mean_{feature}") for feature in RFM_COLUMNS)
    workspace.write(
        "segment_profiles",
        segmented.groupBy("segment").agg(F.count("*").alias("user_count"), *means),
    )
    return segmented


def compute_rfm_features(payments: DataFrame) -> DataFrame:
    """Compute each user's RFM features from accepted payments with a positive amount.

    Recency is relative to the latest such payment across all users.
    """
    sales = payments.filter(is_accepted()).filter(
        "amount > 0 AND user_id IS NOT NULL AND paid_at IS NOT NULL"
    )
    users = materialize(
        sales.groupBy("user_id").agg(
            F.to_date(F.max("paid_at")).alias("last_day"),
            F.count("*").alias("payment_count"),
            F.sum("amount").cast("double").alias("total_spent"),
        )
    )
    (reference_date,) = users.agg(F.max("last_day")).first()
    return users.withColumn(
        "recency_days", F.datediff(F.lit(reference_date), "last_day")
    ).select("user_id", *RFM_COLUMNS)


def assign_segments(users: DataFrame, model_dir: Location) -> DataFrame:
    """Add ``segment`` to users with RFM features, using the model saved in ``model_dir``."""
    return (
        PipelineModel.load(str(model_dir / "stages"))
        .transform(users)
        .select(*users.columns, "segment")
    )


def _build_pipeline(segments: int, seed: int) -> Pipeline:
    log_transform_sql = "SELECT *, ln(payment_count) AS log_count, ln(total_spent) AS log_spent FROM __THIS__"
    return Pipeline(
        stages=[
            SQLTransformer(statement=log_transform_sql),
            VectorAssembler(
                inputCols=["recency_days", "log_count", "log_spent"], outputCol="habits"
            ),
            StandardScaler(inputCol="habits", outputCol="features", withMean=True),
            KMeans(
                k=segments, seed=seed, tol=0.01, maxIter=30, predictionCol="segment"
            ),
        ]
    )
