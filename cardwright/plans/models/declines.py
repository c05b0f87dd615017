"""Logistic regression model for the probability that a payment is declined."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.times import start_of_day
from cardwright.operators.joins import salted_lookup
from cardwright.plans.entities import parse_card_expiries
from cardwright.plans.models.periods import TRAIN_TEST_CUTOFF
from cardwright.sources.catalog import CREDIT_CARDS, PAYMENTS
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, read_rows, read_table
from cardwright.sources.scratch import materialize, scratch_scope
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace

MODEL_NAME = "decline_model"

# Every feature is binary or rounded, so the training set aggregates to a few thousand weighted rows and
# the optimiser never has to scan the payments.
FEATURES = {
    "log_amount": "round(ln(greatest(amount, 1)), 1)",
    "is_card_test": "amount > 0 AND amount < 5",
    "is_refund": "amount <= 0",
    "lacks_amount": "amount IS NULL",
    "is_at_night": "hour(paid_at) < 6",
    "is_past_expiry": "to_date(paid_at) > expiring_date",
    "seller_risk": "round(company_risk, 1)",
}
# Pseudo-count of payments used to smooth each company's decline rate towards the global rate.
PRIOR_PAYMENTS = 50
NUM_FOLDS = 5


def predict_declines(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Train on the payments before ``cutoff`` and predict the decline probability of those on or after it.

    The model is saved with its feature transformers and reloaded for scoring. ``decline_quality`` reports
    how the scores compare with the actual outcomes.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    payments = read_rows(spark, input_dir, PAYMENTS)
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    with scratch_scope(spark), workspace.table(MODEL_NAME).new_version(
        {"cutoff": cutoff.isoformat()}
    ) as model_dir:
        train(
            payments.filter(F.col("paid_at") < start_of_day(cutoff)), cards, model_dir
        )
    predictions = score(
        payments.filter(F.col("paid_at") >= start_of_day(cutoff)), cards, model_dir
    )
    predictions = workspace.write(
        "decline_scores", predictions.select("id", "declined", "decline_probability")
    )
    workspace.write("decline_quality", quality(predictions))
    return predictions


def train(payments: DataFrame, cards: Table, model_dir: Location) -> None:
    """Fit the model on the payments labelled 0 or 1, and save it with the company risk scores."""
    labelled = payments.filter("declined IN (0, 1)").withColumn(
        "fold", F.pmod(F.hash("paid_at"), F.lit(NUM_FOLDS))
    )
    counts = labelled.groupBy("company_id", "fold").agg(
        F.count("*").alias("tried"), F.sum("declined").alias("failed")
    )
    counts = materialize(counts)
    payment_count, decline_count = counts.agg(F.sum("tried"), F.sum("failed")).first()
    global_rate = ((decline_count or 0) + 1) / ((payment_count or 0) + 2)
    risks = counts.groupBy("company_id").agg(
        _company_risk(F.sum("tried"), F.sum("failed"), global_rate)
    )
    risks.write.parquet(str(model_dir / "company_risks"))

    # Use out-of-fold target encoding in training, so a payment's own label doesn't leak into its company risk.
    out_of_fold = (
        F.sum(name).over(Window.partitionBy("company_id")) - F.col(name)
        for name in ("tried", "failed")
    )
    fold_risks = counts.select(
        "company_id", "fold", _company_risk(*out_of_fold, global_rate)
    )
    train_df = _with_risk_and_expiry(labelled, fold_risks, cards)

    feature_sql = ", ".join(
        f"coalesce(CAST({expr} AS DOUBLE), 0) AS {name}"
        for name, expr in FEATURES.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    samples = preprocessor.transform(train_df).groupBy("declined", *FEATURES).count()
    # Add one synthetic sample per class so the model is still defined when the training data lacks either class.
    synthetic = payments.sparkSession.range(2).selectExpr(
        "id AS declined", "1 AS count"
    )
    samples = materialize(
        samples.unionByName(synthetic, allowMissingColumns=True)
        .fillna(0)
        .hint("rebalance")
    )
    classifier = LogisticRegression(
        labelCol="declined", weightCol="count", regParam=1e-4, tol=1e-5, maxIter=50
    )
    PipelineModel(
        [preprocessor, assembler, classifier.fit(assembler.transform(samples))]
    ).save(str(model_dir / "stages"))


def score(payments: DataFrame, cards: Table, model_dir: Location) -> DataFrame:
    """Add decline_probability to the payments using the model saved in ``model_dir``. The label is not used."""
    risks = payments.sparkSession.read.parquet(str(model_dir / "company_risks"))
    predictions = PipelineModel.load(str(model_dir / "stages")).transform(
        _with_risk_and_expiry(payments, risks, cards)
    )
    return predictions.select(
        *payments.columns,
        vector_to_array("probability")[1].alias("decline_probability"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled payments: count, actual and predicted decline rates, and ROC AUC."""
    samples = (
        predictions.filter("declined IN (0, 1)")
        .groupBy("declined", "decline_probability")
        .count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="decline_probability", labelCol="declined", weightCol="count"
    )
    has_both_classes = F.min("declined") != F.max("declined")
    return samples.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("payment_count"),
        F.expr("sum(declined * count) / sum(count)").alias("decline_rate"),
        F.expr("sum(decline_probability * count) / sum(count)").alias(
            "mean_probability"
        ),
        F.when(has_both_classes, evaluator.evaluate(samples)).alias("area_under_roc"),
    )


def _with_risk_and_expiry(
    payments: DataFrame, risks: DataFrame, cards: Table
) -> DataFrame:
    with_risk = salted_lookup(
        payments, risks, risks.drop("company_risk").columns, spread_by="id"
    )
    return salted_lookup(
        with_risk,
        parse_card_expiries(cards),
        ["credit_card_id"],
        spread_by="id",
        counted=payments,
    )


def _company_risk(
    payment_count: Column, decline_count: Column, global_rate: float
) -> Column:
    """Return the log ratio of a company's smoothed decline rate to the global rate; 0 if it has no payments."""
    smoothed_rate = (decline_count + PRIOR_PAYMENTS * global_rate) / (
        payment_count + PRIOR_PAYMENTS
    )
    return F.log(smoothed_rate / global_rate).alias("company_risk")
