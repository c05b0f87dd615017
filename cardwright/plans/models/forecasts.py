"""Forecast next year's monthly payment volume as a per-country trend multiplied by shared seasonality."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.times import month_start
from cardwright.plans.entities import with_company
from cardwright.plans.models.periods import TRAIN_TEST_CUTOFF
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.scratch import materialize
from cardwright.sources.workspace import Workspace

MONTHS_PER_YEAR = 12
# Exponential decay factor: the weight of each year of history relative to the following year.
YEARLY_DISCOUNT = 0.8


def forecast_country_volume(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    year: int = TRAIN_TEST_CUTOFF.year,
) -> DataFrame:
    """Forecast each country's monthly payment count for ``year``, using only earlier years.

    Returns the forecasts with the actual and previous-year counts. ``forecast_error`` reports the total
    absolute error of both the forecast and the seasonal naive baseline, which repeats the previous year.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    counts = (
        read_rows(spark, input_dir, PAYMENTS)
        .groupBy("company_id", month_start("paid_at").alias("pay_month"))
        .count()
    )
    counts = with_company(
        counts, read_rows(spark, input_dir, COMPANIES), "country"
    ).dropna()
    monthly = materialize(
        counts.groupBy("country", "pay_month").agg(F.sum("count").alias("count"))
    )

    baseline = monthly.selectExpr(
        "country",
        "add_months(pay_month, 12) AS pay_month",
        "count AS previous_year_count",
    )
    forecasts = (
        forecast_months(monthly.filter(F.year("pay_month") < year), year)
        .join(
            monthly.withColumnRenamed("count", "actual_count"),
            ["country", "pay_month"],
            "left",
        )
        .join(baseline, ["country", "pay_month"], "left")
        .fillna(0)
        .select(
            "country",
            "pay_month",
            "actual_count",
            "previous_year_count",
            "forecast_count",
        )
    )
    forecasts = workspace.write("volume_forecasts", forecasts)
    errors = forecasts.selectExpr(
        "sum(actual_count) AS actual_count",
        "sum(abs(forecast_count - actual_count)) AS forecast_error",
        "sum(abs(previous_year_count - actual_count)) AS previous_year_error",
    )
    workspace.write("forecast_error", errors)
    return forecasts


def forecast_months(history: DataFrame, year: int) -> DataFrame:
    """Return each country's forecast_count for every month of ``year``, given counts per country and pay_month."""
    year_weights, month_weights = Counter(), Counter()
    for pay_month, count in history.groupBy("pay_month").agg(F.sum("count")).collect():
        # Also weight by volume, so a few old outlier dates aren't treated as real years with almost no payments.
        weight = count * YEARLY_DISCOUNT ** (year - pay_month.year)
        year_weights[pay_month.year] += weight
        month_weights[pay_month.month] += weight
    seasonality = {
        month: weight / month_weights.total() for month, weight in month_weights.items()
    }

    trend = F.sum(
        F.col("count")
        * _lookup_coefficient(
            _trend_coefficients(year_weights, year), F.year("pay_month")
        )
    )
    return (
        history.groupBy("country")
        .agg(F.greatest(trend, F.lit(0.0)).alias("yearly_count"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR))))
        .select(
            "country",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("pay_month"),
            (
                F.col("yearly_count") * _lookup_coefficient(seasonality, F.col("month"))
            ).alias("forecast_count"),
        )
    )


def _trend_coefficients(
    weights: Mapping[int, float], target_year: int
) -> dict[int, float]:
    """Return the coefficient of each year's count in a weighted least-squares linear prediction for ``target_year``."""
    if len(weights) < 2:
        return dict.fromkeys(weights, 1.0)
    total_weight = sum(weights.values())
    mean_year = sum(year * weight for year, weight in weights.items()) / total_weight
    sum_of_squares = sum(
        (year - mean_year) ** 2 * weight for year, weight in weights.items()
    )
    slope_factor = (target_year - mean_year) / sum_of_squares
    return {
        year: weight * (1 / total_weight + (year - mean_year) * slope_factor)
        for year, weight in weights.items()
    }


def _lookup_coefficient(coefficients: Mapping[int, float], key_col: Column) -> Column:
    return F.coalesce(
        *(
            F.when(key_col == key, coefficient)
            for key, coefficient in coefficients.items()
        ),
        F.lit(0.0),
    )
