"""Tests for the models on held-out data and on inputs with little or no training data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwright.plans.models import declines, segments
from cardwright.plans.models.forecasts import forecast_country_volume, forecast_months
from cardwright.plans.models.recommendations import recommend_companies
from cardwright.sources.workspace import Workspace, read_output
from tests.awkward_tables import make_edge_case_tables
from tests.support import collect_rows, run_sql, sample_dir, write_inputs

VISITS_SQL = """SELECT DISTINCT user_id, company_id, paid_at < '2024-01-01'
            FROM payments SEMI JOIN companies ON companies.id = company_id
            WHERE declined = 0 AND user_id IS NOT NULL AND paid_at IS NOT NULL"""


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def load_visits(input_dir):
    history = defaultdict(set)
    held_out = defaultdict(set)
    for user, company, is_history in run_sql(input_dir, VISITS_SQL)[1]:
        (history if is_history else held_out)[user].add(company)
    return dict(history), held_out


def validate_suggestions(suggestions_df, history):
    """Assert that each user gets five unvisited candidates (or all that remain) and return suggestions by user."""
    candidates = set().union(*history.values())
    suggestions = defaultdict(dict)
    for user, rank, company in collect_rows(suggestions_df):
        assert suggestions[user].setdefault(company, rank) == rank
    assert suggestions.keys() <= history.keys()
    for user, visited in history.items():
        assert suggestions[user].keys() <= candidates - visited
        assert sorted(suggestions[user].values()) == list(
            range(1, min(5, len(candidates) - len(visited)) + 1)
        )
    return suggestions


def test_decline_model_meets_auc_and_calibration_thresholds(spark, output):
    predictions = to_pandas(
        declines.predict_declines(spark, sample_dir("sf0.01"), output)
    )
    assert predictions.decline_probability.between(0, 1).all()
    labeled = predictions[predictions.declined.isin([0, 1])]
    declined_count = labeled.declined.sum()
    mann_whitney_u = (
        labeled.decline_probability.rank()[labeled.declined == 1].sum()
        - declined_count * (declined_count + 1) / 2
    )
    auc = mann_whitney_u / (declined_count * (len(labeled) - declined_count))
    assert auc >= 0.70
    assert labeled.decline_probability.mean() == pytest.approx(
        labeled.declined.mean(), abs=0.04
    )
    assert read_output(
        spark, output, "decline_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, output, scale):
    forecasts = to_pandas(forecast_country_volume(spark, sample_dir(scale), output))
    error, naive_error = (
        (forecasts[name] - forecasts.actual_count).abs().sum()
        for name in forecasts.columns[:2:-1]
    )
    assert error < naive_error
    assert (forecasts.groupby("country").size() == 12).all() and (
        forecasts.forecast_count >= 0
    ).all()
    metrics = read_output(spark, output, "forecast_error").first()
    assert (metrics.forecast_error, metrics.previous_year_error) == pytest.approx(
        (error, naive_error)
    )


def test_forecast_includes_actual_and_previous_year_counts(spark, awkward):
    query = "SELECT country, year(paid_at), month(paid_at) FROM payments JOIN companies c ON c.id = company_id"
    counts = Counter(row for row in run_sql(awkward, query)[1] if None not in row)
    expected = {
        (
            country,
            date(2024, month, 1),
            counts[country, 2024, month],
            counts[country, 2023, month],
        )
        for country in {country for country, year, _ in counts if year < 2024}
        for month in range(1, 13)
    }
    assert sorted(
        collect_rows(forecast_country_volume(spark, awkward).drop("forecast_count"))
    ) == sorted(expected)


def test_forecast_extrapolates_linear_trend_and_fixed_seasonality_exactly(spark):
    yearly_totals = {"rising": (100, 200, 300), "vanishing": (900, 500, 100)}
    history = [
        (country, date(year, month, 1), total * weight // 4)
        for country, totals in yearly_totals.items()
        for year, total in enumerate(totals, 2021)
        for month, weight in ((1, 1), (12, 3))
    ]
    forecast_df = forecast_months(
        spark.createDataFrame(history, "country string, pay_month date, count long"),
        2024,
    )
    positive_df = forecast_df.where("forecast_count > 0").withColumn(
        "forecast_count", F.round("forecast_count", 6)
    )
    assert sorted(collect_rows(positive_df)) == [
        ("rising", date(2024, 1, 1), 100),
        ("rising", date(2024, 12, 1), 300),
    ]


def test_segments_have_low_variance_and_saved_model_assigns_new_users(spark, output):
    input_dir = sample_dir("sf0.01")
    segments_df = segments.segment_users(spark, input_dir, output)
    rfm_sql = """SELECT user_id, max(max(paid_at::DATE)) OVER () - max(paid_at::DATE), count(*), sum(amount)::DOUBLE
                FROM payments WHERE declined = 0 AND amount > 0 AND user_id IS NOT NULL AND paid_at IS NOT NULL
                GROUP BY user_id"""
    assert sorted(collect_rows(segments_df.drop("segment"))) == sorted(
        run_sql(input_dir, rfm_sql)[1]
    )

    users = to_pandas(segments_df)
    features = pd.concat(
        [users.recency_days, np.log(users.payment_count), np.log(users.total_spent)],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_deviations = (
        features - features.groupby(users.segment).transform("mean")
    ) ** 2
    assert squared_deviations.to_numpy().sum() <= 0.4 * features.size
    sizes = dict(
        collect_rows(
            read_output(spark, output, "segment_profiles"), "segment", "user_count"
        )
    )
    assert sizes == Counter(users.segment) and sizes.keys() == set(range(5))

    model_dir = (
        Workspace(spark, input_dir, output).table(segments.MODEL_NAME).current().folder
    )
    new_users_df = segments_df.withColumnRenamed("segment", "expected").withColumn(
        "user_id", -F.col("user_id")
    )
    assert (
        segments.assign_segments(new_users_df, model_dir)
        .where("segment != expected")
        .isEmpty()
    )


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    payments = [
        {
            "id": str(n),
            "user_id": n,
            "paid_at": "2020-01-01",
            "amount": 5,
            "declined": 0,
        }
        for n in range(3)
    ]
    assert (
        collect_rows(
            segments.segment_users(spark, write_inputs(tmp_path, payments=payments)),
            "segment",
        )
        == [(0,)] * 3
    )


def test_recommendations_outperform_popularity_baseline(spark, output):
    input_dir = sample_dir("sf0.1")
    history, held_out = load_visits(input_dir)
    suggestions = validate_suggestions(
        recommend_companies(spark, input_dir, output), history
    )
    customer_counts = Counter(
        company for visited in history.values() for company in visited
    )
    popularity_ranking = sorted(
        customer_counts, key=lambda company: (-customer_counts[company], company)
    )

    ground_truth = {
        user: new_companies
        for user, visited in history.items()
        if (new_companies := (held_out[user] & customer_counts.keys()) - visited)
    }
    hits = sum(
        not new_companies.isdisjoint(suggestions[user])
        for user, new_companies in ground_truth.items()
    )
    baseline = {
        user: [
            company for company in popularity_ranking if company not in history[user]
        ][:5]
        for user in ground_truth
    }
    baseline_hits = sum(
        not new_companies.isdisjoint(baseline[user])
        for user, new_companies in ground_truth.items()
    )
    assert len(ground_truth) >= 1000 and hits > baseline_hits
    assert collect_rows(read_output(spark, output, "suggestion_quality"))[0][:3] == (
        len(ground_truth),
        hits,
        baseline_hits,
    )


def test_recommends_all_unvisited_companies_when_fewer_than_five_remain(spark, awkward):
    history, _ = load_visits(awkward)
    assert (
        min(
            map(
                len,
                validate_suggestions(
                    recommend_companies(spark, awkward), history
                ).values(),
            )
        )
        < 5
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (declines.predict_declines, ("id", "decline_probability")),
        (forecast_country_volume, ("country", "pay_month", "forecast_count")),
        (recommend_companies, ("user_id", "company_id", "suggestion_rank")),
    ],
)
def test_data_after_cutoff_does_not_leak_into_model(
    spark, awkward, tmp_path, job, columns
):
    tables = make_edge_case_tables(seed=1)
    held_out = [
        row
        for row in tables["payments"]
        if row["paid_at"] and row["paid_at"] >= datetime(2024, 1, 1)
    ]
    for row in held_out:
        row["declined"] = 0 if row["declined"] else 1
    tables["payments"] += [{**row, "id": f"extra-{row['id']}"} for row in held_out]

    expected = sorted(collect_rows(job(spark, awkward), *columns))
    actual = sorted(
        collect_rows(job(spark, write_inputs(tmp_path, **tables)), *columns)
    )
    actual = [row for row in actual if not str(row[0]).startswith("extra-")]
    assert expected and all(math.isfinite(row[-1]) for row in expected)
    assert actual == [(*row[:-1], pytest.approx(row[-1], rel=1e-6)) for row in expected]


def test_declines_are_scored_without_training_data(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, payments=[{"id": "x1", "paid_at": "2024-01-01"}, {"id": "x2"}]
    )
    assert collect_rows(declines.predict_declines(spark, input_dir)) == [
        ("x1", None, pytest.approx(0.5))
    ]


@pytest.mark.parametrize(
    "job",
    [
        declines.predict_declines,
        forecast_country_volume,
        segments.segment_users,
        recommend_companies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
