"""Recommend companies to users by collaborative filtering.

A user's favourites are the companies they pay most often, down-weighted by overall popularity (TF-IDF). Users
who share a favourite form a peer group (the ``circle`` column), and all users also belong to one global group.
A company's score for a user is the highest share of members who pay it in any of the user's groups. Each user
is in only a few groups, so the cost scales with the number of observed user-company pairs; no user-user or
company-company similarity matrix is built.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.times import start_of_day
from cardwright.operators.grouping import count_rows
from cardwright.operators.joins import distinct_keys, lookup, semi_join
from cardwright.operators.ordering import group_total, count_before, scan_groups
from cardwright.plans.analytics.networks import count_purchases
from cardwright.plans.models.periods import TRAIN_TEST_CUTOFF
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.scratch import materialize
from cardwright.sources.workspace import Workspace

GLOBAL_GROUP = "everyone"
# Pseudo-count added to each group's size, so that very small groups don't produce overconfident scores.
PRIOR_USERS = 5


def recommend_companies(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAIN_TEST_CUTOFF,
    top: int = 5,
    favourites: int = 3,
) -> DataFrame:
    """Recommend to each user the highest-scoring companies that they haven't paid before ``cutoff``.

    A user belongs to the peer groups of their top ``favourites`` companies, and every company they paid counts
    towards those groups' scores. ``suggestion_quality`` reports the hit rate among users who paid a new company
    in the test period, alongside that of a baseline that recommends the most popular companies.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    payments = read_rows(spark, input_dir, PAYMENTS)
    companies = read_rows(spark, input_dir, COMPANIES)
    history = _rank_history(
        count_purchases(
            payments.filter(F.col("paid_at") < start_of_day(cutoff)), companies
        )
    )
    candidates = materialize(_generate_candidates(history, top, favourites))
    suggestions = workspace.write(
        "suggestions", _select_top_suggestions(candidates, top)
    )

    holdout = count_purchases(
        payments.filter(F.col("paid_at") >= start_of_day(cutoff)), companies
    )
    baseline = _select_top_suggestions(
        candidates.filter(F.col("circle") == GLOBAL_GROUP), top
    )
    workspace.write(
        "suggestion_quality",
        _compute_hit_rates(history, holdout, suggestions, baseline),
    )
    return suggestions


def _rank_history(purchases: DataFrame) -> DataFrame:
    """Rank each user's companies by TF-IDF weight. ``place`` is the zero-based rank, with 0 for the favourite."""
    purchases = materialize(purchases)
    user_count = purchases.select("user_id").distinct().count()
    customers = purchases.groupBy("company_id").agg(F.count("*").alias("customers"))
    neg_tfidf = F.col("count") * F.log(F.col("customers") / (user_count + 1))
    weighted = lookup(purchases, customers, ["company_id"]).select(
        "user_id", "company_id", neg_tfidf.alias("aversion")
    )
    ranked = scan_groups(
        materialize(weighted),
        ["user_id"],
        ["aversion", "company_id"],
        place=count_before(),
    )
    return materialize(ranked.drop("aversion"))


def _generate_candidates(
    history: DataFrame, top: int, favourite_count: int
) -> DataFrame:
    """Return scored companies new to the user, per user and peer group, guaranteed to include the best ``top``."""
    favourites = history.filter(F.col("place") < favourite_count)
    memberships = favourites.select(
        "user_id", F.concat(F.lit("fans of "), "company_id").alias("circle")
    ).unionByName(
        favourites.filter("place = 0").select(
            "user_id", F.lit(GLOBAL_GROUP).alias("circle")
        )
    )
    # Each user has exactly one row with place 0, so counting those rows gives the group size.
    counts = history.join(memberships, "user_id").groupBy("circle", "company_id")
    counts = materialize(
        counts.agg(
            (-F.count("*")).alias("minus_votes"),
            F.count_if(F.col("place") == 0).alias("users"),
        )
    )
    rankings = scan_groups(
        counts,
        ["circle"],
        ["minus_votes", "company_id"],
        depth=count_before(),
        size=group_total(F.col("users")),
    ).select(
        "circle",
        "depth",
        "company_id",
        (-F.col("minus_votes") / (F.col("size") + PRIOR_USERS)).alias("score"),
    )

    # For a user with n known companies, the first n + top entries of a ranking are enough to find `top` new ones.
    # Each history row adds one rank to look up, so even the longest history is spread over many tasks.
    max_rank = F.col("place") + top
    ranks = F.sequence(F.when(F.col("place") == 0, 0).otherwise(max_rank), max_rank)
    join_keys = history.select("user_id", F.explode(ranks).alias("depth")).join(
        memberships, "user_id"
    )
    return (
        join_keys.join(rankings, ["circle", "depth"])
        .join(history, ["user_id", "company_id"], "left_anti")
        .drop("depth")
    )


def _select_top_suggestions(candidates: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "company_id")
    )
    scores = candidates.groupBy("user_id", "company_id").agg(
        F.max("score").alias("score")
    )
    return scores.select("user_id", rank.alias("suggestion_rank"), "company_id").filter(
        F.col("suggestion_rank") <= top
    )


def _compute_hit_rates(
    history: DataFrame, holdout: DataFrame, suggestions: DataFrame, baseline: DataFrame
) -> DataFrame:
    key_columns = ["user_id", "company_id"]
    new_purchases = holdout.join(history, key_columns, "left_anti")
    for column in key_columns:
        new_purchases = semi_join(new_purchases, history, column)
    new_purchases = materialize(new_purchases)
    metric_inputs = {
        "test_users": new_purchases,
        "hit_users": new_purchases.join(suggestions, key_columns, "left_semi"),
        "popular_hit_users": new_purchases.join(baseline, key_columns, "left_semi"),
    }
    return count_rows(
        {name: [distinct_keys(df, "user_id")] for name, df in metric_inputs.items()}
    ).selectExpr(
        "*",
        "try_divide(hit_users, test_users) AS hit_rate",
        "try_divide(popular_hit_users, test_users) AS popular_hit_rate",
    )
