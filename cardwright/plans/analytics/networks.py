"""Graph analytics on companies and cards, linked by shared users and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.outcomes import is_accepted
from cardwright.operators.graph import (
    bipartite_page_rank,
    connected_components,
    compute_hop_distances,
    build_star_edges,
)
from cardwright.operators.grouping import union_all
from cardwright.operators.overlap import find_top_overlaps
from cardwright.plans.entities import with_card, with_company
from cardwright.plans.reports import defaults
from cardwright.sources.catalog import COMPANIES, CREDIT_CARDS, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows


def count_purchases(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Count accepted payments per user and known company, returning user_id, company_id and count."""
    counts = (
        payments.filter(is_accepted())
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "company_id")
        .count()
    )
    return with_company(counts, companies).select(counts.columns)


def competitor_overlap(
    spark: SparkSession, input_dir: Folders, *, top: int = 5, min_shared: int = 2
) -> DataFrame:
    """Rank each company's closest competitors by the Jaccard similarity of their customer sets."""
    customers = count_purchases(
        read_rows(spark, input_dir, PAYMENTS), read_rows(spark, input_dir, COMPANIES)
    )
    top_overlaps = find_top_overlaps(
        customers.select("company_id", "user_id"), top, min_shared
    )
    return top_overlaps.toDF(
        "company_id", "competitor_id", "competitor_rank", "shared_users", "overlap"
    )


def competitor_reach(
    spark: SparkSession,
    input_dir: Folders,
    *,
    rival: str = defaults.COMPETITOR_NAME,
    min_payments: int = 2,
) -> DataFrame:
    """Compute each company's hop distance to a competitor via shared regular customers; null if unreachable.

    A regular customer has at least ``min_payments`` accepted payments at a company.
    """
    companies = read_rows(spark, input_dir, COMPANIES)
    edges = count_purchases(read_rows(spark, input_dir, PAYMENTS), companies).filter(
        F.col("count") >= min_payments
    )
    source_nodes = companies.filter(F.col("company_name") == rival).select("id")
    distances = compute_hop_distances(
        source_nodes, edges.select("company_id", "user_id")
    ).withColumnRenamed("node", "company_id")
    return companies.select(F.col("id").alias("company_id")).join(
        distances, "company_id", "left"
    )


def company_influence_rank(
    spark: SparkSession,
    input_dir: Folders,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score companies by PageRank on the bipartite user-company graph, weighted by accepted payment count."""
    edges = count_purchases(
        read_rows(spark, input_dir, PAYMENTS), read_rows(spark, input_dir, COMPANIES)
    )
    return bipartite_page_rank(edges, iterations, damping).toDF(
        "company_id", "score", "user_count"
    )


def linked_card_groups(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Group cards into connected components, linking those that share a user or IBAN.

    Each group is identified by its smallest card id. An unlinked card forms a group of size one.
    """
    cards = read_rows(spark, input_dir, CREDIT_CARDS)
    card_user_pairs = (
        read_rows(spark, input_dir, PAYMENTS)
        .select("credit_card_id", "user_id")
        .distinct()
    )
    links = (cards.select("id", "iban"), with_card(card_user_pairs, cards))
    edges = union_all(
        build_star_edges(df.toDF("node", "link")).select("node", "hub") for df in links
    )
    return cards.join(
        connected_components(edges), F.col("id") == F.col("node"), "left"
    ).selectExpr(
        "id", "coalesce(component, id) AS group_id", "coalesce(size, 1) AS group_size"
    )
