"""Data quality checks to run before appending a feed or adding a key constraint. An empty result means a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all
from cardwright.operators.integrity import (
    first_matching_case,
    find_key_conflicts,
    find_length_violations,
    find_null_violations,
    orphan_keys,
    orphan_rows,
)
from cardwright.operators.joins import not_in, semi_join
from cardwright.plans.entities import get_parent_keys, get_removal_request_ids
from cardwright.sources.catalog import (
    CARD_FEED,
    CONSTRAINED_CARDS,
    COMPANIES,
    COMPANY_FEED,
    PAYMENT_FEED,
    PAYMENTS,
    REMOVAL_REQUESTS,
    USER_FK,
)
from cardwright.sources.inputs import (
    Folders,
    read_rows,
    read_store,
    read_table,
    resolve_users_spec,
)

# Maps each feed to the spec of its target table, which defines the constraints to check.
FEED_TARGETS = {
    CARD_FEED: CONSTRAINED_CARDS,
    COMPANY_FEED: COMPANIES,
    PAYMENT_FEED: PAYMENTS,
}
# Maps each table that removal requests can target to the payments column that holds its ids.
REMOVAL_KEY_COLUMNS = {
    "payments": "id",
    "credit_cards": "credit_card_id",
    "companies": "company_id",
}


def check_not_null(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the nulls in required columns of the three feeds. A redelivered row is reported once."""
    violations = union_all(
        find_null_violations(
            read_rows(spark, input_dir, feed), target, ["seq_no", "id"]
        ).select(F.lit(feed.name).alias("table_name"), "seq_no", "column_name", "id")
        for feed, target in FEED_TARGETS.items()
    )
    return violations.distinct()


def check_length(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the values in the card feed that exceed their column's maximum length, measured in code points."""
    return find_length_violations(
        read_rows(spark, input_dir, CARD_FEED), CONSTRAINED_CARDS, ["seq_no"]
    ).distinct()


def check_primary_key(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find the null and duplicate ids that each table would contain if its feed were appended as is."""
    return union_all(
        find_key_conflicts(
            {
                "stored_rows": read_rows(spark, input_dir, target),
                "feed_rows": read_rows(spark, input_dir, feed),
            },
            "id",
        ).select(F.lit(target.name).alias("table_name"), "*")
        for feed, target in FEED_TARGETS.items()
    )


def check_foreign_key(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find every payment that references a missing company, card or user. Null foreign keys pass."""
    tables = read_store(spark, input_dir)
    return union_all(
        orphan_rows(
            tables["payments"].rows, fk.column, get_parent_keys(tables[fk.parent])
        ).select(
            F.lit(fk.name).alias("constraint_name"),
            F.col("id").alias("payment_id"),
            F.col(fk.column).cast("string").alias("missing_key"),
        )
        for fk in tables["payments"].spec.foreign_keys
    )


def find_orphan_keys(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the distinct user ids in payments that match no user, including null."""
    user_ids = get_parent_keys(
        read_table(spark, input_dir, resolve_users_spec(spark, input_dir))
    )
    return orphan_keys(read_rows(spark, input_dir, PAYMENTS), USER_FK.column, user_ids)


def reconcile_payment_feed(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compare the latest version of each incoming payment with the stored one.

    Returns one row per id with its version and delivery counts, its status (new, same or changed), the
    changed columns, and the change in amount.
    """
    feed = read_rows(spark, input_dir, PAYMENT_FEED).filter("id IS NOT NULL")
    payload = F.struct(*PAYMENTS.value_names)
    incoming = (
        feed.groupBy("id", "seq_no", payload.alias("sent"))
        .count()
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            F.sum("count").alias("deliveries"),
            F.max_by("sent", "seq_no").alias("new"),
        )
    )
    stored = semi_join(read_rows(spark, input_dir, PAYMENTS), feed, "id")

    old, new = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in PAYMENTS.value_names
        ),
    )
    return (
        incoming.join(stored.select("id", payload.alias("old")), "id", "left")
        .withColumn(
            "status",
            first_matching_case(
                {"new": old.isNull(), "same": changed_cols == ""}, "changed"
            ),
        )
        .withColumn(
            "changed_columns", F.when(F.col("status") == "changed", changed_cols)
        )
        .withColumn("amount_change", (new["amount"] - old["amount"]).cast("double"))
        .drop("old", "new")
    )


def exclude_lists_null_aware(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Preview how many payments remain after a null-aware anti join with each of the three removal lists.

    As with SQL's ``NOT IN``, a null in a list could be any id, so a list containing one excludes every payment.
    """
    payments = read_rows(spark, input_dir, PAYMENTS)
    requests = read_rows(spark, input_dir, REMOVAL_REQUESTS)
    aggregates = []
    for table_name, column in REMOVAL_KEY_COLUMNS.items():
        removal_ids = get_removal_request_ids(requests, table_name)
        target = F.lit(table_name).alias("target_table")
        has_null = F.count_if(F.isnull("row_id")) > 0
        aggregates += [
            removal_ids.agg(
                target,
                F.count_distinct("row_id").alias("listed_keys"),
                has_null.alias("list_has_null"),
            ),
            not_in(payments, column, removal_ids).agg(
                target,
                F.count("*").alias("kept_rows"),
                F.sum("amount").cast("double").alias("kept_amount"),
            ),
        ]
    metrics = union_all(aggregates)
    return metrics.groupBy("target_table").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )
