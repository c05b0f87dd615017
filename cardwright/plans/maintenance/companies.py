"""Company table maintenance: backfills, upserts, country standardization and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.text import collated
from cardwright.operators.changes import (
    delete_keys,
    insert_rows,
    update_by_key,
    upsert_rows,
)
from cardwright.operators.grouping import union_all, deduplicate_feed
from cardwright.operators.integrity import (
    build_placeholder_parents,
    validate_foreign_key,
    validate_tables,
)
from cardwright.operators.joins import flag_matches, lookup
from cardwright.plans.entities import get_latest_versions
from cardwright.plans.reports.sales import filter_payments_by_companies
from cardwright.plans.steps import Step, Tables, execute_step, publish
from cardwright.sources.catalog import COMPANIES, COMPANY_FEED, PAYMENT_FEED, PAYMENTS
from cardwright.sources.inputs import Folders, read_table, read_tables
from cardwright.sources.scratch import materialize
from cardwright.sources.workspace import Workspace


def plan_company_upserts(tables: Tables) -> Step:
    """Plan an upsert of the latest feed row per company id. Columns not in the table schema are ignored."""
    companies = tables["companies"]
    feed = tables["company_feed"]
    values = F.struct(*companies.spec.value_names)
    joined = get_latest_versions(feed.rows).join(
        companies.rows.select("id", values.alias("stored")), "id", "left"
    )
    changes = materialize(joined.filter(~values.eqNullSafe(F.col("stored"))))
    null_id_rows = deduplicate_feed(feed.rows.filter("id IS NULL"))
    records = {
        "inserted/companies": changes.filter("stored IS NULL").drop("stored"),
        "updated/companies": changes.filter("stored IS NOT NULL"),
        "quarantine/company_feed": null_id_rows.withColumn(
            "reason", F.lit("missing_id")
        ),
    }
    merged = upsert_rows(companies, changes.select(companies.spec.column_names))
    return Step("upsert_companies", [merged], records)


def backfill_companies(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Insert an id-only placeholder for each missing company referenced by stored or incoming payments.

    The primary and foreign keys are validated against the written table. Returns it with a placeholder flag.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    companies, payments, feed = read_tables(
        spark, input_dir, COMPANIES, PAYMENTS, PAYMENT_FEED
    ).values()
    referenced_ids = materialize(
        union_all([payments.rows, feed.rows]).select("company_id").distinct()
    )
    placeholders = build_placeholder_parents(companies, referenced_ids, "company_id")
    step = Step(
        "backfill_companies",
        [insert_rows(companies, placeholders)],
        {"inserted/companies": placeholders},
    )
    outputs = publish(workspace, step)

    result = workspace.load("companies")
    validate_tables(result)
    validate_foreign_key(referenced_ids, "company_id", result)
    return flag_matches(result.rows, "id", outputs["inserted/companies"], "placeholder")


def upsert_companies(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed row for each id into the company table.

    Returns the resulting companies with their action: inserted, updated or unchanged.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    outputs = execute_step(
        workspace,
        plan_company_upserts,
        read_tables(spark, input_dir, COMPANIES, COMPANY_FEED),
    )
    actions = union_all(
        outputs[f"{action}/companies"].select("id", F.lit(action).alias("action"))
        for action in ("inserted", "updated")
    )
    return (
        outputs["companies"].join(actions, "id", "left").fillna({"action": "unchanged"})
    )


def standardize_countries(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Standardize each country name to its most frequent spelling.

    Matching ignores case, accents and leading or trailing spaces. Ties resolve to the spelling that sorts
    first. Null and blank countries are unchanged. Returns the companies with a changed flag.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    companies = read_table(spark, input_dir, COMPANIES)
    spellings = companies.rows.filter("trim(country) != ''").groupBy("country").count()
    spellings = spellings.withColumn("variants", collated(F.trim("country")))
    most_common = F.min_by("country", F.struct(-F.col("count"), "country"))
    canonical_names = spellings.groupBy("variants").agg(most_common.alias("standard"))
    mapping = lookup(spellings, canonical_names, ["variants"]).filter(
        "country != standard"
    )
    changes = materialize(
        companies.rows.join(mapping, "country").select(
            "id", F.col("standard").alias("country")
        )
    )
    step = Step(
        "standardize_countries",
        [update_by_key(companies, changes)],
        {"updated/companies": changes},
    )
    return flag_matches(
        publish(workspace, step)["companies"], "id", changes.select("id"), "changed"
    )


def merge_duplicate_companies(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate companies and reassign their payments to the surviving record.

    Duplicates have the same phone number and name, ignoring the name's case, accents and leading or trailing
    spaces. The smallest id is retained. Returns every input company with its survivor_id and its payment
    counts before and after the merge.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    companies, payments = read_tables(spark, input_dir, COMPANIES, PAYMENTS).values()
    match_keys = companies.rows.filter("phone != '' AND trim(company_name) != ''")
    match_keys = match_keys.select(
        "id", "phone", collated(F.trim("company_name")).alias("name")
    )
    survivors = match_keys.groupBy("phone", "name").agg(
        F.min("id").alias("survivor_id")
    )
    id_map = lookup(match_keys, survivors, ["phone", "name"]).filter(
        "id != survivor_id"
    )
    id_map = materialize(id_map.select("id", "survivor_id"))

    remapped = payments.rows.join(
        id_map.toDF("company_id", "survivor_id"), "company_id", "left"
    )
    remapped = payments.with_rows(
        remapped.withColumn("company_id", F.coalesce("survivor_id", "company_id"))
    )
    deduped, _ = delete_keys(companies, id_map.select("id"))
    validate_foreign_key(
        filter_payments_by_companies(
            remapped.rows.select("company_id").distinct(), companies.rows
        ),
        "company_id",
        deduped,
    )
    # Write payments first: the remapped ids are also valid against the old company table.
    step = Step(
        "merge_duplicate_companies",
        [remapped, deduped],
        {"deleted/companies": id_map},
        can_break_rules=False,
    )
    outputs = publish(workspace, step)

    def count_payments(df: DataFrame, count_alias: str) -> DataFrame:
        return df.groupBy(F.col("company_id").alias("id")).agg(
            F.count("*").alias(count_alias)
        )

    return (
        companies.rows.join(id_map, "id", "left")
        .select("id", F.coalesce("survivor_id", "id").alias("survivor_id"))
        .join(count_payments(payments.rows, "payments_before"), "id", "left")
        .join(count_payments(outputs["payments"], "payments_after"), "id", "left")
        .fillna(0)
    )
