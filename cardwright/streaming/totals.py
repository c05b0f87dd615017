"""Streaming jobs that incrementally update the sales reports.

Per-payment state lives in Spark's state store, which is bootstrapped once from the stored payments. Later
batches access only the state for their own ids and write only the totals that change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double, reported_mean
from cardwright.functions.outcomes import is_accepted, is_reported_late
from cardwright.operators.grouping import union_all
from cardwright.operators.joins import distinct_keys, filter_by_key_range
from cardwright.operators.totals import aggregate_amounts, update_totals
from cardwright.plans.entities import with_company
from cardwright.plans.reports import defaults, sales
from cardwright.sources.catalog import COMPANIES, PAYMENT_FEED, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.parquet import empty_dataframe
from cardwright.sources.scratch import ScratchSpace
from cardwright.streaming.feeds import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    StreamJob,
    deduplicate_events,
    track_row_changes,
)


def stream_daily_sales(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update the daily_sales table from the payment feed.

    Each id is counted once, using its highest seq_no: an update retracts the previous version's contribution,
    even if that was on a different day. late_count is the number of payments reported more than a day late.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)

    def select_sales_columns(feed_df: DataFrame) -> DataFrame:
        paid_date = F.to_date("paid_at").alias("date")
        is_late = is_reported_late().alias("late")
        return feed_df.select("id", "seq_no", paid_date, "amount", is_late)

    empty_sales_df = select_sales_columns(empty_dataframe(spark, PAYMENT_FEED.ddl))
    sales_table = job.table(
        "daily_sales",
        aggregate_amounts(empty_sales_df, ["date"], late_count=F.col("late")),
    )

    # With one row per day, this table is small enough to rewrite in every batch.
    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        new_df, old_df = _split_new_and_old_rows(batch_df)
        sales_table.replace(
            batch_id,
            update_totals(
                sales_table.read(batch_id),
                ["date"],
                new_df,
                old_df,
                late_count=F.col("late"),
            ),
        )

    job.run(
        "daily_sales",
        track_row_changes(select_sales_columns(job.feed(PAYMENT_FEED))),
        process_batch,
        stateful=True,
    )
    return sales_table.read().selectExpr(
        "date",
        "payment_count",
        "CAST(total_amount AS DOUBLE) AS total_sales",
        "late_count",
    )


def stream_marketing_view(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the marketing table: each company's contact details and the count and mean of its accepted payments.

    The stream is bootstrapped from the stored payments, then upserts the latest version of each streamed payment.
    A company with no remaining accepted payments stays in the table with a count of 0, but is not returned.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    contacts_df = read_rows(spark, input_dir, COMPANIES).selectExpr(
        "id AS company_id", "company_name", "phone AS phone_number", "country"
    )

    def build_marketing_view(
        companies_df: DataFrame, totals_df: DataFrame
    ) -> DataFrame:
        metrics_df = companies_df.join(totals_df, "company_id", "left").fillna(
            0, ["payment_count", "amount_count"]
        )
        return metrics_df.withColumn(
            "average", reported_mean(F.col("total_amount"), F.col("amount_count"))
        )

    empty_totals_df = aggregate_amounts(
        empty_dataframe(spark, PAYMENTS.ddl), ["company_id"]
    )
    marketing_table = job.table(
        "marketing", build_marketing_view(contacts_df.limit(0), empty_totals_df)
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        new_df, old_df = (
            df.filter(is_accepted()) for df in _split_new_and_old_rows(batch_df)
        )
        changed_keys_df = scratch.keep(
            distinct_keys(union_all([new_df, old_df]), "company_id")
        )
        companies_df, previous_totals_df = (
            filter_by_key_range(df, changed_keys_df, "company_id").join(
                changed_keys_df, "company_id", "left_semi"
            )
            for df in (contacts_df, marketing_table.read(batch_id))
        )
        totals_df = update_totals(previous_totals_df, ["company_id"], new_df, old_df)
        marketing_table.merge(
            batch_id,
            scratch.keep(build_marketing_view(companies_df, totals_df)),
            ["company_id"],
        )

    payments_df = union_all([job.seed(PAYMENTS), job.feed(PAYMENT_FEED)])
    changes_df = track_row_changes(
        payments_df.select("id", "seq_no", "company_id", "amount", "declined")
    )
    job.run("marketing", changes_df, process_batch, stateful=True)
    active_companies_df = marketing_table.read().filter("payment_count > 0")
    return decimals_to_double(
        active_companies_df.select(*contacts_df.columns, "payment_count", "average")
    )


def stream_volume_category(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    threshold: int = defaults.VOLUME_THRESHOLD,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Keep a running count of distinct payments per company name, and alert once when it crosses the threshold.

    Counts are stored in company_volume and alerts are appended to volume_alerts.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    companies_df = read_rows(spark, input_dir, COMPANIES)
    stored_df, streamed_df = (
        with_company(
            payments_df.filter("id IS NOT NULL"), companies_df, "company_name"
        ).select("company_name", "id")
        for payments_df in (job.seed(PAYMENTS), job.feed(PAYMENT_FEED))
    )
    stored_count = F.count("is_stored")
    total_count = F.count("id")
    counts_df = (
        union_all(
            [
                deduplicate_events(stored_df.union(streamed_df)),
                stored_df.selectExpr("company_name", "true AS is_stored"),
            ]
        )
        .groupBy("company_name")
        .agg(
            stored_count.alias("stored_num"),
            total_count.alias("transactions_num"),
            sales.volume_label(total_count, threshold).alias("transaction_category"),
            ((total_count > threshold) & (stored_count <= threshold)).alias("crossed"),
        )
    )
    volume_table = job.table("company_volume", empty_dataframe(spark, counts_df.schema))
    alerts_table = job.log(
        "volume_alerts",
        "company_name string, transactions_num bigint",
        ["company_name"],
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        volume_table.merge(batch_id, batch_df, ["company_name"])
        alerts_table.append_missing(batch_df.filter("crossed"))

    job.run("company_volume", counts_df, process_batch, stateful=True)
    return volume_table.read()


def _split_new_and_old_rows(changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return changes_df.select("new.*"), changes_df.filter("old IS NOT NULL").select(
        "old.*"
    )
