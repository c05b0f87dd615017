"""Exactly-once payment streams: ingestion, buffering until the card arrives, and removal request matching.

Duplicates of a feed row have the same received_at. Outputs are partitioned by it, so a batch detects
redelivered rows by scanning only its own day or week partitions, and no state grows with the feed's history.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.times import seconds_between, week_start
from cardwright.operators.grouping import union_all, deduplicate_feed
from cardwright.operators.integrity import first_matching_case
from cardwright.operators.joins import distinct_keys, lookup, semi_join
from cardwright.plans.entities import (
    card_rejection_reason,
    with_payment_rejection_reason,
)
from cardwright.plans.steps import filter_valid_rows, refused
from cardwright.sources.catalog import (
    CARD_FEED,
    CREDIT_CARDS,
    PAYMENT_FEED,
    PAYMENTS,
    REMOVAL_REQUESTS,
)
from cardwright.sources.inputs import (
    Folders,
    read_parent_tables,
    read_table,
    resolve_spec,
)
from cardwright.sources.parquet import empty_dataframe
from cardwright.sources.scratch import ScratchSpace
from cardwright.streaming.feeds import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    StreamJob,
    collect_partition_dates,
    select_feed_rows,
)

WEEK = timedelta(weeks=1)


def stream_ingest_payments(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest the payment feed, partitioned by received day, and quarantine rows that violate a key constraint.

    Returns each distinct feed row, read back from both outputs, with its status: landed, missing_id,
    unknown_card, unknown_company or, if the store enforces that foreign key, unknown_user.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    payments_spec = resolve_spec(spark, input_dir, PAYMENTS)
    parent_tables = read_parent_tables(spark, input_dir, payments_spec)
    landed_table = job.log(
        "landed_payments", PAYMENT_FEED.ddl, ["seq_no"], "received_day"
    )
    quarantine_table = job.log(
        "refused_payments",
        f"{PAYMENT_FEED.ddl}, status string",
        ["seq_no"],
        "received_week",
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        dated_df = batch_df.withColumns(
            {
                "received_day": F.to_date("received_at"),
                "received_week": week_start("received_at"),
            }
        )
        validated_df = scratch.keep(
            with_payment_rejection_reason(
                deduplicate_feed(dated_df), payments_spec, parent_tables
            )
        )
        valid_df = filter_valid_rows(validated_df)
        rejected_df = refused(validated_df).withColumnRenamed("reason", "status")
        landed_table.append_missing(
            valid_df, collect_partition_dates(valid_df, "received_day")
        )
        quarantine_table.append_missing(
            rejected_df, collect_partition_dates(rejected_df, "received_week")
        )

    job.run("landed_payments", job.feed(PAYMENT_FEED), process_batch)
    result_df = union_all(
        [
            landed_table.read().withColumn("status", F.lit("landed")),
            quarantine_table.read(),
        ]
    )
    return decimals_to_double(
        result_df.select("seq_no", "status", *PAYMENTS.column_names, "received_at")
    )


def stream_payments_await_cards(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Buffer streamed payments until their card exists in the stored table or arrives as a valid card feed row.

    Released payments are appended to released_payments; the rest stay in waiting_payments with no timeout.
    Returns the rows of both tables with their status: no_card, stored_card, new_card or waiting.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    cards_table = read_table(spark, input_dir, CREDIT_CARDS)
    stored_cards_df = cards_table.rows.selectExpr(
        "id AS credit_card_id", "true AS is_stored"
    )
    output_ddl = f"{PAYMENT_FEED.ddl}, status string"
    new_cards_table = job.log("state/new_cards", "id string", ["id"])
    released_table = job.log(
        "released_payments", output_ddl, ["seq_no"], "received_week"
    )
    waiting_table = job.table("waiting_payments", empty_dataframe(spark, output_ddl))
    is_stored = F.col("is_stored")
    release_conditions = {
        "no_card": F.isnull("credit_card_id"),
        "stored_card": is_stored,
        "new_card": ~is_stored,
    }

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        valid_cards_df = select_feed_rows(batch_df, CARD_FEED).filter(
            card_rejection_reason(cards_table.spec).isNull()
        )
        new_cards_table.append_missing(distinct_keys(valid_cards_df, "id"))
        incoming_df = select_feed_rows(batch_df, PAYMENT_FEED).filter("id IS NOT NULL")
        pending_df = deduplicate_feed(
            incoming_df.unionByName(waiting_table.read(batch_id).drop("status"))
        )
        cards_df = stored_cards_df.unionByName(
            new_cards_table.read().selectExpr(
                "id AS credit_card_id", "false AS is_stored"
            )
        )
        grouped_cards = semi_join(cards_df, pending_df, "credit_card_id").groupBy(
            "credit_card_id"
        )
        status_df = lookup(
            pending_df,
            grouped_cards.agg(F.bool_or(is_stored).alias("is_stored")),
            ["credit_card_id"],
        )
        status_df = scratch.keep(
            status_df.withColumn(
                "status", first_matching_case(release_conditions, "waiting")
            )
        )

        released_df = status_df.filter("status != 'waiting'").withColumn(
            "received_week", week_start("received_at")
        )
        released_table.append_missing(
            released_df, collect_partition_dates(released_df, "received_week")
        )
        waiting_table.replace(batch_id, status_df.filter("status = 'waiting'"))

    job.run("released_payments", job.feeds(PAYMENT_FEED, CARD_FEED), process_batch)
    return union_all([released_table.read(), waiting_table.read()]).select(
        "seq_no", "id", "credit_card_id", "status"
    )


def stream_removal_matches(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    within_hours: int = 168,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Join streamed payments to their removal requests received up to ``within_hours`` later.

    Both feeds are logged in weekly partitions. Each batch joins only the weeks within the join window of its rows,
    so even late-arriving rows are matched, and appends the pairs that are not already in removal_matches.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    window = timedelta(hours=within_hours)
    window_days = (WEEK * math.ceil(window / WEEK)).days
    weeks_in_window = F.sequence(
        F.date_sub("week", window_days), F.date_add("week", window_days), F.lit(WEEK)
    )
    event_ddl = "feed string, seq_no bigint, id string, amount decimal(10,2), received_at timestamp_ntz"
    event_log = job.log("state/removal_matches", event_ddl, ["feed", "seq_no"], "week")
    match_ddl = "payment_seq_no bigint, request_seq_no bigint, id string, amount decimal(10,2), delay_seconds double"
    matches_table = job.log(
        "removal_matches", match_ddl, ["payment_seq_no", "request_seq_no"], "week"
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        payment_id = F.when(
            F.col("target_table") == PAYMENTS.name, F.col("row_id")
        ).otherwise(F.col("id"))
        incoming_df = batch_df.withColumns(
            {"id": payment_id, "week": week_start("received_at")}
        ).filter("id IS NOT NULL")
        event_log.append_missing(
            incoming_df.dropDuplicates(["feed", "seq_no"]),
            collect_partition_dates(incoming_df, "week"),
        )

        candidate_weeks = collect_partition_dates(
            incoming_df.select(F.explode(weeks_in_window).alias("week")), "week"
        )
        candidates_df = semi_join(event_log.read(candidate_weeks), incoming_df, "id")
        matches_table.append_missing(
            _join_removal_requests(candidates_df, window), candidate_weeks
        )

    job.run("removal_matches", job.feeds(PAYMENT_FEED, REMOVAL_REQUESTS), process_batch)
    return decimals_to_double(matches_table.read().drop("week"))


def _join_removal_requests(events_df: DataFrame, window: timedelta) -> DataFrame:
    """Join logged payments to removal requests. The join key includes the payment's week to reduce skew on hot ids."""
    payments_df = events_df.filter(
        F.col("feed") == PAYMENT_FEED.name
    ).withColumnRenamed("seq_no", "payment_seq_no")
    payment_weeks = F.sequence(
        week_start(F.col("received_at") - F.lit(window)), "week", F.lit(WEEK)
    )
    requests_df = events_df.filter(F.col("feed") == REMOVAL_REQUESTS.name).select(
        "id",
        F.col("seq_no").alias("request_seq_no"),
        F.col("received_at").alias("requested_at"),
        F.explode(payment_weeks).alias("week"),
    )
    delay = seconds_between(F.col("received_at"), F.col("requested_at"))
    matched_df = payments_df.join(requests_df, ["id", "week"]).filter(
        delay.between(0, window.total_seconds())
    )
    return matched_df.withColumn("delay_seconds", delay)
