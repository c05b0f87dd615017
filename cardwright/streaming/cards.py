"""Streaming jobs for cards: IBAN corrections, velocity alerts and sessionization."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.outcomes import is_reported_late
from cardwright.functions.times import start_of_day, week_start
from cardwright.operators.grouping import union_all, deduplicate_feed
from cardwright.plans.entities import has_usable_iban, get_rejected_corrections
from cardwright.session import temporary_settings
from cardwright.sources.catalog import CARD_CORRECTIONS, CREDIT_CARDS, PAYMENT_FEED
from cardwright.sources.inputs import Folders
from cardwright.sources.outputs import AppendOnlyTable
from cardwright.sources.parquet import empty_dataframe
from cardwright.sources.scratch import ScratchSpace
from cardwright.streaming.feeds import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    StreamJob,
    collect_partition_dates,
    deduplicate_events,
)

_IS_CARD_EVENT = "id IS NOT NULL AND credit_card_id IS NOT NULL AND paid_at IS NOT NULL"
_SESSION_SCHEMA = "credit_card_id string, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
# Tasks aggregate the full history of each card in a batch, not just new rows, so split the state into more partitions.
_SESSION_STATE_SPREAD = 16
_SESSION_SETTINGS = {
    # Spark rejects chained streaming aggregations by default: a watermark could drop the first one's output, and the
    # second could double-count it. This query has no watermark, and the first one's output doesn't affect the counts.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # Divide the default 64 MB write buffer among the many small state stores, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": str(
        64 // _SESSION_STATE_SPREAD
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stream_card_corrections(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Merge IBAN corrections into the corrected_cards table as they arrive.

    The state store is seeded once from the stored cards and tracks each card's latest correction, so a late-arriving
    correction never overwrites a newer one. Invalid corrections are appended to refused_corrections without duplicates.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    stored_cards = job.seed(CREDIT_CARDS)
    feed = job.feed(CARD_CORRECTIONS)
    provenance = empty_dataframe(
        spark, "corrected_at timestamp_ntz, last_seq_no bigint"
    )
    cards = job.table(
        "corrected_cards",
        union_all([empty_dataframe(spark, stored_cards.schema), provenance]),
    )
    quarantine = job.log(
        "refused_corrections",
        f"{CARD_CORRECTIONS.ddl}, reason string",
        ["seq_no"],
        "received_week",
    )

    # Explode each correction into two rows: one with a null ``item`` to update the card, and one for validation.
    exploded_corrections = feed.withColumn(
        "item", F.explode(F.array(F.lit(None), "seq_no"))
    )
    is_eligible = F.col("item").isNotNull() | has_usable_iban()
    latest_correction = F.max(
        F.when(is_eligible, F.struct("received_at", "seq_no", "iban"))
    )
    card_states = (
        union_all(
            [
                stored_cards.select(
                    F.col("id").alias("credit_card_id"), F.struct("*").alias("card")
                ),
                exploded_corrections,
            ]
        )
        .groupBy("credit_card_id", "item")
        .agg(F.max("card").alias("card"), latest_correction.alias("latest"))
    )

    def apply_corrections(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        affected_cards = batch_df.filter("card IS NOT NULL").select("card.*", "latest")
        corrections = batch_df.filter("item IS NOT NULL").select(
            "credit_card_id", "latest.*"
        )
        _append_by_week(
            quarantine,
            get_rejected_corrections(corrections, affected_cards),
            corrections,
        )
        corrected_cols = {
            "iban": F.coalesce("latest.iban", "iban"),
            "corrected_at": F.col("latest.received_at"),
            "last_seq_no": F.col("latest.seq_no"),
        }
        cards.merge(
            batch_id, affected_cards.withColumns(corrected_cols).drop("latest"), ["id"]
        )

    job.run("corrected_cards", card_states, apply_corrections, stateful=True)
    return cards.read().select("id", "iban", "corrected_at", "last_seq_no")


def stream_card_velocity(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    min_payments: int = 4,
    window_minutes: int = 10,
    slide_minutes: int = 5,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain velocity_alerts: the sliding windows in which a card has at least ``min_payments`` distinct payments.

    Payments reported more than a day after they were made are excluded and appended to late_payments.
    Lateness depends only on the row's own timestamps, not on processing time.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    alert_schema = (
        "credit_card_id string, window_start timestamp_ntz, payment_count bigint"
    )
    alerts = job.table("velocity_alerts", empty_dataframe(spark, alert_schema))
    late_payments = job.log(
        "late_payments", PAYMENT_FEED.ddl, ["seq_no"], "received_week"
    )

    feed = job.feed(PAYMENT_FEED)
    window = F.window(
        "paid_at", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    on_time_payments = feed.filter(_IS_CARD_EVENT).filter(~is_reported_late())
    # State is keyed by payment and by window, which spreads a hot card across the state partitions to avoid skew.
    flagged_windows = (
        deduplicate_events(
            on_time_payments.select(
                "credit_card_id", window["start"].alias("window_start"), "id"
            )
        )
        .groupBy("credit_card_id", "window_start")
        .agg(F.count("*").alias("payment_count"))
        .filter(F.col("payment_count") >= min_payments)
    )

    def upsert_alerts(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        alerts.merge(batch_id, batch_df, ["credit_card_id", "window_start"])

    def append_late_payments(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        _append_by_week(late_payments, deduplicate_feed(batch_df), batch_df)

    job.start("late_payments", feed.filter(is_reported_late()), append_late_payments)
    job.run("velocity_alerts", flagged_windows, upsert_alerts, stateful=True)
    return alerts.read()


def stream_card_sessions(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain card_sessions by grouping each card's payments into sessions with gaps of at most ``gap_minutes``.

    A late payment can merge two sessions of any age. The state store therefore retains each card's activity history,
    and each batch replaces all sessions of the affected cards, so no stale sessions remain after a merge.
    """
    job = StreamJob(spark, input_dir, output_dir, pace)
    gap = timedelta(minutes=gap_minutes)
    events = (
        job.feed(PAYMENT_FEED)
        .filter(_IS_CARD_EVENT)
        .select("credit_card_id", "id", "paid_at")
    )
    intervals = _track_activity_intervals(events, gap)
    sessions = job.table("card_sessions", empty_dataframe(spark, _SESSION_SCHEMA))

    def replace_sessions(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        sessions.merge(
            batch_id, compute_running_sessions(batch_df, gap), ["credit_card_id"]
        )

    job.spread_state(_SESSION_STATE_SPREAD)
    with temporary_settings(spark, _SESSION_SETTINGS):
        job.run("card_sessions", intervals, replace_sessions, stateful=True)
    return sessions.read()


def compute_running_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Compute all sessions for the cards in a batch from :func:`_track_activity_intervals`, in one sorted pass."""
    card_window = Window.partitionBy("credit_card_id").orderBy("first_use")
    is_start = F.coalesce(
        F.col("first_use") - F.lag("last_use").over(card_window) > F.lit(gap),
        F.lit(True),
    )
    is_end = F.coalesce(
        F.lead("first_use").over(card_window) - F.col("last_use") > F.lit(gap),
        F.lit(True),
    )
    flagged_intervals = intervals.withColumns(
        {
            "opens": is_start,
            "closes": is_end,
            "uses_so_far": F.sum("uses").over(card_window),
        }
    )

    def get_session_start_value(value: Column) -> Column:
        return F.last(F.when(F.col("opens"), value), ignorenulls=True).over(card_window)

    session_cols = {
        "session_start": get_session_start_value(F.col("first_use")),
        "session_end": F.col("last_use"),
        "event_count": F.col("uses_so_far")
        - get_session_start_value(F.col("uses_so_far") - F.col("uses")),
    }
    return (
        flagged_intervals.withColumns(session_cols)
        .filter("closes")
        .select("credit_card_id", *session_cols)
    )


def _track_activity_intervals(
    events: DataFrame, interval_length: timedelta
) -> DataFrame:
    """Emit first_use, last_use and uses for every fixed time interval in which a micro-batch's cards were ever used.

    Intervals are as long as the session gap, so events in one interval share a session and are aggregated before the
    shuffle. A card's interval state is therefore bounded by its time span, not by the number of payments or batches.
    """
    epoch_micros = (
        (F.col("paid_at") - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")
        * 1_000_000
    ).cast("long")
    interval_start = epoch_micros - F.pmod(
        epoch_micros, interval_length // timedelta(microseconds=1)
    )
    # Spark emits only groups with rows in the current batch, so add a placeholder row for every interval of its cards.
    intervals_by_card = events.groupBy("credit_card_id").agg(
        F.collect_set(interval_start).alias("intervals")
    )
    placeholder_rows = intervals_by_card.select(
        "credit_card_id", F.explode("intervals").alias("interval")
    )
    new_events = deduplicate_events(events).select(
        "credit_card_id", interval_start.alias("interval"), "paid_at"
    )
    return (
        union_all([new_events, placeholder_rows])
        .groupBy("credit_card_id", "interval")
        .agg(
            F.min("paid_at").alias("first_use"),
            F.max("paid_at").alias("last_use"),
            F.count("paid_at").alias("uses"),
        )
        .drop("interval")
    )


def _append_by_week(
    target: AppendOnlyTable, df: DataFrame, batch_df: DataFrame
) -> None:
    """Append ``df``, derived from ``batch_df``, checking for duplicates only in the batch's received_week partitions."""
    df, batch_df = (
        frame.withColumn("received_week", week_start("received_at"))
        for frame in (df, batch_df)
    )
    target.append_missing(df, collect_partition_dates(batch_df, "received_week"))
