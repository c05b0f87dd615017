"""Test that streaming jobs match their reference SQL regardless of how files arrive or when a job is stopped."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardwright.errors import CardwrightError
from cardwright.sources.workspace import read_output
from cardwright.streaming import state
from cardwright.streaming.cards import (
    stream_card_corrections,
    stream_card_sessions,
    stream_card_velocity,
)
from cardwright.streaming.feeds import TriggerConfig, StreamJob
from cardwright.streaming.intake import (
    stream_ingest_payments,
    stream_payments_await_cards,
    stream_removal_matches,
)
from cardwright.streaming.totals import (
    stream_daily_sales,
    stream_marketing_view,
    stream_volume_category,
)
from tests.support import (
    arrow_table,
    assert_matches_sql,
    collect_rows,
    collect_sorted_values,
)

STATIC_TABLES = ("payments", "companies", "credit_cards")
STREAMED_TABLES = ("payment_feed", "card_feed", "card_corrections", "removal_requests")


class StreamingInput:
    """An input directory that simulates incremental file arrival for the streaming feeds."""

    def __init__(self, input_dir: Path, **tables):
        self.path = str(input_dir)
        self._deliveries = 0
        for name in STREAMED_TABLES:
            (input_dir / f"{name}.parquet").mkdir(parents=True)
        for name in STATIC_TABLES:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
            )

    def deliver(self, **feeds) -> None:
        self._deliveries += 1
        for name, rows in feeds.items():
            staging_path = Path(self.path, f"{name}.parquet", "_arriving")
            pq.write_table(arrow_table(name, rows), staging_path)
            staging_path.rename(staging_path.with_name(f"{self._deliveries}.parquet"))


def payment(seq_no, paid_at="2025-01-01 12:00", **overrides):
    row = {
        "seq_no": seq_no,
        "id": f"x{seq_no}",
        "credit_card_id": "C1",
        "paid_at": paid_at,
        "received_at": paid_at,
    }
    return {**row, **overrides}


def test_stream_rejects_restart_with_different_static_input(spark, tmp_path, output):
    stream_volume_category(spark, StreamingInput(tmp_path / "first").path, output)
    with pytest.raises(CardwrightError, match="new output folder"):
        stream_volume_category(spark, StreamingInput(tmp_path / "second").path, output)


def test_single_file_is_replayed_in_micro_batches_exactly_once(spark, sample, output):
    for _ in range(2):
        assert_matches_sql(
            stream_ingest_payments(spark, sample, output),
            stream_ingest_payments,
            sample,
        )
    assert sorted(
        path.name for path in Path(output).glob("checkpoints/*/commits/[0-9]*")
    ) == ["0", "1", "2"]
    assert Path(output, "landed_payments", "received_day=2025-01-02").is_dir()


def test_daily_sales_moves_revised_payment_and_ignores_stale_revision(
    spark, tmp_path, output
):
    source = StreamingInput(tmp_path / "input")
    for seq_no, day, amount in [
        (2, "2025-01-02", "5"),
        (3, "2025-01-03", None),
        (1, "2025-01-01", "7"),
    ]:
        source.deliver(payment_feed=[payment(seq_no, day, id="x", amount=amount)])
        daily_sales_df = stream_daily_sales(spark, source.path, output)
    assert [(str(day), *metrics) for day, *metrics in collect_rows(daily_sales_df)] == [
        ("2025-01-03", 1, None, 0)
    ]


def test_payment_stays_pending_across_restart_until_card_arrives(
    spark, tmp_path, output
):
    # Synthetic card data.
    card = {
        "id": "C1",
        "iban": "XX01",
        "pan": "0000",
        "pin": "1234",
        "cvv": "007",
        "expiring_date": "2030-01-31",
    }
    source = StreamingInput(tmp_path / "input")
    source.deliver(
        payment_feed=[payment(1)], card_feed=[{**card, "seq_no": 1, "pin": None}]
    )
    assert collect_sorted_values(
        stream_payments_await_cards(spark, source.path, output), "status"
    ) == ["waiting"]
    assert collect_sorted_values(
        read_output(spark, output, "waiting_payments"), "id"
    ) == ["x1"]
    source.deliver(card_feed=[{**card, "seq_no": 2}])
    assert collect_sorted_values(
        stream_payments_await_cards(spark, source.path, output), "status"
    ) == ["new_card"]
    assert read_output(spark, output, "waiting_payments").isEmpty()


def test_late_payment_merges_two_existing_sessions(spark, tmp_path, output):
    source = StreamingInput(tmp_path / "input")
    source.deliver(
        payment_feed=[payment(1, "2025-01-01 12:00"), payment(2, "2025-01-01 13:00")]
    )
    assert collect_sorted_values(
        stream_card_sessions(spark, source.path, output), "event_count"
    ) == [1, 1]
    source.deliver(
        payment_feed=[
            payment(3, "2025-01-01 12:30"),
            payment(4, "2025-01-01 13:30:00.000001"),
        ]
    )
    stream_card_sessions(spark, source.path, output)
    assert collect_sorted_values(
        read_output(spark, output, "card_sessions"), "event_count"
    ) == [1, 3]


def test_sessionization_avoids_per_card_python_udf(
    spark, tmp_path, output, monkeypatch
):
    original_start, plans = StreamJob.start, []

    def capture_plan_and_start(job, name, stream, *args, **kwargs):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        original_start(job, name, stream, *args, **kwargs)

    monkeypatch.setattr(StreamJob, "start", capture_plan_and_start)
    assert stream_card_sessions(
        spark, StreamingInput(tmp_path / "input").path, output
    ).isEmpty()
    assert len(plans) == 1 and "FlatMapGroups" not in plans[0]
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


def test_sessionization_drops_incomplete_and_duplicate_events(spark, tmp_path, output):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    rows = [
        *(
            payment(0) | {column: None}
            for column in ("id", "credit_card_id", "paid_at")
        ),
        payment(1, "1969-12-31 23:45"),
        payment(2, "1970-01-01 00:15", id="x1"),
        payment(3, "1970-01-01 00:15", id="X1"),
        payment(4, "2025-03-30 01:50", credit_card_id="", id=""),
        payment(5, "2025-03-30 03:10", credit_card_id=""),
    ]
    source = StreamingInput(tmp_path / "input")
    for batch in (rows[:3], rows[::2] * 2, [], rows):
        source.deliver(payment_feed=batch)
    sessions_df = stream_card_sessions(
        spark, source.path, output, pace=TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_values(sessions_df, "event_count") == [1, 1, 3]
    assert_matches_sql(sessions_df, stream_card_sessions, source.path)


def test_hot_key_state_is_stored_per_interval_and_partitions_scale_with_backlog(
    spark, tmp_path, output, monkeypatch
):
    source = StreamingInput(tmp_path / "input")
    for file_index in range(3):
        source.deliver(
            payment_feed=[
                payment(n, f"2025-01-01 12:{n % 60:02d}")
                for n in range(file_index, 900, 3)
            ]
        )
    backlog_bytes = sum(
        path.stat().st_size
        for path in Path(source.path, "payment_feed.parquet").iterdir()
    )
    monkeypatch.setattr(
        "cardwright.streaming.feeds.BYTES_PER_STATE_PARTITION", backlog_bytes
    )
    assert collect_sorted_values(
        stream_card_sessions(spark, source.path, output), "event_count"
    ) == [900]

    checkpoint_dir = f"{output}/checkpoints/card_sessions"
    agg_operators = (
        spark.read.format("state-metadata")
        .load(checkpoint_dir)
        .filter("operatorName = 'stateStoreSave'")
        .collect()
    )
    state_row_counts = [
        spark.read.load(checkpoint_dir, "statestore", operatorId=op.operatorId).count()
        for op in agg_operators
    ]
    assert sorted(state_row_counts) == [1, 2]
    assert {op.numPartitions for op in agg_operators} == {
        max(16, spark.sparkContext.defaultParallelism)
    }


def test_volume_alert_fires_once_when_company_name_crosses_threshold(
    spark, tmp_path, output
):
    existing_payments = [
        {"id": "s1", "company_id": "b-1"},
        {"id": "s2", "company_id": "b-2"},
        {"id": "s3", "company_id": "b-2"},
    ]
    source = StreamingInput(
        tmp_path / "input",
        companies=[{"id": "b-1"}, {"id": "b-2", "company_name": "Big"}],
        payments=existing_payments,
    )
    for seq_no in (1, 3):
        source.deliver(
            payment_feed=[
                payment(seq_no, company_id="b-1"),
                payment(seq_no + 1, company_id="b-2"),
            ]
        )
    stream_volume_category(spark, source.path, output, threshold=1)
    assert collect_rows(spark.read.parquet(f"{output}/volume_alerts")) == [(None, 2)]


def test_payments_over_one_day_late_are_quarantined_once(spark, tmp_path, output):
    on_time = payment(1, received_at="2025-01-02 12:00")
    late = payment(2, received_at="2025-01-02 12:00:01")
    source = StreamingInput(tmp_path / "input")
    source.deliver(payment_feed=[on_time, late])
    source.deliver(payment_feed=[late])
    assert collect_sorted_values(
        stream_card_velocity(spark, source.path, output, min_payments=1),
        "payment_count",
    ) == [1, 1]
    assert collect_sorted_values(
        spark.read.parquet(f"{output}/late_payments"), "id"
    ) == ["x2"]


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path, output):
    source = StreamingInput(tmp_path / "input")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_sales,
            spark,
            source.path,
            output,
            pace=TriggerConfig(every_seconds=1),
        )
        deadline = time.monotonic() + 120
        for batch_id in range(2):
            source.deliver(payment_feed=[payment(batch_id)])
            commit_path = Path(
                output, "checkpoints", "daily_sales", "commits", str(batch_id)
            )
            while (
                not commit_path.exists()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert collect_sorted_values(future.result(), "payment_count") == [2]
