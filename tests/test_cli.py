from __future__ import annotations

import logging
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cardwright.cli import build_parser, main
from cardwright.jobs import discover_jobs
from cardwright.sources.workspace import read_output


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, "cardwright")


def test_options_are_parsed_as_job_parameter_types():
    argv = "report_amount_on_dates --input a b --days 2024-03-13 2018-07-20 --lowest 0.10".split()
    args = build_parser(discover_jobs()).parse_args(argv)
    assert (args.input, args.lowest) == (["a", "b"], Decimal("0.1"))
    assert args.days == [date(2024, 3, 13), date(2018, 7, 20)]


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["delete_payments", "--input", "a"])
    assert "--output" in capsys.readouterr().err


def test_validation_error_exits_with_message(spark, sample):
    with pytest.raises(
        SystemExit, match="delete_payments: the output folder .* overlaps"
    ):
        main(["delete_payments", "--input", sample, "--output", sample])


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8"),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(discover_jobs())


def test_report_is_printed_and_written(spark, sample, output, capsys):
    main(["report_top_days", "--input", sample, "--output", output, "--top", "2"])
    assert "total_sales" in capsys.readouterr().out
    assert read_output(spark, output, "report_top_days").count() == 2


def test_streaming_job_respects_files_per_batch_option(spark, sample, output):
    main(
        [
            "stream_daily_sales",
            "--input",
            sample,
            "--output",
            output,
            "--files-per-batch",
            "9",
            "--show",
            "0",
        ]
    )
    assert [
        path.name for path in Path(output).glob("checkpoints/*/commits/[0-9]*")
    ] == ["0"]
    assert not read_output(spark, output, "daily_sales").isEmpty()
