"""Check the tables and files written by the import and export jobs."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from cardwright.errors import ConstraintViolation
from cardwright.plans.loading.exports import (
    export_card_statements,
    partition_payments_by_month,
    read_payments_of_day,
)
from cardwright.plans.loading.imports import (
    import_company_file,
    import_payment_file,
    load_table,
)
from cardwright.sources.catalog import PAYMENTS, stored_table
from cardwright.sources.workspace import read_output
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)


def make_numbered_lines(*lines):
    return [
        {"line_no": 10 * index, "raw_line": line} for index, line in enumerate(lines)
    ]


def test_import_overwrites_table_and_quarantines_rejected_lines(
    spark, sample, tmp_path, output
):
    # Synthetic CSV lines, some intentionally invalid.
    lines = [
        'b-1,"Unclosed,,,',
        'b-1,"Say ""hi"", Ltd","", Spain ,',
        "b-1,Again,,,",
        '"",Nameless,,,',
        None,
    ]
    import_company_file(spark, sample, output)
    import_company_file(
        spark,
        write_inputs(tmp_path / "input", company_lines=make_numbered_lines(*lines)),
        output,
    )
    assert collect_rows(read_output(spark, output, "companies")) == [
        ("b-1", 'Say "hi", Ltd', None, " Spain ", None)
    ]
    assert_same_rows(
        collect_rows(
            read_output(spark, output, "quarantine/companies"), "raw_line", "reason"
        ),
        [
            (lines[0], "malformed"),
            (lines[2], "duplicate"),
            (lines[3], "missing_id"),
            (None, "malformed"),
        ],
    )


def test_interrupted_import_leaves_no_table_and_completes_on_rerun(
    spark, sample, output, stopped_at
):
    with stopped_at("output/payments/"):
        import_payment_file(spark, sample, output)
    with pytest.raises(FileNotFoundError):
        read_output(spark, output, "payments")
    loaded_df = import_payment_file(spark, sample, output).filter("status = 'loaded'")
    PAYMENTS.require_layout(read_output(spark, output, "payments"))
    assert collect_sorted_values(
        read_output(spark, output, "payments"), "id"
    ) == collect_sorted_values(loaded_df, "id")


def test_failed_load_preserves_existing_table(spark, sample, tmp_path, output):
    valid_csv = tmp_path / "good.csv"
    invalid_csv = tmp_path / "bad.csv"
    valid_csv.write_text('id,first_name,surname,email\n1,"",Made-Up,\n')
    invalid_csv.write_text("id,first_name,surname,email\n2,,,\n2,,,\n")
    load_table(spark, sample, output, table="cardholders", csv_path=str(valid_csv))
    with pytest.raises(ConstraintViolation, match="repeated_id"):
        load_table(
            spark, sample, output, table="cardholders", csv_path=str(invalid_csv)
        )
    assert collect_rows(read_output(spark, output, "cardholders")) == [
        ("1", "", "Made-Up", None)
    ]


# Synthetic rows. The first of each pair is valid, and the second intentionally violates a constraint.
@pytest.mark.parametrize(
    ("table", "good", "bad", "complaint"),
    [
        ("payments", "x1,,,,,,,12.50,", 'x2,,,,,,,"12,50",', "unfit_amount"),
        ("payments", "x1,,,,,,,1.23,", "x2,,,,,,,1.239,", "unfit_amount"),
        ("payments", "x1,,b-1,,,,,,", "x2,,b-2,,,,,,", "no row in companies"),
        (
            "credit_cards",
            f"C1,{'X' * 40},0,1,2,1/31/30",
            f"C2,{'X' * 41},0,1,2,1/31/30",
            "too_long_iban",
        ),
    ],
)
def test_single_invalid_value_fails_entire_load(
    spark, tmp_path, output, table, good, bad, complaint
):
    store = write_inputs(tmp_path / "input", companies=[{"id": "b-1"}])
    path = tmp_path / "rows.csv"
    path.write_text(f"{','.join(stored_table(table).column_names)}\n{good}\n")
    load_table(spark, store, output, table=table, csv_path=str(path))
    mtimes_before = get_file_mtimes(output)
    path.write_text(f"{path.read_text()}{bad}\n")
    with pytest.raises(ConstraintViolation, match=complaint):
        load_table(spark, store, output, table=table, csv_path=str(path))
    assert get_file_mtimes(output) == mtimes_before


def test_load_splits_large_file_and_parses_fractional_seconds(
    spark, empty, tmp_path, output
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    lines = [
        f"x{n},,,,1.0E-4,,2020-01-01 10:00:00{'.25' * (n % 2)},," for n in range(3000)
    ]
    path = tmp_path / "payments.csv"
    path.write_text("\n".join([",".join(PAYMENTS.column_names), *lines]))
    loaded_df = load_table(spark, empty, output, table="payments", csv_path=str(path))
    expected = [
        (datetime(2020, 1, 1, 10, 0, 0, micros), 0.0001, 1500)
        for micros in (0, 250_000)
    ]
    assert_same_rows(
        collect_rows(loaded_df.groupBy("paid_at", "lat").count()), expected
    )
    assert len(loaded_df.inputFiles()) >= 3


def test_embedded_newlines_require_multi_line_option(spark, empty, tmp_path):
    path = tmp_path / "companies.csv"
    path.write_text('id,company_name,phone,country,website\nb-1,"Two\nlines",,,\n')
    loaded_df = load_table(
        spark, empty, table="companies", csv_path=str(path), multi_line=True
    )
    assert collect_sorted_values(loaded_df, "company_name") == ["Two\nlines"]
    with pytest.raises(Exception, match="MALFORMED"):
        load_table(spark, empty, table="companies", csv_path=str(path))


def test_statement_row_numbers_are_sequential_in_filename_order(spark, awkward, output):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = export_card_statements(spark, awkward, output).count()
    files = sorted(Path(output).glob("card_statements/*/*.csv"))
    row_numbers = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            row_numbers += [int(row["row_no"]) for row in csv.DictReader(csv_file)]
    assert len(files) > 1
    assert row_numbers == list(range(1, row_count + 1))


def test_month_partitions_are_overwritten_and_read_independently(
    spark, tmp_path, output
):
    def write_payments(dir_name, **paid_at_by_id):
        return write_inputs(
            tmp_path / dir_name,
            payments=[
                {"id": key, "paid_at": paid_at}
                for key, paid_at in paid_at_by_id.items()
            ],
        )

    partition_payments_by_month(
        spark,
        write_payments("old", a="2024-01-31", b="2024-02-01", c="2024-03-01", d=None),
        output,
    )
    mtimes_before = get_file_mtimes(output)
    revised_dir = write_payments("new", e="2024-02-02", f="2024-02-03", g="2024-01-01")
    partition_payments_by_month(spark, revised_dir, output, month=date(2024, 2, 1))
    monthly_counts_df = partition_payments_by_month(
        spark, revised_dir, output, month=date(2024, 3, 1)
    )

    assert dict(collect_rows(monthly_counts_df, "pay_month", "row_count")) == {
        date(2024, 1, 1): 1,
        date(2024, 2, 1): 2,
        None: 1,
    }
    assert mtimes_before.items() <= get_file_mtimes(output).items()
    day_df = read_payments_of_day(spark, output, date(2024, 2, 2))
    assert collect_sorted_values(day_df, "id") == ["e"]
    assert {Path(path).parent.name for path in day_df.inputFiles()} == {
        "pay_month=2024-02-01"
    }
    assert collect_sorted_values(
        read_payments_of_day(spark, output, date(2024, 1, 31)), "id"
    ) == ["a"]
