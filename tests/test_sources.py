from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardwright.errors import SchemaError, UnsafeLocationError
from cardwright.session import temporary_settings
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.files import Location
from cardwright.sources.inputs import read_rows, read_table, read_tables
from cardwright.sources.outputs import AppendOnlyTable, VersionedTable
from cardwright.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    get_checkpoint_dir,
)
from cardwright.sources.text_files import export_csv
from cardwright.sources.workspace import Workspace
from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)

ONE_COMPANY = arrow_table("companies", [{"id": "b-1"}])


@pytest.mark.parametrize(
    ("table", "complaint"),
    [
        (ONE_COMPANY.drop_columns("phone"), "missing column phone"),
        (ONE_COMPANY.append_column("fax", [["1"]]), "unknown column fax"),
        (ONE_COMPANY.set_column(0, "id", pa.array([1])), "id is bigint, not string"),
    ],
)
def test_read_rejects_schema_mismatch(spark, tmp_path, table, complaint):
    pq.write_table(table, tmp_path / "companies.parquet")
    with pytest.raises(SchemaError, match=complaint):
        read_rows(spark, str(tmp_path), COMPANIES)


def test_read_returns_columns_in_schema_order(spark, tmp_path):
    pq.write_table(
        ONE_COMPANY.select(ONE_COMPANY.column_names[::-1]),
        tmp_path / "companies.parquet",
    )
    assert collect_rows(read_rows(spark, str(tmp_path), COMPANIES)) == [
        ("b-1", None, None, None, None)
    ]


def test_output_dir_used_as_input_takes_precedence_over_original(spark, sample, output):
    companies = read_table(spark, sample, COMPANIES)
    Workspace(spark, sample, output).save(
        companies.with_rows(companies.rows.filter("country = 'Germany'"))
    )
    tables = read_tables(spark, [output, sample], COMPANIES, PAYMENTS)
    assert tables["companies"].spec == COMPANIES
    assert set(collect_sorted_values(tables["companies"].rows, "country")) == {
        "Germany"
    }
    with pytest.raises(FileNotFoundError):
        read_table(spark, output, PAYMENTS)


@pytest.mark.parametrize(
    "target", ["input", "input/below", ".", "other/../input", "link"]
)
def test_workspace_rejects_output_overlapping_input(spark, tmp_path, target):
    (tmp_path / "input").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "input")
    with pytest.raises(UnsafeLocationError):
        Workspace(spark, str(tmp_path / "input"), f"file://{tmp_path}/{target}")
    Workspace(spark, str(tmp_path / "input"), str(tmp_path / "input2"))


def test_interrupted_write_preserves_previous_version(spark, output, stopped_at):
    table = VersionedTable(Location(spark, output))
    table.write(spark.range(2))
    with stopped_at(output):
        table.write(spark.range(5))
    assert table.read().count() == 2
    assert table.write(table.read().union(table.read())).count() == 4


def test_existing_version_is_not_overwritten(spark, output):
    table = VersionedTable(Location(spark, output))
    table.write(spark.range(2), number=7)
    assert table.write(spark.range(5), number=7).count() == 2
    assert table.latest(before=7) is None


def test_writer_discards_only_its_own_superseded_versions(spark, output):
    VersionedTable(Location(spark, output)).write(spark.range(1))
    table = VersionedTable(Location(spark, output))
    for _ in range(3):
        table.write(spark.range(1))
        table.discard_superseded()
    assert [version.number for version in table.versions()] == [3, 2, 0]


def test_latest_patch_replaces_all_rows_for_key(spark, output):
    def create_df(*rows):
        return spark.createDataFrame(rows, "name string, size int")

    table = VersionedTable(Location(spark, output))
    table.write(create_df(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    for patch_df in (
        create_df(("a", 5), (None, 6)),
        create_df((None, 7), (None, 8)),
        create_df(("c", 9)),
    ):
        table.write_patch(patch_df, ["name"])
        table.discard_superseded()
    assert_same_rows(
        collect_rows(table.read()), [("a", 5), ("b", 3), (None, 7), (None, 8), ("c", 9)]
    )
    assert_same_rows(
        collect_rows(table.read(before=2)), [("a", 5), ("b", 3), (None, 6)]
    )


def test_append_only_table_skips_existing_keys_including_null(spark, output):
    table = AppendOnlyTable(Location(spark, output), "name string", ["name"], "day")
    day = date(2025, 1, 1)
    for names in (["a", None], [None, "b"], ["b"]):
        batch_df = spark.range(1).select(
            F.explode(F.lit(names)).alias("name"), F.lit(day).alias("day")
        )
        table.append_missing(batch_df, [day])
    assert collect_sorted_values(table.read(), "name") == [None, "a", "b"]
    assert table.read([date(2025, 1, 2)]).count() == 0


def test_csv_round_trip_is_lossless(spark, output):
    edge_cases = [
        None,
        "",
        " ",
        " padded ",
        '"',
        '""',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "\\N",
        "null",
        "#x",
        "𠁗",
    ]
    rows = [(first, second) for first in edge_cases for second in (None, "", "x")]
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = spark.createDataFrame(indexed_rows, "place int, first string, second string")
    assert_same_rows(
        collect_rows(export_csv(df, VersionedTable(Location(spark, output)))),
        indexed_rows,
    )


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with ScratchSpace(spark) as scratch:
        (scratch_file,) = scratch.keep(spark.range(3).coalesce(1)).inputFiles()
        assert Location(spark, scratch_file).overlaps(
            Location(spark, get_checkpoint_dir(spark))
        )
    assert not Path(scratch_file.removeprefix("file://")).parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(UnsafeLocationError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_settings_are_reverted_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "cardwright.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("cardwright.unset", None) is None
