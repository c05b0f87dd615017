"""Tests for inserts, updates, deletes and their constraint checks."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation, SchemaError
from cardwright.operators.changes import (
    delete_keys,
    delete_where,
    flag_duplicate_keys,
    insert_rows,
    update_by_key,
    update_where,
    upsert_rows,
)
from cardwright.operators.integrity import (
    orphan_keys,
    orphan_rows,
    build_placeholder_parents,
    validate_foreign_key,
    validate_tables,
)
from cardwright.sources.specs import ColumnSpec, Table, TableSpec
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

SPEC = TableSpec(
    "items",
    (
        ColumnSpec("id", required=True),
        ColumnSpec("label", max_length=3),
        ColumnSpec("size", "int"),
    ),
    "id",
)
ROWS = [("a", "x", 1), ("b", "y", None), ("c", None, 3)]


@pytest.fixture
def items(spark) -> Table:
    return Table(SPEC, spark.createDataFrame(ROWS, SPEC.ddl))


def keys(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "item_id string")


def test_insert_casts_values_and_fills_missing_columns_with_null(spark, items):
    inserted = insert_rows(items, spark.sql("SELECT '4' AS size, 'd' AS id"))
    assert_same_rows(collect_rows(inserted.rows), [*ROWS, ("d", None, 4)])


def test_unknown_column_is_rejected(spark, items):
    with pytest.raises(SchemaError, match="no column colour"):
        insert_rows(items, spark.sql("SELECT 'd' AS id, 'red' AS colour"))
    with pytest.raises(SchemaError, match="no column colour"):
        update_where(items, F.lit(True), {"colour": F.lit("red")})


def test_invalid_cast_raises_even_without_ansi_mode(spark, items):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="items.size"):
        insert_rows(items, spark.sql("SELECT 'd' AS id, 'big' AS size")).rows.collect()


def test_update_by_key_can_set_null_and_ignores_unknown_keys(spark, items):
    changes_df = spark.createDataFrame(
        [("a", None), ("b", 2), ("z", 9), (None, 9)], "id string, size int"
    )
    assert_same_rows(
        collect_rows(update_by_key(items, changes_df).rows),
        [("a", "x", None), ("b", "y", 2), ("c", None, 3)],
    )


def test_update_by_key_rejects_duplicate_keys(spark, items):
    with pytest.raises(PySparkException, match="several changes for items row a"):
        update_by_key(
            items, spark.createDataFrame([("a", 5), ("a", 6)], "id string, size int")
        ).rows.collect()


def test_update_where_uses_original_values_and_skips_rows_with_null_condition(items):
    updated = update_where(
        items, F.col("size") < 3, {"size": F.col("size") + 1, "label": F.col("size")}
    )
    assert_same_rows(collect_rows(updated.rows), [("a", "1", 2), *ROWS[1:]])


def test_upsert_replaces_whole_rows(spark, items):
    merged = upsert_rows(
        items, spark.createDataFrame([("a", 7), ("d", 8)], "id string, size int")
    )
    assert_same_rows(
        collect_rows(merged.rows), [("a", None, 7), *ROWS[1:], ("d", None, 8)]
    )


def test_delete_where_keeps_rows_with_null_condition(items):
    remaining, deleted_df = delete_where(items, F.col("size") > 0)
    assert (
        collect_sorted_values(remaining.rows, "id"),
        collect_sorted_values(deleted_df, "id"),
    ) == (["b"], ["a", "c"])


def test_deleting_an_inserted_key_restores_the_table(spark, items):
    inserted = insert_rows(items, spark.sql("SELECT 'd' AS id"))
    remaining, deleted_df = delete_keys(inserted, keys(spark, "d", "d", None, "z"))
    assert_same_rows(collect_rows(remaining.rows), ROWS)
    assert collect_sorted_values(deleted_df, "id") == ["d"]


def test_rejected_row_does_not_make_later_rows_duplicates(spark, items):
    candidates = [
        (1, "n", False),
        (2, "n", True),
        (3, "n", False),
        (4, "n", True),
        (5, "a", True),
        (6, None, True),
    ]
    candidates_df = spark.createDataFrame(
        [*candidates, (7, None, True)], "place int, id string, ok boolean"
    )
    flagged_df = flag_duplicate_keys(
        candidates_df, "id", "place", F.col("ok"), items.rows
    )
    assert collect_sorted_values(flagged_df.filter("key_taken"), "place") == [3, 4, 5]


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (("a", "z", 0), "repeated_id in 1"),
        ((None, "z", 0), "missing_id in 1"),
        (("d", "abc ", 0), "too_long_label in 1"),
    ],
)
def test_validation_reports_violated_constraint(spark, items, row, complaint):
    with pytest.raises(ConstraintViolation, match=complaint):
        validate_tables(insert_rows(items, spark.createDataFrame([row], SPEC.ddl)))


def test_max_length_counts_code_points_not_bytes(spark, items):
    validate_tables(
        insert_rows(items, spark.createDataFrame([("d", "é𠁗é", 0)], SPEC.ddl))
    )


def test_null_reference_is_orphan_key_but_not_foreign_key_violation(spark, items):
    child_df = keys(spark, "a", "z", "z", None)
    parent_df = items.rows.select("id")
    assert collect_sorted_values(
        orphan_keys(child_df, "item_id", parent_df), "item_id"
    ) == [None, "z"]
    assert collect_sorted_values(
        orphan_rows(child_df, "item_id", parent_df), "item_id"
    ) == ["z", "z"]


def test_placeholder_parents_repair_foreign_key_idempotently(spark, items):
    child_df = keys(spark, "a", "z", "z", None)
    with pytest.raises(ConstraintViolation, match="1 value"):
        validate_foreign_key(child_df, "item_id", items)
    repaired = insert_rows(items, build_placeholder_parents(items, child_df, "item_id"))
    validate_foreign_key(child_df, "item_id", repaired)
    assert collect_sorted_values(repaired.rows, "id") == ["a", "b", "c", "z"]
    assert build_placeholder_parents(repaired, child_df, "item_id").isEmpty()


def test_table_with_required_non_key_column_rejects_placeholders(spark, items):
    strict_table = replace(
        items, spec=SPEC.with_column(ColumnSpec("label", required=True))
    )
    with pytest.raises(ConstraintViolation, match="requires label"):
        build_placeholder_parents(strict_table, keys(spark, "z"), "item_id")
