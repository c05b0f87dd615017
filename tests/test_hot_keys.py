"""Check that skew-aware operators match their standard Spark equivalents and distribute rows across partitions."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.operators.joins import lookup, not_in, salted_lookup
from cardwright.operators.ordering import (
    group_total,
    last_non_null,
    next_row,
    number_rows,
    previous_row,
    count_before,
    scan_groups,
    sum_before,
)
from cardwright.operators.sampling import stratified_sample
from cardwright.plans.loading.imports import import_payment_file
from cardwright.plans.models.declines import predict_declines
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

ROW_COUNT = 30_000
PAYMENT_COUNT = 3000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one `key` and `moment`, and a sixth have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE CAST(id % 499 AS STRING) END AS key",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 > 0 THEN pmod(hash(id), 50) END AS moment",
        "CASE WHEN id % 4001 < 3 THEN id END AS value",
    )


@pytest.fixture
def join_shares(spark, monkeypatch) -> list[float]:
    """Patch `DataFrame.join` to record the largest partition's share of rows for each large sort-merge join."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataframe_cls = type(spark.range(0))
    original_join, shares = dataframe_cls.join, []

    def join_and_measure(*args, **kwargs) -> DataFrame:
        joined_df = original_join(*args, **kwargs)
        if re.findall(r"\w+Join", executed_plan(joined_df))[:1] == ["SortMergeJoin"]:
            partition_sizes = Counter(
                collect_sorted_values(
                    joined_df.select(F.spark_partition_id().alias("task")), "task"
                )
            )
            if partition_sizes.total() >= PAYMENT_COUNT / 2:
                shares.append(max(partition_sizes.values()) / partition_sizes.total())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_and_measure)
    return shares


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "condition", ["true", "key != 'hot'"], ids=["with_hot_groups", "without"]
)
def test_scan_groups_matches_window_functions(skewed, condition):
    df = skewed.filter(condition)
    value = F.col("value")
    scanned_df = scan_groups(
        df,
        ["key"],
        ["moment", "id"],
        before=previous_row("value"),
        after=next_row("id"),
        known=last_non_null(value),
        earlier=count_before(),
        so_far=sum_before(value),
        total=group_total(value),
    )
    ordered_window = Window.partitionBy("key").orderBy("moment", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.lag(F.struct("value")).over(ordered_window),
        F.lead(F.struct("id")).over(ordered_window),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.row_number().over(ordered_window) - 1,
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        F.sum(value).over(Window.partitionBy("key")),
    )
    assert sorted(collect_rows(scanned_df)) == sorted(collect_rows(expected_df))


def test_scan_groups_distributes_hot_key_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    baseline_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("moment", "id"))
    )
    assert largest_partition_share(baseline_df) >= 1 / 3
    assert (
        largest_partition_share(
            scan_groups(skewed, ["key"], ["moment", "id"], place=count_before())
        )
        < 0.1
    )


def test_rows_are_numbered_across_many_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(skewed, ["key", "moment", "id"], "row_no")
    expected = [
        (row_no, *row)
        for row_no, row in enumerate(
            collect_rows(skewed.orderBy("key", "moment", "id")), 1
        )
    ]
    assert collect_rows(numbered_df) == expected
    assert largest_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_aqe_skew_join_for_hot_key(spark, skewed, how):
    for key, value in {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }.items():
        spark.conf.set(key, value)
    joined_df = lookup(
        skewed.withColumn("noise", F.xxhash64("id")),
        skewed.groupBy("key").count(),
        ["key"],
        how,
    )
    joined_df.collect()
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize(
    ("listed", "expected"),
    [([], [None, "a", "b"]), (["a", "a", "z"], ["b"]), (["z", None], []), ([None], [])],
)
def test_not_in_follows_three_valued_logic_without_forced_broadcast(
    spark, listed, expected
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    filtered_df = not_in(
        df, "key", spark.createDataFrame([(key,) for key in listed], "other string")
    )
    assert "Broadcast" not in executed_plan(filtered_df)
    assert collect_sorted_values(filtered_df, "key") == expected


def test_stratified_sample_selects_lowest_hashes_per_stratum(skewed):
    sample_df = stratified_sample(skewed, ["key"], "id", one_in=50, seed=3)
    strata = {}
    for key, row_id in collect_rows(
        skewed.orderBy(F.xxhash64(F.lit(3), "id")), "key", "id"
    ):
        strata.setdefault(key, []).append(row_id)
    expected = [
        (row_id, len(ids), math.ceil(len(ids) / 50))
        for ids in strata.values()
        for row_id in ids[: math.ceil(len(ids) / 50)]
    ]
    assert_same_rows(
        collect_rows(sample_df, "id", "stratum_rows", "sample_rows"), expected
    )


def test_stratified_sample_depends_on_seed_but_not_partitioning(skewed):
    def get_sample_ids(df, seed):
        return collect_sorted_values(
            stratified_sample(df, ["key"], "id", 50, seed), "id"
        )

    assert (
        get_sample_ids(skewed.repartition(5), 1)
        == get_sample_ids(skewed, 1)
        != get_sample_ids(skewed, 2)
    )


def test_salted_lookup_avoids_partition_skew_without_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "-id AS name")
    joined_df = salted_lookup(df, lookup_df, ["key"], spread_by="id")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", "left"))
    )
    partition_sizes = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < ROW_COUNT / 5


def test_import_distributes_duplicate_and_malformed_lines_across_partitions(
    spark, tmp_path, join_shares
):
    def make_csv_line(line_no: int) -> str:
        payment_id, company_id = (
            ("again", "hot") if line_no % 3 == 0 else (line_no, line_no % 50)
        )
        # The malformed lines are synthetic test data.
        return (
            "cut,short"
            if line_no % 3 == 1
            else f"{payment_id},card,{company_id},1,0.0,0.0,2024-01-01 10:00:00,5.00,0"
        )

    lines = [
        {"line_no": line_no, "raw_line": make_csv_line(line_no)}
        for line_no in range(PAYMENT_COUNT)
    ]
    companies = [{"id": str(company_id)} for company_id in ("hot", *range(50))]
    result_df = import_payment_file(
        spark, write_inputs(tmp_path, payment_lines=lines, companies=companies)
    )
    third = PAYMENT_COUNT // 3
    assert Counter(collect_sorted_values(result_df, "status")) == {
        "loaded": third + 1,
        "duplicate": third - 1,
        "malformed": third,
    }
    assert len(join_shares) >= 2 and max(join_shares) < 0.25


def test_decline_prediction_distributes_hot_company_and_card_across_partitions(
    spark, tmp_path, join_shares
):
    payments = [
        {
            "id": str(index),
            "company_id": "hot" if index % 3 == 0 else str(index % 499),
            "credit_card_id": "hot" if index % 3 == 1 else str(index),
            "paid_at": "2016-01-01" if index % 2 else "2024-12-01",
            "amount": 10,
            "declined": int(index % 7 == 0),
        }
        for index in range(PAYMENT_COUNT)
    ]
    input_dir = write_inputs(tmp_path, payments=payments, credit_cards=[{"id": "hot"}])
    assert predict_declines(spark, input_dir).count() == PAYMENT_COUNT // 2
    assert len(join_shares) >= 4 and max(join_shares) < 0.25
