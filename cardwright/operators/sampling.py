"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.operators.joins import lookup
from cardwright.operators.ordering import count_before, scan_groups
from cardwright.sources.scratch import materialize

# The leading bits of a row's hash determine its bucket (``_band``), so a stratum has at most 2**8 buckets.
BAND_BITS = 8


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of ``n`` rows, adding stratum_rows and sample_rows.

    Each row's unique ``key`` is hashed with the seed and the lowest hashes are selected, so the sample
    is independent of row order and file layout. Row counts per hash bucket identify exactly which buckets
    contain a stratum's sample, and only the rows in those buckets are ranked.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = df.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_ticket": key_hash,
            "_band": F.shiftright(key_hash, 64 - BAND_BITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    rows_in_lower_buckets = F.sum("count").over(
        stratum_window.orderBy("_band")
    ) - F.col("count")
    cutoffs = (
        hashed_df.groupBy("_stratum", "_band")
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(stratum_window),
                "_below": rows_in_lower_buckets,
            }
        )
        .withColumn(
            "sample_rows", F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}")
        )
        .filter("_below < sample_rows")
        .groupBy("_stratum", "stratum_rows", "sample_rows")
        .agg(F.max("_band").alias("_last_band"))
    )
    candidates = lookup(hashed_df, materialize(cutoffs), ["_stratum"], "inner").filter(
        "_band <= _last_band"
    )
    ranked_df = scan_groups(
        materialize(candidates.drop("_stratum")),
        strata,
        ["_ticket", key],
        _ahead=count_before(),
    )
    return ranked_df.filter("_ahead < sample_rows").select(
        *df.columns, "stratum_rows", "sample_rows"
    )
