"""Classify URLs with explicit rules, falling back to a learned tree of path templates.

Each host's paths form a tree. Numbers and identifiers in a segment are first replaced with placeholders. Then,
level by level, branches that are rare or whose labels don't differ significantly from their siblings' are merged
into the wildcard ``*``, along with their subtrees. A template's purity is its fraction of bad labels, smoothed
towards its parent's purity. Templates that reach the purity threshold are rejected.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all
from cardwright.operators.joins import lookup
from cardwright.sources.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
IDENTIFIER = (
    r"(?<![0-9A-Za-z])(?=[A-Fa-f-]*[0-9])[0-9A-Fa-f][0-9A-Fa-f-]{15,}(?![0-9A-Za-z])"
)
COUNTS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning and classifying path templates.

    A branch with fewer than ``min_support`` URLs becomes a wildcard. Branches differ if their two-proportion
    z-test statistic exceeds ``z_score``. ``smoothing`` is the pseudo-count given to the parent's purity, or to
    ``prior`` at the root of a host. Segments from ``max_depth`` onwards are treated as a single segment.
    """

    min_support: int = 5
    z_score: float = 1.96
    smoothing: float = 2.0
    prior: float = 0.25
    min_purity: float = 0.8
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict, template and purity.

    The longest matching rule applies, with ties resolved to ``block``. An unmatched page is blocked if its
    template has labels and a purity of at least ``min_purity``. A page's label is its rule's verdict, falling
    back to ``is_bad``, a nullable boolean expression over the columns of ``pages``.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Duplicate rows are
    counted individually, null IDs are preserved, and empty input produces an empty result.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    urls = materialize(
        pages.select(
            "page_id",
            F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            path.alias("path"),
            F.lit(is_bad).cast("boolean").alias("label"),
        ).withColumns({"fit": _longest_matching_rule(rules), "shape": shape})
    )
    label = F.coalesce(F.col("fit.verdict") == BLOCK, "label")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    )
    return urls.join(learn_templates(shapes, settings), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(
    shapes: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the template, purity and rejected flag for each host and normalized path (``shape``).

    ``shapes`` must include the urls, labelled and bad counts. All trees are built together, one level per
    iteration, using aggregations and joins, so a host's paths are never collected into a single task.
    """
    segments = F.slice(
        F.split("shape", "/", settings.max_depth + 1), 2, settings.max_depth
    )
    with ScratchSpace(shapes.sparkSession) as scratch:
        shapes = scratch.keep(
            shapes.withColumns({"segments": segments, "template": F.lit("")})
        )
        roots = _sum_counts(shapes, "host").select(
            "host", _smoothed_bad_rate(F.lit(settings.prior), settings).alias("purity")
        )
        frontier, completed = lookup(shapes, roots, ["host"]), []
        for depth in range(shapes.agg(F.max(F.size("segments"))).first()[0] or 0):
            completed.append(frontier.filter(F.size("segments") == depth))
            deeper_paths = frontier.filter(F.size("segments") > depth).withColumn(
                "segment", F.col("segments")[depth]
            )
            branches = _build_branches(deeper_paths, settings, scratch)
            joined = deeper_paths.drop("purity").join(
                branches, ["host", "template", "segment"]
            )
            frontier = scratch.keep(
                joined.withColumn("template", F.col("child")).drop("segment", "child")
            )

        leaves = union_all([*completed, frontier])
        counts = _sum_counts(leaves, "host", "template").select(
            "host", "template", F.col("labelled").alias("labels")
        )
        is_rejected = (F.col("labels") > 0) & (F.col("purity") >= settings.min_purity)
        leaf_stats = lookup(leaves, counts, ["host", "template"])
        return materialize(
            leaf_stats.select(
                "host", "shape", "template", "purity", is_rejected.alias("rejected")
            )
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null if none matches."""
    host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def _build_branches(
    paths: DataFrame, settings: TreeSettings, scratch: ScratchSpace
) -> DataFrame:
    """Map each segment under a template to its ``child`` template and that child's purity."""
    parent_keys = ["host", "template"]
    branches = scratch.keep(_sum_counts(paths, *parent_keys, "purity", "segment"))
    totals = _sum_counts(branches, *parent_keys).toDF(
        *parent_keys, *(f"all_{name}" for name in COUNTS)
    )

    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    rate_diff = F.try_divide("bad", n_branch) - F.try_divide(
        F.col("all_bad") - F.col("bad"), n_siblings
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide("all_labelled", n_branch.cast("double") * n_siblings)
    )
    # The z-test is null unless both sides have labels, in which case a frequent branch is not merged.
    is_merged = (F.col("urls") < settings.min_support) | (
        rate_diff * rate_diff <= settings.z_score**2 * variance
    )
    child = F.concat(
        "template", F.lit("/"), F.when(is_merged, "*").otherwise(F.col("segment"))
    )
    branches = scratch.keep(
        lookup(branches, totals, parent_keys).select(
            *branches.columns, child.alias("child")
        )
    )

    children = _sum_counts(branches, "host", "child", "purity")
    purities = children.select(
        "host", "child", _smoothed_bad_rate(F.col("purity"), settings).alias("purity")
    )
    return lookup(
        branches.select(*parent_keys, "segment", "child"), purities, ["host", "child"]
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNTS))


def _smoothed_bad_rate(prior: Column, settings: TreeSettings) -> Column:
    return (F.col("bad") + settings.smoothing * prior) / (
        F.col("labelled") + settings.smoothing
    )
