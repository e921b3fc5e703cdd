"""Per-column distribution drift between two populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskledger.functions.numeric import smoothed_proportion, psi_term
from riskledger.functions.sql import exprs
from riskledger.operators.ordering import with_running_totals
from riskledger.operators.profiling import unpivot_features


def compute_column_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], max_bins: int = 10
) -> DataFrame:
    """Compute each column's baseline mean, current mean and population stability index (PSI).

    Bin edges are the baseline's exact quantiles, and a value on an edge falls in the lower bin.
    Edges are deduplicated, and there is always a bin above the last edge, even if it is empty.
    Returns no rows if either input is empty.
    """
    combined_df = baseline.selectExpr(*columns, "true AS is_base").unionByName(
        current.selectExpr(*columns, "false AS is_base")
    )
    value_counts = (
        unpivot_features(combined_df, ["is_base"], columns)
        .groupBy("feature", "value")
        .agg(*exprs("count_if(is_base) AS base", "count_if(NOT is_base) AS now"))
    )
    # Values with the same number of quantile positions below them fall in the same bin.
    last_bin = max_bins - 1
    bins = (
        with_running_totals(value_counts, ["feature"], ["value"], ["base", "now"])
        .filter("base_total > 0 AND now_total > 0")
        .selectExpr(
            "*", f"least({max_bins} * base_before div base_total, {last_bin}) AS slot"
        )
        .groupBy("feature", "base_total", "now_total", "slot")
        .agg(
            *exprs(
                "struct(sum(base) AS base, sum(now) AS now) AS bin",
                "sum(value * base) AS base_sum",
                "sum(value * now) AS now_sum",
            )
        )
    )
    empty_last_bin = (
        f"array_repeat(struct(0L AS base, 0L AS now), int(max(slot) < {last_bin}))"
    )
    histograms = bins.groupBy("feature", "base_total", "now_total").agg(
        *exprs(
            "sum(base_sum) / base_total AS baseline_mean",
            "sum(now_sum) / now_total AS current_mean",
            f"sort_array(concat(collect_list(bin), {empty_last_bin})) AS bins",
        )
    )
    bin_psi = psi_term(
        smoothed_proportion("bin.now", "now_total", "size(bins)"),
        smoothed_proportion("bin.base", "base_total", "size(bins)"),
    )
    return histograms.selectExpr(
        "feature",
        "baseline_mean",
        "current_mean",
        "size(bins) AS n_bins",
        f"aggregate(bins, 0D, (psi, bin) -> psi + {bin_psi}) AS psi",
    )
