"""Quantile binning, which keeps tree fitting cheap regardless of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of a cut point is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def compute_cut_points(
    df: DataFrame, features: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Compute approximate quantile cut points in a single pass.

    Returns (feature, cut_no, cut_value, n_rows). Every cut point is an observed value.
    """
    quantiles = [i / n_bins for i in range(1, n_bins)]
    cuts = [
        F.percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
        for name in features
    ]
    summary = df.agg(F.count("*").alias("n_rows"), *cuts)
    return (
        summary.unpivot("n_rows", list(features), "feature", "cuts")
        .selectExpr("feature", "posexplode(cuts) AS (index, cut_value)", "n_rows")
        .selectExpr("feature", "index + 1 AS cut_no", "cut_value", "n_rows")
    )


def bin_features(df: DataFrame, features: Sequence[str], n_bins: int = 32) -> DataFrame:
    """Replace each feature value with the upper bound of its bin.

    An exact tree fitted on the result splits only at cut points, so it routes original and binned
    values identically. It is grown from at most ``n_bins ** len(features)`` weighted points.
    """
    cuts = {name: set() for name in features}
    for row in compute_cut_points(df, features, n_bins).collect():
        cuts[row.feature].add(row.cut_value)
    return df.withColumns(
        {name: _bin_upper_bound(name, sorted(cuts[name])) for name in features}
    )


def _bin_upper_bound(name: str, cuts: list[float]) -> Column:
    def build_search_sql(bounds: list[float]) -> str:
        if len(bounds) == 1:
            return f"double('{bounds[0]!r}')"
        lower = bounds[: len(bounds) // 2]
        upper = bounds[len(bounds) // 2 :]
        return f"if(`{name}` <= {build_search_sql(lower[-1:])}, {build_search_sql(lower)}, {build_search_sql(upper)})"

    return F.expr(
        build_search_sql([*cuts, math.nextafter(max(cuts, default=0.0), math.inf)])
    )
