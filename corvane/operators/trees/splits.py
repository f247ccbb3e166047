"""Information gain of every candidate split threshold in a dataset, as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.functions.information import GAIN_TOLERANCE, information_gain, total
from corvane.operators.ordering import add_running_totals
from corvane.workspace import Stored


def threshold_gains(
    examples: DataFrame, features: Sequence[str], label_col: str, n_classes: int = 2
) -> DataFrame:
    """Compute the information gain of splitting at each distinct feature value.

    Returns (feature, threshold, n_left, n_right, gain, left_counts, right_counts). Labels must be
    zero-based class indices. The two arrays hold each child's row counts per class.
    """
    class_cols = [f"class_{i}" for i in range(n_classes)]
    grouped = examples.unpivot(
        label_col, list(features), "feature", "threshold"
    ).groupBy("feature", "threshold")
    count_exprs = [
        F.count_if(F.col(label_col) == i).alias(name)
        for i, name in enumerate(class_cols)
    ]
    counts = Stored(grouped.agg(*count_exprs), "values")
    cumulative = add_running_totals(
        counts.frame, ["feature"], ["threshold"], class_cols, counts.rows
    )
    parent = [F.col(f"{name}_total") for name in class_cols]
    left = [F.col(f"{name}_before") + F.col(name) for name in class_cols]
    right = [
        parent_count - left_count for parent_count, left_count in zip(parent, left)
    ]
    return cumulative.select(
        "feature",
        "threshold",
        total(left).alias("n_left"),
        total(right).alias("n_right"),
        information_gain(left, parent).alias("gain"),
        F.array(*left).alias("left_counts"),
        F.array(*right).alias("right_counts"),
    )


def best_split(
    examples: DataFrame, features: Sequence[str], label_col: str, n_classes: int = 2
) -> DataFrame:
    """Return the `threshold_gains` row a tree would split on, or no rows if no split exists."""
    gains = threshold_gains(examples, features, label_col, n_classes).filter(
        F.col("n_right") > 0
    )
    candidates = Stored(gains, "gains", best=F.coalesce(F.max("gain"), F.lit(0.0)))
    tied = candidates.frame.filter(F.col("gain") >= candidates["best"] - GAIN_TOLERANCE)
    feature_position = F.array_position(F.lit(list(features)), F.col("feature"))
    return tied.orderBy(feature_position, "threshold").limit(1)
