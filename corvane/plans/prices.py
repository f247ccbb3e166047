"""Batch jobs that label, validate, split and profile price bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions.custom import SqlRule, query_view, register_function
from corvane.functions.information import GAIN_DECIMALS, entropy
from corvane.functions.prices import (
    PRICE_FEATURES,
    TREND_RULE,
    is_valid_bar,
    rejection_reason,
    trend,
)
from corvane.operators.sampling import holdout_split
from corvane.operators.trees.binning import compute_cut_points
from corvane.operators.trees.splits import best_split, threshold_gains
from corvane.sources.csv_files import write_csv
from corvane.sources.price_files import read_labelled_bars
from corvane.sources.tables import read_table, write_table
from corvane.workspace import new_temp_path

BACKFILL_QUERY = """
    SELECT arrival_id, ticker, bar_date, open_price, close_price,
           trend(open_price, close_price) AS trend
    FROM bars
"""


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with finite open and close prices, and add the ``trend`` label."""
    return bars.filter(is_valid_bar()).withColumn("trend", trend())


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def bar_trend_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = BACKFILL_QUERY,
    rule: Callable | SqlRule = TREND_RULE,
    return_type: str = "int",
) -> DataFrame:
    """Backfill labels by running SQL on the ``bars`` view, registering ``rule`` as ``trend``."""
    register_function(spark, "trend", rule, return_type)
    return query_view(_read_bars(spark, data_dir), "bars", query)


def labelled_bars_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labelled bars as headerless CSV, matching the feed, and reload by column position."""
    output = output or new_temp_path(spark, "labelled-bars")
    labelled = (
        _read_bars(spark, data_dir)
        .drop("arrival_id", "delivery_no")
        .withColumn("trend", trend())
    )
    write_csv(labelled, output, header=False)
    has_newline = F.concat_ws("", "bar_date", "ticker").rlike(r"[\r\n]")
    return read_labelled_bars(
        spark, output, multi_line=not labelled.filter(has_newline).isEmpty()
    )


def price_bars_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Write bars that are valid for tree models, and quarantine the rest in full with a reason."""
    bars = _read_bars(spark, data_dir)
    valid = write_table(bars.filter(is_valid_bar()), output)
    with_reason = bars.withColumn("reason", rejection_reason())
    rejected = write_table(with_reason.filter(F.col("reason").isNotNull()), quarantine)
    written = valid.select(F.lit(1).alias("n")).union(rejected.select(F.lit(1)))
    if written.union(bars.select(F.lit(-1))).agg(F.sum("n")).first()[0]:
        raise RuntimeError(
            "The usable and the rejected bars do not add up to the input"
        )
    return rejected.select("arrival_id", "ticker", "bar_date", "reason")


def ticker_trend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's share of rising bars, majority class and root node entropy."""
    n_bars, n_rising = F.count("*"), F.sum("trend")
    labelled = (
        _read_bars(spark, data_dir).withColumn("trend", trend()).dropna(subset="trend")
    )
    return labelled.groupBy("ticker").agg(
        n_bars.alias("n_bars"),
        n_rising.alias("n_rising"),
        (n_rising / n_bars).alias("rising_share"),
        (2 * n_rising > n_bars).cast("int").alias("majority"),
        entropy([n_rising, n_bars - n_rising]).alias("entropy"),
    )


def bar_holdout_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 1
) -> DataFrame:
    """Assemble feature vectors from valid bars and randomly hold out an exact test fraction."""
    split_bars = holdout_split(
        filter_valid_bars(_read_bars(spark, data_dir)), ["arrival_id"], test_share, seed
    )
    return split_bars.select(
        "arrival_id", F.array(*PRICE_FEATURES).alias("features"), "trend", "split"
    )


def trend_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of every candidate threshold on the open and close prices."""
    gains = threshold_gains(
        filter_valid_bars(_read_bars(spark, data_dir)), PRICE_FEATURES, "trend"
    )
    return _round_gains(gains).drop("left_counts", "right_counts")


def _round_gains(gains: DataFrame) -> DataFrame:
    return gains.withColumn("gain", F.round("gain", GAIN_DECIMALS))


def trend_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the price threshold that best separates rising bars, and summarise each side."""
    split = best_split(
        filter_valid_bars(_read_bars(spark, data_dir)), PRICE_FEATURES, "trend"
    )
    sides = _round_gains(split).selectExpr(
        "*",
        """stack(2, 'left', n_left, left_counts[1], 'right', n_right, right_counts[1])
           AS (side, n_bars, n_rising)""",
    )
    return sides.select("side", "feature", "threshold", "gain", "n_bars", "n_rising")


def price_cut_points_approx(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries per price column, as split candidates.

    Each cut point is an observed price with a rank error of at most 0.02% of the bar count.
    """
    cut_points = compute_cut_points(
        filter_valid_bars(_read_bars(spark, data_dir)), PRICE_FEATURES, bins
    )
    return cut_points.withColumnRenamed("n_rows", "n_bars")
