"""Jobs that fit and evaluate entropy-based decision trees on the open and close prices of bars.

A bar's trend is derived from those two prices, so accuracy measures how well a tree approximates
the open = close boundary, not forecasting skill. `next_bar_trend_forecast` tests the latter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvane.functions.prices import PRICE_FEATURES, is_iso_date, is_valid_bar, trend
from corvane.operators.ordering import add_running_totals, top_k
from corvane.operators.sampling import holdout_split, add_duplicate_index
from corvane.operators.trees.binning import bin_features
from corvane.operators.trees.fitting import (
    MAX_DEPTH,
    sum_class_counts,
    fit_tree,
    grow_trees,
    evaluate_trees,
)
from corvane.operators.trees.scoring import TreeScorer
from corvane.plans.prices import filter_valid_bars
from corvane.sources.price_files import read_deliveries
from corvane.sources.tables import read_table, write_table
from corvane.streaming.trend_feed import label_price_files
from corvane.workspace import Stored, cleaned_up, new_temp_path


def store_trend_tree(
    bars: DataFrame,
    location: str | None,
    max_depth: int = MAX_DEPTH,
    label_col: str = "trend",
    min_samples_split: int = 2,
) -> DataFrame:
    """Fit a tree on valid bars and write its nodes, overwriting any existing tree."""
    tree_params = {"max_depth": max_depth, "min_samples_split": min_samples_split}
    nodes = fit_tree(bars, PRICE_FEATURES, label_col, **tree_params).select(
        "node_id",
        "depth",
        "feature",
        "threshold",
        "left_id",
        "right_id",
        sum_class_counts("counts").alias("n_bars"),
        F.col("counts")[1].alias("n_rising"),
        "prediction",
    )
    return write_table(nodes, location)


def _scored(nodes: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the tree's predictions to the bars, or return no rows if the tree is empty."""
    scorer = TreeScorer(nodes, PRICE_FEATURES)
    return scorer.predict(bars).filter(F.lit(not scorer.is_empty))


def train_trend_tree(
    spark: SparkSession,
    prices: str,
    labelled: str,
    checkpoint: str,
    new_tree: str | None = None,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
    min_samples_split: int = 2,
    multi_line: bool = False,
) -> DataFrame:
    """Label a directory of price files, then fit and evaluate a tree on an 80/20 train/test split.

    Returns every valid bar with its split and prediction, and the holdout's ``accuracy_pct``.
    """
    labelled_bars = label_price_files(
        spark, prices, labelled, checkpoint, None, interval=None, multi_line=multi_line
    )
    valid_bars = labelled_bars.filter(is_valid_bar()).select(
        "bar_date", "ticker", *PRICE_FEATURES, "trend"
    )
    is_test = F.col("split") == "test"
    predictions_path = new_temp_path(spark, "predictions")
    with cleaned_up(spark):
        bars = Stored(add_duplicate_index(valid_bars), "bars").frame
        split_df = holdout_split(bars, bars.columns, 0.2, seed).drop("copy_no")
        nodes = store_trend_tree(
            split_df.filter(~is_test),
            new_tree,
            max_depth,
            min_samples_split=min_samples_split,
        )
        predictions = (
            TreeScorer(nodes, PRICE_FEATURES).predict(split_df).drop("leaf_depth")
        )
        scored = write_table(predictions, predictions_path)
    (accuracy,) = scored.filter(is_test).agg(_accuracy_pct()).first()
    return scored.withColumn("accuracy_pct", F.lit(accuracy).cast("double"))


def _accuracy_pct() -> Column:
    return F.try_divide(
        100 * F.count_if(F.col("prediction") == F.col("trend")), F.count("trend")
    )


def score_price_files(
    spark: SparkSession, tree: str, prices: str, output: str, multi_line: bool = False
) -> DataFrame:
    """Score new deliveries with a saved tree (read-only) and return metrics per delivery.

    ``prices`` holds CSV files with headers, partitioned as ``delivery_no=<n>``. Every bar is
    written to ``output`` with its trend and prediction, both null for invalid bars. A missing
    tree fails the job, and a tree fitted on an empty dataset produces no rows.
    """
    nodes = spark.read.parquet(tree)
    bars = read_deliveries(spark, prices, multi_line)
    labelled_bars = bars.withColumn("trend", F.when(is_valid_bar(), trend()))
    scored = write_table(_scored(nodes, labelled_bars).drop("leaf_depth"), output)
    return scored.groupBy("delivery_no").agg(
        F.count("*").alias("n_bars"),
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_predicted_rising"),
        F.count_if(F.col("prediction") == F.col("trend")).alias("n_correct"),
        _accuracy_pct().alias("accuracy_pct"),
    )


def trend_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = MAX_DEPTH,
    min_samples_split: int = 2,
) -> DataFrame:
    """Fit an exact (unbinned) tree on all valid bars and write its node table for later scoring."""
    bars = filter_valid_bars(read_table(spark, data_dir, "price_bars"))
    return store_trend_tree(
        bars, output, max_depth, min_samples_split=min_samples_split
    )


def trend_tree_binned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bins: int = 32,
    max_depth: int = 30,
) -> DataFrame:
    """Fit and save a cheaper tree that splits only at price bin boundaries, using two scans."""
    bars = filter_valid_bars(read_table(spark, data_dir, "price_bars"))
    return store_trend_tree(bin_features(bars, PRICE_FEATURES, bins), output, max_depth)


def _is_latest_delivery(bars: DataFrame) -> Column:
    return F.col("delivery_no") == F.lit(bars.agg(F.max("delivery_no")).first()[0])


def trend_tree_predictions(
    spark: SparkSession, data_dir: str, new_tree: str | None = None
) -> DataFrame:
    """Fit and save a tree on all but the latest delivery, then score the latest one.

    Overwrites ``new_tree``; use `score_price_files` to apply an existing tree.
    """
    bars = read_table(spark, data_dir, "price_bars")
    valid_bars = filter_valid_bars(bars)
    is_latest = _is_latest_delivery(bars)
    scored = _scored(
        store_trend_tree(valid_bars.filter(~is_latest), new_tree),
        valid_bars.filter(is_latest),
    )
    return scored.select("arrival_id", "trend", "prediction", "leaf_depth")


def trend_tree_depth_tuning(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (5, 10, 20, 40, 80)
) -> DataFrame:
    """Tune the maximum depth by accuracy on the latest delivery, reusing one fit for all depths."""
    bars = read_table(spark, data_dir, "price_bars")
    trees = grow_trees(
        filter_valid_bars(bars),
        PRICE_FEATURES,
        "trend",
        held_out=_is_latest_delivery(bars),
        max_depth=max(depths),
    )
    scores = evaluate_trees(trees, depths).dropna()
    ranked = top_k(scores, [F.desc("test_accuracy"), "max_depth"], len(depths))
    return ranked.selectExpr(
        "max_depth", "n_nodes", "train_accuracy", "test_accuracy", "rank = 1 AS is_best"
    )


def ticker_trend_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tree per ticker and evaluate it on the latest 20% of that ticker's bars."""
    bars = read_table(spark, data_dir, "price_bars")
    valid_bars = filter_valid_bars(bars.filter(F.col("ticker").isNotNull())).select(
        "ticker", "arrival_id", *PRICE_FEATURES, "trend", F.lit(1).alias("bars")
    )
    with_totals = add_running_totals(
        valid_bars, ["ticker"], [F.desc("arrival_id")], ["bars"], bars.count()
    )
    trees = grow_trees(
        with_totals.filter(F.col("bars_total") >= 2),
        PRICE_FEATURES,
        "trend",
        group="ticker",
        held_out=5 * F.col("bars_before") < F.col("bars_total"),
    )
    return evaluate_trees(trees).selectExpr(
        "tree AS ticker",
        "n_train",
        "n_test",
        "n_nodes",
        "depth",
        "test_accuracy AS accuracy",
    )


def next_bar_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: str = "2022-08-01",
    max_depth: int = 5,
) -> DataFrame:
    """Predict whether each ticker's next bar rises, training only on bars before ``test_from``."""
    bars = filter_valid_bars(read_table(spark, data_dir, "price_bars"))
    daily_bars = (
        bars.filter(F.col("ticker").isNotNull() & is_iso_date("bar_date"))
        .groupBy("ticker", "bar_date")
        .agg(
            *[
                F.max_by(name, "arrival_id").alias(name)
                for name in (*PRICE_FEATURES, "trend")
            ]
        )
    )
    # After deduplicating to one bar per day, each window partition is bounded by the date range.
    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    lead_cols = {
        "next_date": F.lead("bar_date").over(ticker_window),
        "next_trend": F.lead("trend").over(ticker_window),
    }
    pairs = Stored(daily_bars.withColumns(lead_cols), "pairs").frame
    is_train = F.col("next_date") < test_from
    nodes = store_trend_tree(pairs.filter(is_train), None, max_depth, "next_trend")
    scored = _scored(nodes, pairs.filter(~is_train))
    return scored.select("ticker", "bar_date", *lead_cols, "prediction")
