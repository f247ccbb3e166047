"""Streaming jobs over price bars, including late, corrected and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions.prices import PRICE_FEATURES, is_iso_date, is_valid_bar, trend
from corvane.operators.ordering import latest_per_key
from corvane.operators.trees.scoring import TreeScorer
from corvane.plans.prices import filter_valid_bars
from corvane.plans.trees import store_trend_tree
from corvane.sources.tables import read_table, stream_table
from corvane.streaming.runner import Target
from corvane.streaming.sinks import (
    BatchTable,
    stream_to_table,
    stream_aggregate_to_table,
    get_or_create_artifact,
)

_LATEST_BARS_SCHEMA = (
    "ticker string, bar_date string, arrival_id long, open_price double, high_price double, "
    "low_price double, close_price double, volume double, trend int"
)


def latest_bars_table(location: str) -> BatchTable:
    """Return the output table of `stream_latest_bars`, safe to read while the stream runs."""
    return BatchTable(location, _LATEST_BARS_SCHEMA, _deduplicate_bars)


def _deduplicate_bars(bars: DataFrame) -> DataFrame:
    return latest_per_key(bars, ["ticker", "bar_date"], "arrival_id")


def stream_latest_bars(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Upsert labelled bars by ticker and date, keeping the row with the highest ``arrival_id``."""
    target = target or Target.fresh(spark)
    bars = stream_table(spark, data_dir, "price_bars").dropna(
        subset=["ticker", "bar_date"]
    )
    labelled_bars = bars.drop("delivery_no").withColumn("trend", trend())
    return stream_to_table(
        labelled_bars, latest_bars_table(target.output), target, _deduplicate_bars
    )


def stream_monthly_trends(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain counts of rising bars per ticker and month. Invalid dates get a null month."""
    month = F.when(is_iso_date("bar_date"), F.substring("bar_date", 1, 7)).alias(
        "bar_month"
    )
    n_labelled = F.count(trend())
    n_rising = F.count_if(trend() == 1)
    counts = (
        stream_table(spark, data_dir, "price_bars")
        .groupBy("ticker", month)
        .agg(
            F.count("*").alias("n_bars"),
            n_labelled.alias("n_labelled"),
            n_rising.alias("n_rising"),
            F.try_divide(n_rising, n_labelled).alias("rising_share"),
        )
    )
    return stream_aggregate_to_table(
        counts, ["ticker", "bar_month"], target or Target.fresh(spark)
    )


def stream_tree_scoring(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Score incoming bars with a saved ``tree``, by default one fitted on the first delivery."""
    target = target or Target.fresh(spark)

    def fit_initial_tree(location: str) -> None:
        bars = read_table(spark, data_dir, "price_bars")
        first_delivery = bars.filter(
            F.col("delivery_no") == bars.agg(F.min("delivery_no")).scalar()
        )
        store_trend_tree(filter_valid_bars(first_delivery), location)

    nodes = spark.read.parquet(
        tree or get_or_create_artifact(spark, target, "tree", fit_initial_tree)
    )
    scorer = TreeScorer(nodes, PRICE_FEATURES)

    def score_batch(bars: DataFrame) -> DataFrame:
        actual = F.when(is_valid_bar(), trend()).alias("trend")
        return scorer.predict(bars).select("arrival_id", actual, "prediction")

    table = BatchTable(target.output, "arrival_id long, trend int, prediction int")
    bar_stream = stream_table(spark, data_dir, "price_bars").select(
        "arrival_id", *PRICE_FEATURES
    )
    return stream_to_table(bar_stream, table, target, score_batch)
