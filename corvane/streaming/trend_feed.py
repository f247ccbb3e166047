"""Streaming price feed: label each incoming bar as rising or not, and append it to a CSV sink."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from corvane.functions.custom import register_function
from corvane.functions.prices import TREND_RULE
from corvane.sources.csv_files import file_manifest, read_options
from corvane.sources.price_files import (
    LABELLED_FIELDS,
    labelled_bar_sink,
    read_labelled_bars,
    stream_price_files,
)
from corvane.sources.tables import stream_table, write_table
from corvane.streaming.runner import Target, run_stream


def label_price_files(
    spark: SparkSession,
    prices: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    interval: str | None = "5 seconds",
    follow: bool = False,
    multi_line: bool = False,
    crlf: bool = False,
) -> DataFrame:
    """Label each bar in a watched directory exactly once, and return all bars labelled so far.

    Restarting from the same checkpoint skips files already processed. Enable ``multi_line`` if
    fields contain line breaks; each file is then read by a single task. Also set ``crlf`` if the
    records end in CRLF; otherwise a CRLF inside a field is read as LF.
    """
    line_sep = "\r\n" if crlf else None
    bars = _with_trend(
        stream_price_files(spark, prices, files_per_batch, multi_line, line_sep)
    )
    run_stream(
        labelled_bar_sink(bars, output), Target(output, checkpoint, interval, follow)
    )
    return read_labelled_bars(spark, output, multi_line)


def label_available_files(
    spark: SparkSession,
    prices: str,
    output: str,
    checkpoint: str,
    n_before: int = 0,
    multi_line: bool = False,
) -> Row:
    """Label all available files, stop, and return output counts (n_added, n_total, n_rising).

    ``n_before`` is the total reported by the previous run.
    """
    bars = label_price_files(
        spark, prices, output, checkpoint, None, interval=None, multi_line=multi_line
    )
    n_total, n_rising = bars.agg(F.count("*"), _count_rising()).first()
    return Row(n_added=n_total - n_before, n_total=n_total, n_rising=n_rising)


def trend_sink_manifest(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Stream labelled bars to CSV partitioned by delivery, and return totals per partition.

    A file manifest with each file's size and row counts is written to ``manifest``.
    """
    target = target or Target.fresh(spark)
    bars = _with_trend(stream_table(spark, data_dir, "price_bars").drop("arrival_id"))
    run_stream(
        labelled_bar_sink(bars, target.output).partitionBy("delivery_no"), target
    )
    schema = f"{LABELLED_FIELDS}, delivery_no int"
    output_df = spark.read.csv(target.output, schema, **read_options(header=False))
    manifest_df = file_manifest(output_df, "delivery_no", n_rising=_count_rising())
    return (
        write_table(manifest_df, manifest)
        .groupBy("delivery_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_rising").alias("n_rising"),
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def _with_trend(bars: DataFrame) -> DataFrame:
    spark = bars.sparkSession
    register_function(spark, "bar_trend", TREND_RULE, "int")
    return spark.sql(
        "SELECT *, bar_trend(open_price, close_price) AS trend FROM {bars}", bars=bars
    )


def _count_rising() -> Column:
    return F.count_if(F.col("trend") == 1)
