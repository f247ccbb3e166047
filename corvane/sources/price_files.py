"""Readers and writers for the price feed's raw and labelled CSV files.

Large files are split across tasks unless ``multi_line`` is enabled to allow line breaks in fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from corvane.sources.csv_files import (
    WRITE_OPTIONS,
    read_csv_by_position,
    read_options,
    detect_line_separator,
)
from corvane.sources.tables import PRICE_FIELDS, file_stream

LABELLED_FIELDS = f"{PRICE_FIELDS}, trend int"


def stream_price_files(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = 1,
    multi_line: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream a directory of price files with headers. ``files_per_batch=None`` means no limit."""
    reader = file_stream(spark, PRICE_FIELDS).options(
        **read_options(True, multi_line, line_sep)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(location)


def read_deliveries(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """The headed price files of a folder that has a subfolder ``delivery_no=<n>`` per delivery."""
    schema = f"{PRICE_FIELDS}, delivery_no int"
    line_sep = detect_line_separator(spark, location) if multi_line else None
    return spark.read.csv(location, schema, **read_options(True, multi_line, line_sep))


def labelled_bar_sink(bars: DataFrame, location: str) -> DataStreamWriter:
    """Build an append-mode headerless CSV sink. Its commit log hides files from failed batches."""
    writer = bars.writeStream.format("csv").outputMode("append")
    return writer.options(**WRITE_OPTIONS, path=location)


def read_labelled_bars(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Read a directory of headerless labelled bar files, applying the schema by position."""
    return read_csv_by_position(spark, location, LABELLED_FIELDS, multi_line)
