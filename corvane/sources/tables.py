"""Schemas and I/O for Parquet tables, each a file or directory named ``<table>.parquet``."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from corvane import settings
from corvane.workspace import hadoop_path, new_temp_path

PRICE_FIELDS = (
    "bar_date string, open_price double, high_price double, low_price double, "
    "close_price double, volume double, ticker string"
)

SCHEMAS = {
    "book_lines": "book_id long, line_no long, line string",
    "known_names": "entity string, kind string",
    "entity_model": "feature string, o_weight int, b_weight int, i_weight int",
    "labelled_passages": "passage_id long, text string, mentions array<string>",
    "plot_lines": "line_id long, line string",
    "movie_lines": "line string",
    "search_lines": "query_id long, line string",
    "stop_words": "word string",
    "flight_segments": (
        "origin string, origin_city_name string, dest string, dest_city_name string, "
        "carrier string, report_year string, report_month string, "
        "flights string, passengers string, distance string"
    ),
    "tweets": (
        "tweet_id string, airline_sentiment string, first_rating string, airline string, "
        "text string, tweet_created timestamp_ntz"
    ),
    "price_bars": f"arrival_id long, delivery_no int, {PRICE_FIELDS}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists in ``data_dir``."""
    file_system, path = hadoop_path(spark, table_path(data_dir, name))
    return file_system.exists(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a stream reader that accepts late files; Spark's default ``maxFileAge`` is one week."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int | None = 64 << 30,
) -> DataFrame:
    """Read a table as a file stream that picks up new files added to its directory.

    ``bytes_per_batch`` limits the micro-batch size; None processes all available files at once.
    """
    reader = file_stream(spark, SCHEMAS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(re.sub(r"t\Z", "[t]", table_path(data_dir, name)))


def write_table(df: DataFrame, location: str | None) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back.

    If no location is given, write to a new temporary path in the shared directory.
    """
    spark = df.sparkSession
    location = location or new_temp_path(spark, "table")
    df.write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def local_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the sorted stop words, enforcing a size limit because plans and models embed them."""
    limit = settings.broadcast_rows(spark)
    rows = read_table(spark, data_dir, "stop_words").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} stop words; see {settings.BROADCAST_ROWS}")
    return sorted(row.word for row in rows)
