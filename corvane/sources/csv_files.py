"""CSV readers and writers sharing a dialect that round-trips free text losslessly.

Quotes are escaped by doubling, backslashes and surrounding whitespace are preserved, an empty
field is null, and a quoted empty field is the empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Without charToEscapeQuoteEscaping, the parser drops NUL characters next to quotes.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

WRITE_OPTIONS = {
    **_QUOTE_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Spark also reads "" as null unless nullValue is set, so use a sentinel that no file contains.
_NULL_MARKER = f"null-{uuid.uuid4().hex}"


def read_options(
    header: bool, multi_line: bool = True, line_sep: str | None = None
) -> dict[str, object]:
    """Build the CSV reader options for this dialect.

    ``multi_line`` allows line breaks in quoted fields but makes files non-splittable, so large
    inputs should span many files. Records then end with ``line_sep``, by default LF. For files with
    a header the parser auto-detects the default, but may then normalize a quoted CRLF to LF.
    """
    options = {
        **_QUOTE_OPTIONS,
        "nullValue": _NULL_MARKER,
        "header": header,
        "multiLine": multi_line,
    }
    if multi_line and (line_sep or not header):
        options["lineSep"] = line_sep or "\n"
    return options


def detect_line_separator(spark: SparkSession, location: str) -> str:
    """Detect the line separator (LF or CRLF) from the first line at ``location``."""
    first_row = spark.read.text(location, lineSep="\n").first()
    return "\r\n" if first_row and first_row.value.endswith("\r") else "\n"


def read_csv_with_header(
    spark: SparkSession,
    location: str,
    multi_line: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files with all columns as strings, failing on mismatched headers.

    With ``multi_line``, all records must use the same separator: ``line_sep`` if given, otherwise
    the one detected from the first line.
    """
    if multi_line:
        line_sep = line_sep or detect_line_separator(spark, location)
    return spark.read.csv(
        location, enforceSchema=False, **read_options(True, multi_line, line_sep)
    )


def read_csv_by_position(
    spark: SparkSession, location: str, schema: str, multi_line: bool = True
) -> DataFrame:
    """Read headerless CSV files, applying ``schema`` by position. Invalid casts fail the job."""
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"`{field.name}` string" for field in fields)
    raw_df = spark.read.csv(location, string_schema, **read_options(False, multi_line))
    return raw_df.select(*map(_cast_or_raise, fields))


def _cast_or_raise(field: StructField) -> Column:
    name = field.name
    data_type = field.dataType.simpleString()
    raw_col = F.col(name)
    if data_type == "string":
        return raw_col
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} is not of type {data_type}: "), raw_col)
    )
    return F.when(
        raw_col.isNotNull(), F.coalesce(raw_col.try_cast(data_type), cast_error)
    ).alias(name)


def write_csv(df: DataFrame, location: str, header: bool = True) -> None:
    """Write a CSV directory, overwriting any existing output."""
    df.write.options(**WRITE_OPTIONS).csv(location, mode="overwrite", header=header)


def write_report(report: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with a small report as one CSV file with a header and read it back."""
    write_csv(report.coalesce(1).sortWithinPartitions(report.columns[0]), location)
    return report.sparkSession.read.csv(
        location, report.schema, **read_options(header=True)
    )


def file_manifest(
    scan: DataFrame, *partition_cols: str, **metrics: Column
) -> DataFrame:
    """Return ``file_name``, ``size_bytes``, ``n_rows`` and any extra metrics per file with records.

    A scan of streaming output reads only committed files, so files from failed batches are omitted.
    """
    by_file = scan.groupBy(
        *partition_cols,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return by_file.agg(F.count("*").alias("n_rows"), *agg_exprs)
