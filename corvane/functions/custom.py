"""Helpers for using Python and SQL user-defined functions in DataFrames and Spark SQL."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SqlRule:
    """A SQL UDF definition that Spark inlines, such as ``SqlRule("x DOUBLE", "x * 2")``."""

    parameters: str
    body: str


def make_arrow_udf(
    func: Callable, return_type: str = "string"
) -> Callable[..., Column]:
    """Wrap a Python function as a UDF that serialises rows in Arrow batches."""
    return F.udf(func, return_type, useArrow=True)


def register_function(
    spark: SparkSession,
    name: str,
    func: Callable | SqlRule,
    return_type: str = "string",
) -> None:
    """Register a Python function or `SqlRule` as a named UDF for batch and streaming SQL."""
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid function name")
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    if isinstance(func, SqlRule):
        spark.sql(
            f"CREATE TEMPORARY FUNCTION {name}({func.parameters}) "
            f"RETURNS {return_type} RETURN {func.body}"
        )
    else:
        spark.udf.register(name, make_arrow_udf(func, return_type))


def query_view(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register a batch or streaming DataFrame as a temporary view and run a SQL query on it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query)
