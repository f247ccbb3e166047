"""Column expressions for labelling and validating price bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corvane.functions.custom import SqlRule

PRICE_FEATURES = ("open_price", "close_price")

# Shared by the DataFrame and SQL APIs. NaN needs its own case: Spark orders it above all numbers.
TREND_RULE = SqlRule(
    parameters="open_price DOUBLE, close_price DOUBLE",
    body="""
        CASE WHEN open_price IS NULL OR close_price IS NULL THEN NULL
             WHEN isnan(open_price) OR isnan(close_price) THEN 0
             WHEN close_price > open_price THEN 1
             ELSE 0 END
    """,
)


def trend() -> Column:
    """Return 1 if the bar closed above its open, 0 if not, and null if either price is null."""
    return F.expr(TREND_RULE.body)


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(F.col(column)) < float("inf")


def is_valid_bar() -> Column:
    """Check that both prices are finite, as decision tree training and scoring require.

    Returns false or null for an invalid bar.
    """
    return is_finite("open_price") & is_finite("close_price")


def rejection_reason() -> Column:
    """Return the reason a bar is invalid, or null if it is valid."""
    has_missing_price = F.col("open_price").isNull() | F.col("close_price").isNull()
    return F.when(has_missing_price, "missing_price").when(
        ~is_valid_bar(), "not_finite"
    )


def is_iso_date(column: str) -> Column:
    """Check that a string is a valid date in strict yyyy-MM-dd format."""
    text = F.col(column)
    return (
        text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z") & text.try_cast("date").isNotNull()
    )
