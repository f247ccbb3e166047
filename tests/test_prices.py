import math

import pytest

from corvane.functions.custom import register_function
from corvane.plans import prices, prices_sql
from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_sorted_rows,
    run_sql,
    load_valid_bars,
)


def test_python_udf_is_callable_in_sql_and_distinguishes_null_from_nan(spark, odd_dir):
    def compute_trend(open_price, close_price):
        return (
            None
            if open_price is None or close_price is None
            else int(close_price > open_price)
        )

    expected = run_sql(prices_sql.BACKFILLED_TRENDS, odd_dir)
    assert_same_rows(prices.bar_trend_sql(spark, odd_dir, rule=compute_trend), expected)
    assert "EvalPython" not in get_physical_plan(prices.bar_trend_sql(spark, odd_dir))


def test_custom_query_runs_on_bars_view(spark, odd_dir):
    query = "SELECT sum(trend(open_price, close_price)) FROM bars WHERE ticker = 'X'"
    assert get_sorted_rows(prices.bar_trend_sql(spark, odd_dir, query)) == [(3,)]


def test_register_function_rejects_invalid_name(spark):
    with pytest.raises(ValueError, match="function name"):
        register_function(spark, "two words", len)


def test_every_bar_is_written_to_valid_or_quarantine_output(spark, odd_dir, tmp_path):
    output_paths = str(tmp_path / "usable"), str(tmp_path / "quarantine")
    prices.price_bars_quarantine(spark, odd_dir, *output_paths)
    valid_df, rejected_df = map(spark.read.parquet, output_paths)
    assert_same_rows(
        valid_df.union(rejected_df.drop("reason")), EDGE_CASE_ROWS["price_bars"]
    )


def test_holdout_contains_twenty_percent_of_valid_bars(spark, odd_dir):
    rows = sorted(prices.bar_holdout_split(spark, odd_dir).collect())
    bars = load_valid_bars(odd_dir)
    assert [(row.arrival_id, *row.features, row.trend) for row in rows] == [
        (bar.arrival_id, *bar.point) for bar in bars
    ]
    assert sum(row.split == "test" for row in rows) == math.ceil(len(bars) / 5)
