"""DuckDB reference queries for testing the streaming tables once all input is processed."""

from corvane.plans.prices_sql import BARS_WITH_TREND
from corvane.plans.search_sql import INDEX_STEPS

LATEST_BARS = f"""
SELECT ticker, bar_date, arrival_id, open_price, high_price, low_price, close_price, volume, trend
FROM ({BARS_WITH_TREND}) WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY ticker, bar_date)
"""

MONTHLY_TRENDS = f"""
SELECT ticker,
       CASE WHEN length(bar_date) = 10 AND try_cast(bar_date AS DATE)::VARCHAR = bar_date
            THEN bar_date[1:7] END AS bar_month,
       count(*) AS n_bars, count(trend) AS n_labelled, count(*) FILTER (trend = 1) AS n_rising,
       n_rising / nullif(n_labelled, 0) AS rising_share
FROM ({BARS_WITH_TREND}) GROUP BY 1, 2
"""

DAILY_RATING_ACCURACY = """
SELECT airline, tweet_created::DATE AS tweet_day, count(*) AS n,
       count(*) FILTER (airline_sentiment = first_rating) AS n_correct, n_correct / n AS accuracy
FROM tweets WHERE airline_sentiment IS NOT NULL AND first_rating IS NOT NULL GROUP BY 1, 2
"""

CURRENT_MOVIE_INDEX = f"""
WITH docs AS (
    SELECT line_id, split_part(line, chr(9), 1) AS movie_id, split_part(line, chr(9), 2) AS text
    FROM plot_lines WHERE strpos(line, chr(9)) > 1
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
),
{INDEX_STEPS}
SELECT movie_id, term, tf, idf, tfidf FROM entries
"""
