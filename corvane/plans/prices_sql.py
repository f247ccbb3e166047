"""Independent DuckDB SQL reference queries for testing the price jobs."""

BARS_WITH_TREND = """
SELECT *, CASE WHEN isnan(close_price - open_price) THEN 0 ELSE (close_price > open_price)::INT END
          AS trend
FROM price_bars
"""

LABELLED_BARS = f"SELECT * EXCLUDE (arrival_id, delivery_no) FROM ({BARS_WITH_TREND})"

BACKFILLED_TRENDS = f"""
SELECT arrival_id, ticker, bar_date, open_price, close_price, trend FROM ({BARS_WITH_TREND})
"""

REJECTED_BARS = """
SELECT arrival_id, ticker, bar_date,
       CASE WHEN open_price IS NULL OR close_price IS NULL THEN 'missing_price'
            WHEN NOT (isfinite(open_price) AND isfinite(close_price)) THEN 'not_finite'
       END AS reason
FROM price_bars WHERE reason IS NOT NULL
"""


def _entropy(n_rising: str, n: str) -> str:
    p = f"({n_rising} / {n})"
    return (
        f"if({n_rising} IN (0, {n}), 0, -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}))"
    )


TICKER_TREND_PROFILE = f"""
WITH counts AS (
    SELECT ticker, count(*) AS n_bars, sum(trend)::BIGINT AS n_rising
    FROM ({BARS_WITH_TREND}) WHERE trend IS NOT NULL GROUP BY ticker
)
SELECT *, n_rising / n_bars AS rising_share, (n_rising > n_bars / 2)::INT AS majority,
       {_entropy("n_rising", "n_bars")} AS entropy
FROM counts
"""

_GAINS = f"""
usable AS (FROM ({BARS_WITH_TREND}) WHERE isfinite(open_price) AND isfinite(close_price)),
prices AS (
    SELECT 'open_price' AS feature, open_price AS threshold, trend FROM usable
    UNION ALL SELECT 'close_price', close_price, trend FROM usable
),
sides AS (
    SELECT DISTINCT feature, threshold,
           count(*) OVER whole AS n, sum(trend) OVER whole AS rising,
           count(*) OVER so_far AS n_left, sum(trend) OVER so_far AS rising_left,
           n - n_left AS n_right, rising - rising_left AS rising_right
    FROM prices
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY threshold)
),
gains AS (
    SELECT *, {_entropy("rising", "n")}
              - n_left / n * {_entropy("rising_left", "n_left")}
              - n_right / n * {_entropy("rising_right", "n_right")} AS gain
    FROM sides
)"""

TREND_SPLIT_GAINS = f"""
WITH {_GAINS} SELECT feature, threshold, n_left, n_right, abs(round(gain, 9)) AS gain FROM gains
"""

TREND_BEST_SPLIT = f"""
WITH {_GAINS},
best AS (
    FROM gains WHERE n_right > 0 QUALIFY gain >= max(gain) OVER () - 1e-12
    ORDER BY feature <> 'open_price', threshold LIMIT 1
)
SELECT unnest(['left', 'right']) AS side, feature, threshold, abs(round(gain, 9)) AS gain,
       unnest([n_left, n_right]) AS n_bars, unnest([rising_left, rising_right])::BIGINT AS n_rising
FROM best
"""
