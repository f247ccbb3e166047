"""Independent DuckDB SQL reference queries for testing the rating jobs."""

_RATED = """
rated AS (
    SELECT airline_sentiment AS actual, first_rating AS predicted
    FROM tweets WHERE actual IS NOT NULL AND predicted IS NOT NULL
),
classes AS (SELECT actual AS sentiment FROM rated UNION SELECT predicted FROM rated)"""

RATING_CONFUSION_COUNTS = f"""
WITH {_RATED},
pairs AS (
    SELECT sentiment AS actual, unnest((SELECT list(sentiment) FROM classes)) AS predicted
    FROM classes
)
SELECT actual, predicted, count(rated.actual) AS n
FROM pairs LEFT JOIN rated USING (actual, predicted) GROUP BY 1, 2
"""

RATING_CONFUSION_EXPORT = f"""
WITH {_RATED}
SELECT sentiment AS actual,
       count(*) FILTER (predicted = 'negative') AS negative,
       count(*) FILTER (predicted = 'neutral') AS neutral,
       count(*) FILTER (predicted = 'positive') AS positive,
       count(*) FILTER (predicted NOT IN ('negative', 'neutral', 'positive')) AS other
FROM classes LEFT JOIN rated ON rated.actual = sentiment GROUP BY sentiment
"""

RATING_CLASS_SCORES = f"""
WITH {_RATED},
counts AS (
    SELECT sentiment,
           count(*) FILTER (actual = sentiment) AS n_actual,
           count(*) FILTER (predicted = sentiment) AS n_predicted,
           count(*) FILTER (actual = predicted) AS n_correct
    FROM classes JOIN rated ON sentiment IN (actual, predicted) GROUP BY sentiment
)
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
       coalesce(n_correct / nullif(n_actual, 0), 0) AS recall,
       2 * n_correct / (n_actual + n_predicted) AS f1
FROM counts
"""

RATING_OVERALL_SCORES = f"""
SELECT coalesce(sum(n_actual), 0)::BIGINT AS n, coalesce(sum(n_correct), 0)::BIGINT AS n_correct,
       sum(n_correct) / sum(n_actual) AS accuracy, sum(f1 * n_actual) / sum(n_actual) AS weighted_f1
FROM ({RATING_CLASS_SCORES})
"""
