"""Independent DuckDB reference queries that the tests use to verify the tweet jobs."""

TWEETS_WITH_TEXT = (
    "SELECT tweet_id, text, airline_sentiment FROM tweets WHERE text IS NOT NULL"
)

_LABELLED = f"""
labelled AS ({TWEETS_WITH_TEXT} AND airline_sentiment IS NOT NULL),
classes AS (SELECT airline_sentiment, count(*) AS n FROM labelled GROUP BY 1)"""

SENTIMENT_LABEL_INDEX = f"""
WITH {_LABELLED}
SELECT airline_sentiment,
       (row_number() OVER (ORDER BY n DESC, airline_sentiment) - 1)::INT AS label,
       n, n / sum(n) OVER () AS share
FROM classes
"""

AIRLINE_SENTIMENT_PROFILE = """
WITH counted AS (
    SELECT *, count(airline_sentiment) OVER (PARTITION BY airline, airline_sentiment) AS votes
    FROM tweets
)
SELECT airline, count(*) AS n_rows, count(airline_sentiment) AS n_labelled,
       count(DISTINCT airline_sentiment) AS n_classes,
       first(airline_sentiment ORDER BY votes DESC, airline_sentiment) AS majority,
       CASE WHEN n_labelled > 0 THEN entropy(airline_sentiment) END AS entropy
FROM counted GROUP BY airline
"""

SENTIMENT_TERM_GAINS = rf"""
WITH {_LABELLED},
held AS (
    SELECT term, airline_sentiment, count(*) AS holders
    FROM (SELECT airline_sentiment,
                 unnest(list_distinct(regexp_extract_all(lower(text), '[^\s\v]+'))) AS term
          FROM labelled)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2
),
cells AS (
    SELECT term, airline_sentiment, n, coalesce(holders, 0) AS inside, n - inside AS outside
    FROM (SELECT DISTINCT term FROM held) JOIN classes ON true
    LEFT JOIN held USING (term, airline_sentiment)
),
bits AS (
    SELECT *, n * log2(sum(n) OVER w / n)
              - coalesce(inside * log2(sum(inside) OVER w / nullif(inside, 0)), 0)
              - coalesce(outside * log2(sum(outside) OVER w / nullif(outside, 0)), 0) AS saved
    FROM cells WINDOW w AS (PARTITION BY term)
)
SELECT term, sum(inside)::BIGINT AS n_tweets, abs(round(sum(saved) / sum(n), 9)) AS gain,
       first(airline_sentiment ORDER BY inside DESC, airline_sentiment) AS majority
FROM bits GROUP BY term
"""

TWEET_ENTITY_SENTIMENT = rf"""
WITH {_LABELLED},
found AS (
    SELECT airline_sentiment, unnest(list_distinct(
               regexp_extract_all(text, '\p{{Lu}}\p{{Ll}}+( \p{{Lu}}\p{{Ll}}+)+')
           )) AS entity
    FROM labelled
)
SELECT entity, airline_sentiment, count(*) AS n_tweets,
       count(*) / sum(count(*)) OVER (PARTITION BY entity) AS share
FROM found GROUP BY entity, airline_sentiment
"""
