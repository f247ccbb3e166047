"""Independent DuckDB SQL reference queries for testing the search jobs."""

_DOCS = """
docs AS (
    SELECT line_id, split_part(line, chr(9), 1) AS movie_id, split_part(line, chr(9), 2) AS text
    FROM plot_lines
)"""

# Expects docs(line_id, movie_id, text).
INDEX_STEPS = r"""
split AS (SELECT *, string_split_regex(lower(text), '[,\s\v]') AS pieces FROM docs),
occurrences AS (
    FROM (SELECT line_id, movie_id, generate_subscripts(pieces, 1) AS piece, unnest(pieces) AS term
          FROM split)
    WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words)
),
postings AS (SELECT line_id, movie_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
terms AS (
    SELECT term, sum(tf)::BIGINT AS n, count(*) AS df,
           log10((SELECT count(*) FROM docs) / count(*)) AS idf
    FROM postings GROUP BY term
),
entries AS (SELECT *, tf * idf AS tfidf FROM postings JOIN terms USING (term))"""

_INDEX = f"{_DOCS}, {INDEX_STEPS}"

_QUERIES = r"""
queries AS (
    SELECT query_id, line AS query, regexp_extract_all(line, '[^\s\v]+') AS words FROM search_lines
)"""

_TITLES = """
titles AS (
    SELECT split_part(line, chr(9), 1) AS movie_id,
           min(nullif(split_part(line, chr(9), 3), '')) AS title
    FROM movie_lines WHERE movie_id <> '' GROUP BY 1
)"""

_COSINE = rf"""{_DOCS}, {_QUERIES},
doc_terms AS (
    SELECT line_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS term FROM docs
),
query_terms AS (
    SELECT query_id, unnest(regexp_extract_all(lower(query), '[\pL\pN_]{{2,}}')) AS term
    FROM queries
),
terms AS (
    SELECT term, ln((1 + (SELECT count(*) FROM docs)) / (1 + count(DISTINCT line_id))) + 1 AS idf
    FROM doc_terms GROUP BY term
),
doc_vectors AS (
    SELECT line_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY line_id)) AS weight
    FROM (SELECT line_id, term, count(*) * min(idf) AS raw
          FROM doc_terms JOIN terms USING (term) GROUP BY 1, 2)
),
query_vectors AS (
    SELECT query_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY query_id)) AS weight
    FROM (SELECT query_id, term, count(*) * min(idf) AS raw
          FROM query_terms JOIN terms USING (term) GROUP BY 1, 2)
),
scores AS (
    SELECT query_id, line_id, sum(q.weight * d.weight) AS score
    FROM query_vectors q JOIN doc_vectors d USING (term) GROUP BY 1, 2
),
hits AS (
    SELECT *,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, line_id) AS rank
    FROM scores QUALIFY rank <= 10
),
phrases AS (FROM queries WHERE len(words) > 1)"""

MOVIE_TERM_SEARCH = f"""
WITH {_INDEX}, {_QUERIES}, {_TITLES}
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(tfidf, 6) DESC, line_id) AS rank,
       query, line_id, movie_id, title, tfidf AS score
FROM queries JOIN entries ON term = lower(words[1]) LEFT JOIN titles USING (movie_id)
WHERE len(words) = 1 QUALIFY rank <= 10
"""

MOVIE_COSINE_SEARCH = f"""
WITH {_COSINE}, {_TITLES}
SELECT query_id, rank, query, line_id, movie_id, title, score
FROM hits JOIN phrases USING (query_id) JOIN docs USING (line_id) LEFT JOIN titles USING (movie_id)
"""

COSINE_HITS_OF_ALL_QUERIES = (
    f"WITH {_COSINE} SELECT query_id, rank, line_id, score FROM hits"
)

TERM_SPOT_LOOKUP = f"""
WITH {_INDEX}
SELECT row_number() OVER (ORDER BY round(tfidf, 6) DESC, line_id) AS rank,
       term, line_id, tf, idf, tfidf
FROM entries WHERE term = 'action' QUALIFY rank <= 10
"""

UNANSWERED_QUERIES = rf"""
WITH {_QUERIES}
SELECT query_id, query AS line,
       CASE WHEN len(words) = 0 THEN 'blank'
            WHEN len(words) = 1 AND lower(words[1]) IN (FROM stop_words) THEN 'stop_word'
            WHEN len(words) > 1 AND NOT regexp_matches(query, '[\pL\pN_]{{2}}') THEN 'no_terms'
            ELSE 'unknown_terms' END AS reason
FROM queries
ANTI JOIN ({MOVIE_TERM_SEARCH}) by_term USING (query_id)
ANTI JOIN ({MOVIE_COSINE_SEARCH}) by_cosine USING (query_id)
"""

SEARCH_LINES_SLICE = """
SELECT row_number() OVER (ORDER BY query_id) - 1 AS pos, query_id, line
FROM search_lines QUALIFY pos BETWEEN 5 AND 9
"""

SUMMARY_TOKEN_STRINGS = f"""
WITH {_INDEX}
SELECT line_id, coalesce(string_agg(term, ',' ORDER BY piece), '') AS tokens,
       count(term) AS n_tokens
FROM docs LEFT JOIN occurrences USING (line_id) GROUP BY line_id
"""

SUMMARY_TERM_POSITIONS = f"""
WITH {_INDEX}
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY piece) - 1 AS pos, term
FROM occurrences
"""

TERM_STATISTICS = f"WITH {_INDEX} SELECT term, n, df, idf FROM terms"

TFIDF_INDEX = f"WITH {_INDEX} SELECT line_id, term, tf, idf, tfidf FROM entries"

SUMMARY_KEYWORDS = f"""
WITH {_INDEX}
SELECT line_id,
       row_number() OVER (PARTITION BY line_id ORDER BY round(tfidf, 6) DESC, term) AS rank,
       term, tfidf
FROM entries QUALIFY rank <= 10
"""

TFIDF_UNIT_VECTORS = f"WITH {_COSINE} SELECT line_id, term, weight FROM doc_vectors"

QUERY_UNIT_VECTORS = f"""
WITH {_COSINE} SELECT query_id, term, weight FROM query_vectors JOIN phrases USING (query_id)
"""

QUERY_DOCUMENT_SCORES = f"""
WITH {_COSINE} SELECT query_id, line_id, score FROM scores JOIN phrases USING (query_id)
"""

ALL_SIMILAR_SUMMARIES = f"""
WITH {_COSINE},
pairs AS (
    SELECT a.line_id, b.line_id AS neighbour_line_id, sum(a.weight * b.weight) AS score
    FROM doc_vectors a JOIN doc_vectors b USING (term)
    WHERE a.line_id <> b.line_id GROUP BY 1, 2 HAVING round(score, 12) >= 0.5
)
SELECT *, row_number() OVER (
           PARTITION BY line_id ORDER BY round(score, 6) DESC, neighbour_line_id
       ) AS rank
FROM pairs
"""

EXACT_VOCABULARY_SIZES = f"""
(WITH {_INDEX}
 SELECT 'index' AS rule, count(*) AS n_tokens, count(DISTINCT term) AS n_terms FROM occurrences)
UNION ALL
(WITH {_COSINE} SELECT 'cosine', count(*), count(DISTINCT term) FROM doc_terms)
"""
