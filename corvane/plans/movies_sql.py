"""Independent DuckDB reference queries that the tests use to verify the movie file jobs."""

NUMBERED_SUMMARIES = """
SELECT line_id, row_number() OVER (ORDER BY line_id) AS doc_id,
       string_split(line, chr(9))[1] AS movie_id, string_split(line, chr(9))[2] AS summary
FROM plot_lines
"""

CATALOGUE_TITLES = """
SELECT fields[1] AS movie_id, fields[3] AS title, len(fields)::INT AS n_fields
FROM (SELECT string_split(line, chr(9)) AS fields FROM movie_lines)
"""

_MOVIE_CTES = f"summaries AS ({NUMBERED_SUMMARIES}), catalogue AS ({CATALOGUE_TITLES})"

MOVIE_SUMMARIES_TITLED = f"""
WITH {_MOVIE_CTES}
SELECT line_id, movie_id, title, replace(replace(summary, ',', ' '), '  ', ' ') AS summary
FROM summaries JOIN catalogue USING (movie_id) WHERE movie_id <> ''
"""

MOVIE_ID_AUDIT = f"""
WITH {_MOVIE_CTES},
plots AS (SELECT movie_id, count(*) AS n_summaries FROM summaries WHERE movie_id <> '' GROUP BY 1)
SELECT movie_id, n_summaries, count(n_fields) AS n_catalogue,
       count(DISTINCT nullif(title, '')) AS n_titles
FROM plots LEFT JOIN catalogue USING (movie_id)
GROUP BY 1, 2 HAVING NOT (n_summaries = 1 AND n_catalogue = 1)
"""
