"""Independent DuckDB reference queries that the tests use to verify the book jobs."""

_TEXTS = """
texts AS (
    SELECT book_id, count(*) AS n_lines, string_agg(line, ' ' ORDER BY line_no) AS text
    FROM book_lines GROUP BY book_id
)"""

_MENTION = r"'\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)+'"

_MENTIONS = f"""{_TEXTS},
mentions AS (SELECT book_id, unnest(regexp_extract_all(text, {_MENTION})) AS entity FROM texts)"""

_SENTENCES = rf"""{_TEXTS},
split AS (
    SELECT book_id,
           string_split(regexp_replace(text, '([.!?])[\s\v]', '\1' || chr(10), 'g'), chr(10))
               AS parts
    FROM texts
),
sentences AS (
    SELECT book_id, generate_subscripts(parts, 1) AS part, unnest(parts) AS sentence FROM split
)"""

BOOK_TEXTS = (
    f"WITH {_TEXTS} SELECT book_id, n_lines, length(text) AS n_chars, text FROM texts"
)

BOOK_SENTENCE_TOKENS = rf"""
WITH {_SENTENCES},
tokenised AS (
    SELECT *, regexp_extract_all(sentence, '[\pL\pM\pN]+|[\pP\pS]') AS tokens FROM sentences
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY part) - 1 AS sentence_no
    FROM tokenised WHERE len(tokens) > 0
)
SELECT book_id, sentence_no, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token
FROM numbered
"""

BOOK_ENTITY_MENTIONS = f"""
WITH {_TEXTS},
line_starts AS (
    SELECT book_id, line_no,
           sum(length(line) + 1) OVER (PARTITION BY book_id ORDER BY line_no) - length(line) - 1
               AS start
    FROM book_lines
),
pieces AS (
    SELECT book_id, regexp_extract_all(text, {_MENTION}) AS found,
           string_split_regex(text, {_MENTION}) AS gaps
    FROM texts
),
listed AS (
    SELECT book_id, generate_subscripts(found, 1) AS mention_no, unnest(found) AS entity,
           unnest(gaps) AS gap
    FROM pieces
),
placed AS (
    SELECT *, sum(length(gap) + length(entity)) OVER (PARTITION BY book_id ORDER BY mention_no)
              - length(entity) AS start
    FROM listed WHERE entity IS NOT NULL
)
SELECT book_id, mention_no, line_no, entity FROM placed ASOF JOIN line_starts USING (book_id, start)
"""

ENTITY_COUNTS_WITH_BOOKS = f"""
WITH {_MENTIONS}
SELECT entity, count(*) AS n, count(DISTINCT book_id) AS n_books FROM mentions GROUP BY entity
"""

RANKED_ENTITY_COUNTS = f"""
SELECT entity, n, row_number() OVER (ORDER BY n DESC, entity) AS rank
FROM ({ENTITY_COUNTS_WITH_BOOKS})
"""

TOP_ENTITIES_PER_BOOK = f"""
WITH {_MENTIONS},
counts AS (SELECT book_id, entity, count(*) AS n FROM mentions GROUP BY ALL)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, entity) AS rank, entity, n
FROM counts QUALIFY rank <= 10
"""

ENTITY_PAIR_COUNTS = f"""
WITH {_SENTENCES},
found AS (
    SELECT DISTINCT book_id, part, unnest(regexp_extract_all(sentence, {_MENTION})) AS entity
    FROM sentences
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_sentences,
       count(DISTINCT book_id) AS n_books
FROM found a JOIN found b USING (book_id, part) WHERE a.entity < b.entity GROUP BY 1, 2
"""

ENTITY_MODEL_SCORES = r"""
WITH passages AS (FROM labelled_passages WHERE text IS NOT NULL AND mentions IS NOT NULL),
pieces AS (
    SELECT passage_id, unnest(found) AS piece, unnest(range(len(found))) AS pos
    FROM (SELECT passage_id, regexp_extract_all(
        text, '[^\pL\pM\pN\pP\pS]*([\pL\pM\pN]+|[\pP\pS])') AS found FROM passages)
),
tokens AS (
    SELECT *, lag(word, 1, '') OVER own AS prev, lead(word, 1, '') OVER own AS next
    FROM (SELECT *, regexp_extract(piece, '[\pL\pM\pN\pP\pS]+') AS word FROM pieces)
    WINDOW own AS (PARTITION BY passage_id ORDER BY pos)
),
features AS (
    SELECT *, unnest(['prev=' || prev, 'word=' || word, 'next=' || next, 'shape=' || list_aggr(
        [if(regexp_matches(t, '^\p{Lu}'), 'X', 'x') FOR t IN [prev, word, next]], 'string_agg', ''
    )]) AS feature FROM tokens
),
named AS (
    SELECT passage_id, pos, piece, word, sum(b_weight) >= sum(i_weight)
        OR lag(pos, 1, -2) OVER (PARTITION BY passage_id ORDER BY pos) != pos - 1 AS opens
    FROM features JOIN entity_model USING (feature) GROUP BY passage_id, pos, piece, word
    HAVING greatest(sum(b_weight), sum(i_weight)) > sum(o_weight)
),
found AS (
    SELECT passage_id, string_agg(if(opens, word, piece), '' ORDER BY pos) AS entity
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY passage_id ORDER BY pos) AS n FROM named)
    GROUP BY passage_id, n
),
listed AS (SELECT passage_id, unnest(mentions) AS entity FROM passages),
counts AS (
    SELECT (SELECT count(entity) FROM listed) AS n_labelled,
           (SELECT count(*) FROM found) AS n_found,
           (SELECT count(*) FROM (FROM found INTERSECT ALL FROM listed)) AS n_correct
)
SELECT *, n_correct / greatest(n_found, 1) AS "precision",
       n_correct / greatest(n_labelled, 1) AS recall,
       2 * n_correct / greatest(n_found + n_labelled, 1) AS f1, f1 >= 0.8 AS meets_floor
FROM counts
"""
