"""Cleaning and tokenising text with native expressions."""

import string
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token rules as Java patterns, where \s is ASCII white space only.
WORD_PATTERN = r"\S+"
INDEX_TERM_PATTERN = r"[^,\s]+"
COSINE_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    An expression that is named inside an array lambda is otherwise evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def extract_matches(text: Column | str, pattern: str) -> Column:
    """All non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tab_field(line: Column | str, position: int) -> Column:
    """A tab-separated field, counted from 0; null on a short line. Quotes mean nothing."""
    field = F.substring_index(F.substring_index(line, "\t", position + 1), "\t", -1)
    if position == 0:
        return field
    before = F.substring_index(line, "\t", position)
    return F.when(F.octet_length(before) < F.octet_length(line), field)


def replace_commas(text: Column | str) -> Column:
    """Turn each comma into a space."""
    return F.replace(text, F.lit(","), F.lit(" "))


def replace_double_spaces(text: Column | str) -> Column:
    """Turn each pair of spaces into one, in a single pass: three spaces become two."""
    return F.replace(text, F.lit("  "), F.lit(" "))


def clean_summary(text: Column | str) -> Column:
    """Remove the commas of a text, and the doubled spaces that they leave behind."""
    return replace_double_spaces(replace_commas(text))


def join_tokens(tokens: Column | str, separator: str = ",") -> Column:
    """A token array as one string."""
    return F.array_join(tokens, separator)


def word_count(text: Column | str) -> Column:
    """The number of pieces between white space."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def lowercase_words(column: str, stop_words: Collection[str]) -> Column:
    """Lower-cased pieces between white space, without stop words. Punctuation stays."""
    return _extract_lowercase_tokens(column, WORD_PATTERN, stop_words)


def index_terms(column: str, stop_words: Collection[str]) -> Column:
    """The terms of single-term search: as `lower_words`, but commas separate too."""
    return _extract_lowercase_tokens(column, INDEX_TERM_PATTERN, stop_words)


def classifier_tokens_sql(column: str, stop_words: Collection[str]) -> str:
    """The tokens of the sentiment classifier, as SQL that can be saved with a model.

    These are the tokens of MLlib's Tokenizer and StopWordsRemover: every white-space character
    splits, empty pieces stay unless they trail, and the empty text is one empty token.
    """
    trimmed = f"trim(TRAILING {_sql_string_literal(string.whitespace)} FROM `{column}`)"
    pieces = f"split(lower({trimmed}), r'\\s')"
    return _without(
        f"if({trimmed} = '' AND `{column}` != '', array(), {pieces})", stop_words
    )


def _extract_lowercase_tokens(
    column: str, pattern: str, stop_words: Collection[str]
) -> Column:
    return F.expr(
        _without(f"regexp_extract_all(lower(`{column}`), r'{pattern}', 0)", stop_words)
    )


def _without(tokens: str, stop_words: Collection[str]) -> str:
    """SQL that drops the listed words from an array, keeping the order and repeats of the rest."""
    if not stop_words:
        return tokens
    return f"filter({tokens}, token -> token NOT IN ({', '.join(map(_sql_string_literal, stop_words))}))"


def _sql_string_literal(text: str) -> str:
    return "'" + "".join(c if c.isalnum() else f"\\U{ord(c):08x}" for c in text) + "'"


def cosine_terms(text: Column | str) -> Column:
    """The terms of cosine search: lower-cased runs of two or more word characters."""
    return extract_matches(F.lower(text), COSINE_TERM_PATTERN)


def term_counts(column: str) -> Column:
    """A column of term arrays as (term, tf) structs in term order.

    Counting the runs of the sorted array inside the row saves shuffling every occurrence. The
    one-element arrays name a value once, as in `bind`.
    """
    return F.expr(f"""
        transform(array(sort_array(`{column}`)), sorted -> transform(
            array(filter(
                transform(sorted, (term, no) -> no + 1),
                stop -> sorted[stop - 1] IS DISTINCT FROM get(sorted, stop)
            )),
            stops -> transform(stops, (stop, no) -> named_struct(
                'term', sorted[stop - 1], 'tf', stop - coalesce(get(stops, no - 1), 0L)
            ))
        )[0])[0]
        """)
