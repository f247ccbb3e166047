"""Dictionary-based entity matching, implemented as a join to support any number of names."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.functions.text import evaluate_once, extract_matches
from corvane.operators.books.passages import WORD_SEPARATOR, passages, to_plain_text

# Java lookbehind only uses full code points if the pattern contains a supplementary character.
_ALNUM = "\\p{L}\\p{N}\U00010000"
# A name is a sequence of parts, each one any character followed by zero or more alphanumerics.
_PART = f"(?s:.[{_ALNUM}]*+)"


def find_known_name_mentions(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Return (book_id, entity) for every mention of a name in the ``names.entity`` column.

    Names must match exactly, with no adjacent alphanumeric character. Matching is leftmost-longest
    and resumes after each match, so mentions never overlap.
    """
    names = names.select("entity").filter(F.col("entity") != "")
    spelling = _Spelling.of(names)
    candidates = _extract_candidate_phrases(
        passages(lines, [spelling.outside_names]), spelling
    )
    return _drop_overlaps(candidates.join(names, "entity", "left_semi"), spelling)


class _Spelling(NamedTuple):
    """Character sets and part counts of the known names, used to build regex patterns.

    Its size is bounded by the alphabet rather than the number of names.
    """

    initials: list[str]
    after_space: list[str]
    punctuation: list[str]
    part_counts: list[int]

    @classmethod
    def of(cls, names: DataFrame) -> "_Spelling":
        char_patterns = [r"(?s)\A.", "(?s)(?<= ).", f"[^{_ALNUM}]"]
        matches_by_pattern = F.array(
            *[extract_matches("entity", pattern) for pattern in char_patterns]
        )
        char_occurrences = names.select(
            F.regexp_count("entity", F.lit(_PART)).alias("parts"),
            F.posexplode(matches_by_pattern).alias("role", "all"),
        ).withColumn("character", F.explode("all"))
        char_set_aggs = [
            F.collect_set(F.when(F.col("role") == i, F.col("character")))
            for i in range(len(char_patterns))
        ]
        *char_sets, part_counts = char_occurrences.agg(
            *char_set_aggs, F.collect_set("parts")
        ).first()
        return cls(*char_sets, part_counts or [1])

    @property
    def name_start(self) -> str:
        """A zero-width regex matching positions where a name could start."""
        return f"(?=[\\n{_escape_regex_chars(self.initials)}])(?<![{_ALNUM}])"

    @property
    def outside_names(self) -> str:
        """A regex matching characters that cannot be part of a mention."""
        return (
            f"{WORD_SEPARATOR}(?=[{_ALNUM}&&[^\\n{_escape_regex_chars(self.after_space)}]])"
            f"|[^{_ALNUM} \\n{_escape_regex_chars(self.punctuation)}]"
        )


def _escape_regex_chars(characters: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in sorted(characters))


def _extract_candidate_phrases(
    book_passages: DataFrame, spelling: _Spelling
) -> DataFrame:
    """Extract every substring that starts and ends at a possible name boundary as ``entity``.

    ``start`` is the index of its start position among the candidate positions in the passage.
    """
    window_size = max(spelling.part_counts) * 2 + 1

    def build_sliding_windows(segments: Column) -> Column:
        return F.transform(
            segments,
            lambda _, i: F.array_join(F.slice(segments, i + 1, window_size), ""),
        )

    segments = F.split(to_plain_text("text"), spelling.name_start)
    windows = book_passages.select(
        "book_id",
        "passage_no",
        F.posexplode(evaluate_once(segments, build_sliding_windows)).alias(
            "start", "window"
        ),
    )
    prefixes = [
        F.regexp_extract("window", rf"(?s)\A{_PART}{{{n_parts}}}+(?=.)", 0)
        for n_parts in spelling.part_counts
    ]
    return windows.withColumn("entity", F.explode(F.array(*prefixes))).drop("window")


def _drop_overlaps(matches: DataFrame, spelling: _Spelling) -> DataFrame:
    """Greedily select non-overlapping matches in each passage, in leftmost-longest order."""
    span = F.struct(
        "start",
        (-F.length("entity")).alias("shortness"),
        (F.col("start") + F.regexp_count("entity", F.lit(spelling.name_start))).alias(
            "end"
        ),
        "entity",
    )

    def append_if_disjoint(state: Column, match: Column) -> Column:
        entities = F.array_append(state["kept"], match["entity"])
        next_state = F.struct(match["end"].alias("free"), entities.alias("kept"))
        return F.when(match["start"] >= state["free"], next_state).otherwise(state)

    initial_state = F.struct(
        F.lit(0).alias("free"), F.array().cast("array<string>").alias("kept")
    )
    spans = matches.groupBy("book_id", "passage_no").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    entity = F.explode(F.aggregate("spans", initial_state, append_if_disjoint)["kept"])
    return spans.select("book_id", entity.alias("entity"))
