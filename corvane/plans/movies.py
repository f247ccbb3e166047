"""Batch jobs that load and reconcile the plot summary file and the movie catalogue.

Both files are tab-separated without quoting. Fields are read verbatim, without trimming, and
missing fields become nulls instead of failing the job.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions.text import clean_summary, tab_field
from corvane.operators.ordering import add_row_numbers
from corvane.operators.skew import find_hot_keys, salted_join
from corvane.sources.lines import read_lines, scanning_numbered_lines
from corvane.sources.tables import read_table, table_path, write_table
from corvane.workspace import Stored


def parse_summaries(lines: DataFrame) -> DataFrame:
    """Parse summary file lines into (line_id, movie_id, summary)."""
    return lines.select(
        "line_id",
        tab_field("line", 0).alias("movie_id"),
        tab_field("line", 1).alias("summary"),
    )


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines into (movie_id, title, n_fields). A valid line has nine fields."""
    return lines.select(
        tab_field("line", 0).alias("movie_id"),
        tab_field("line", 2).alias("title"),
        (F.regexp_count("line", F.lit("\t")) + 1).alias("n_fields"),
    )


def with_titles(hits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``title`` to each hit: its movie's lexicographically first non-empty title, or null.

    The join never drops or duplicates hits. The catalogue is semi-joined to the hits before
    aggregation, so a small set of hits never triggers a shuffle of the full catalogue.
    """
    hits = Stored(hits, "hits").frame
    valid_entries = catalogue.filter((F.col("movie_id") != "") & (F.col("title") != ""))
    titles = (
        valid_entries.join(hits, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )
    return hits.join(titles, "movie_id", "left")


def load_summaries(
    spark: SparkSession, summaries: str, output: str | None = None
) -> DataFrame:
    """Load the summary file into a corpus table, numbering ``doc_id`` from 1 in file order."""
    with scanning_numbered_lines(spark, summaries, "line_id") as (lines, n_numbered):
        parsed = parse_summaries(lines)
        if n_numbered is None:
            corpus = add_row_numbers(parsed, ["line_id"], "doc_id")
        else:
            corpus = parsed.withColumn("doc_id", F.col("line_id"))
        return write_table(
            corpus.select("line_id", "doc_id", "movie_id", "summary"), output
        )


def load_catalogue(
    spark: SparkSession, catalogue: str, output: str | None = None
) -> DataFrame:
    """Load the catalogue file into a table of movie IDs and titles."""
    return write_table(parse_catalogue(read_lines(spark, catalogue)), output)


def plot_summaries_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the summaries in ``data_dir`` into a corpus table with consecutive document IDs."""
    return load_summaries(spark, table_path(data_dir, "plot_lines"), output)


def movie_summaries_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned summary to every catalogue entry for its movie.

    An ID duplicated in both files causes join fan-out, so hot keys are salted across tasks.
    """
    summaries, catalogue = _read_movies_with_ids(spark, data_dir)
    cleaned = summaries.withColumn("summary", clean_summary("summary"))
    summary_counts, catalogue_counts = (
        df.groupBy("movie_id").count() for df in (summaries, catalogue)
    )
    key_counts = summary_counts.join(
        catalogue_counts.toDF("movie_id", "entries"), "movie_id"
    )
    pair_counts = key_counts.selectExpr("movie_id", "count * entries AS pairs")
    hot_keys = find_hot_keys(
        pair_counts, ["movie_id"], at_most=sys.maxsize, weight="pairs"
    )
    joined = salted_join(cleaned, catalogue, ["movie_id"], hot_keys)
    return joined.select("line_id", "movie_id", "title", "summary")


def movie_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie IDs for which joining summaries to titles would drop or duplicate rows."""
    summaries, catalogue = _read_movies_with_ids(spark, data_dir)
    summary_counts = summaries.groupBy("movie_id").agg(
        F.count("*").alias("n_summaries")
    )
    catalogue_counts = catalogue.groupBy("movie_id").agg(
        F.count("*").alias("n_catalogue"),
        F.count_distinct(F.nullif("title", F.lit(""))).alias("n_titles"),
    )
    counts = summary_counts.join(catalogue_counts, "movie_id", "left").fillna(0)
    return counts.filter((F.col("n_summaries") != 1) | (F.col("n_catalogue") != 1))


def _read_movies_with_ids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    has_id = F.col("movie_id") != ""
    return (
        parse_summaries(read_table(spark, data_dir, "plot_lines")).filter(has_id),
        parse_catalogue(read_table(spark, data_dir, "movie_lines")).filter(has_id),
    )
