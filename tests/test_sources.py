import csv
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from corvane import settings
from corvane.operators.books import passages
from corvane.plans import movies, tweets, tweets_sql
from corvane.sources import csv_files, lines
from corvane.sources.price_files import read_labelled_bars
from corvane.sources.tables import local_table, read_stop_words, read_table
from corvane.streaming.trend_feed import label_price_files
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    get_sorted_rows,
    run_sql,
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random strings from characters that CSV readers often mishandle.
    fragments = [*"\",\\\n\r\t\0 #a'\u00a0\u2028\ufeff\U0001f642", "\r\n", '""', "null"]
    rng = random.Random(9)

    def generate_text() -> str | None:
        size = rng.randrange(-1, 5)
        return "".join(rng.choices(fragments, k=size)) if size >= 0 else None

    rows = [
        (generate_text(), generate_text(), generate_text()) for _ in range(5_000)
    ] + [("long", "x\n" * 600_000, None)]
    df = local_table(spark, rows, "a string, b string, c string")
    csv_files.write_csv(df, str(tmp_path / "headed"))
    assert_same_rows(
        csv_files.read_csv_with_header(spark, str(tmp_path / "headed")), df
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_for_lf_and_crlf(spark, tmp_path, ending):
    # Generate strings with line breaks in every position.
    texts = [
        "".join(parts)
        for parts in product(["\r\n", "\n", "\r", '"', " ", "a"], repeat=3)
    ]
    rows = [(text, None, text) for text in texts] + [("a", "b", None)]
    with open(tmp_path / "texts.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([("a", "b", "c"), *rows])
    assert_same_rows(csv_files.read_csv_with_header(spark, str(tmp_path)), rows)


def test_price_feed_preserves_multiline_fields_in_crlf_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "bars.csv").write_bytes(
        b'header\r\nd,1,,,2,,"A\r\nB\nC"\r\nd,2,,,1,,D\r\n'
    )
    paths = map(str, (feed_dir, tmp_path / "output", tmp_path / "checkpoint"))
    bars_df = label_price_files(
        spark, *paths, interval=None, multi_line=True, crlf=True
    )
    assert_same_rows(bars_df.select("ticker", "trend"), [("A\r\nB\nC", 1), ("D", 0)])


def test_single_price_file_is_split_across_partitions(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    feed_dir.mkdir()
    (feed_dir / "bars.csv").write_text(
        "header\n" + "".join(f"d,{i},,,9,,A\n" for i in range(500))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        paths = map(str, (feed_dir, output_dir, tmp_path / "checkpoint"))
        bars_df = label_price_files(spark, *paths, interval=None)
        assert bars_df.rdd.getNumPartitions() > len(list(output_dir.glob("*.csv"))) > 2
    expected = [(float(i), int(i < 9)) for i in range(500)]
    assert_same_rows(bars_df.select("open_price", "trend"), expected)


def test_movie_join_salts_key_duplicated_on_both_sides(spark, tmp_path, tight_limits):
    plot_rows = [(i, f"7\tplot {i}") for i in range(6)]
    movie_rows = [(f"7\tcode\ttitle {i % 2}",) for i in range(6)]
    data_dir = write_tables(tmp_path, plot_lines=plot_rows, movie_lines=movie_rows)
    joined_df = movies.movie_summaries_titled(spark, data_dir)
    assert "_shard" in get_physical_plan(joined_df)
    pairs = product(range(6), repeat=2)
    assert_same_rows(
        joined_df, [(i, "7", f"title {j % 2}", f"plot {i}") for i, j in pairs]
    )


def test_tweets_are_loaded_unchanged(spark, odd_dir, tmp_path):
    csv_files.write_csv(
        read_table(spark, odd_dir, "tweets").repartition(3), str(tmp_path / "csv")
    )
    loaded_df = tweets.load_tweets(spark, str(tmp_path / "csv"))
    assert_same_rows(loaded_df, run_sql(tweets_sql.TWEETS_WITH_TEXT, odd_dir))


def test_positional_read_rejects_non_numeric_value(spark, tmp_path):
    (tmp_path / "bars.csv").write_text("2022-01-03,1.0,2.0,0.5,n/a,10,X,1\n")
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(
            PySparkException, match="close_price is not of type double: n/a"
        ):
            read_labelled_bars(spark, str(tmp_path)).collect()


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path, tight_limits):
    text_lines = [f"line {i}" if i % 5 else "" for i in range(120)]
    (tmp_path / "a.txt").write_text("\n".join(text_lines[:20]))
    (tmp_path / "b.txt").write_bytes("\r\n".join(text_lines[20:]).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        numbered_df = lines.read_numbered_lines(spark, str(tmp_path), "no")
    assert_same_rows(numbered_df, enumerate(text_lines, start=1))


def test_numbered_scan_avoids_materializing_text_and_fails_if_splits_change(
    spark, tmp_path
):
    text_lines = [random.Random(seed).randbytes(100).hex() for seed in range(2_000)]
    (tmp_path / "a.txt").write_text("\n".join(text_lines))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/*.parquet"))
    with lines.scanning_numbered_lines(spark, str(tmp_path), "no") as (
        numbered_df,
        n_lines,
    ):
        assert_same_rows(numbered_df, enumerate(text_lines, start=1))
        bytes_written = sum(
            file.stat().st_size
            for file in set(checkpoint_dir.glob("*/*.parquet")) - files_before
        )
        assert n_lines == len(text_lines) and bytes_written < 10_000
        with configured(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
            with pytest.raises(
                PySparkException, match="cut the text files differently"
            ):
                numbered_df.select("no").collect()
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_scanned_books_are_grouped_into_ordered_blocks_without_shuffle(
    spark, tmp_path, tight_limits
):
    text = "".join(
        f"línea {i}{'.' * (i % 3 == 0)}\n" if i % 5 else "\n" for i in range(90)
    )
    (tmp_path / "long").mkdir()
    for name, content in {
        "long/2.txt": text,
        "long/1.txt": "a\r\nb",
        "short.txt": "d\n",
    }.items():
        (tmp_path / name).write_bytes(content.encode())
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 200,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, small_partition_conf):
        scan = lines.scan_books(spark, str(tmp_path))
        assert "Exchange" not in get_physical_plan(
            passages.group_lines_into_blocks(scan)
        )
        rows = sorted(passages.passages(scan, [passages.SENTENCE_END]).collect())
    book_texts = {
        "".join(row.text for row in rows if row.book_id == book_row.book_id)
        for book_row in rows
    }
    assert book_texts == {f"a\nb\n{text}", "d\n"}


def test_read_books_treats_file_or_directory_as_one_book(spark, tmp_path):
    (tmp_path / "long").mkdir()
    for name, text in {
        "long/2.txt": "c\n",
        "long/1.txt": "a\nb\n",
        "short.txt": "d\n",
    }.items():
        (tmp_path / name).write_text(text)
    rows = sorted(
        lines.read_books(spark, str(tmp_path)).collect(), key=lambda row: row.line
    )
    assert [row.line_no for row in rows] == [1, 2, 3, 1]
    assert [row.book_id == rows[0].book_id for row in rows] == [True, True, True, False]


def test_loading_movie_files_overwrites_existing_table(spark, tmp_path):
    source_path = tmp_path / "movies.tsv"
    output_path = str(tmp_path / "table")
    source_path.write_text('7\t"a\tNA\t\n\n8 \t')
    summaries_df = movies.load_summaries(spark, str(source_path), output_path)
    assert get_sorted_rows(summaries_df) == [
        (1, 1, "7", '"a'),
        (2, 2, "", None),
        (3, 3, "8 ", ""),
    ]
    movies.load_catalogue(spark, str(source_path), output_path)
    assert get_sorted_rows(spark.read.parquet(output_path)) == [
        ("", None, 1),
        ("7", "NA", 4),
        ("8 ", None, 2),
    ]


def test_stop_word_list_over_broadcast_limit_is_rejected(spark, odd_dir):
    with configured(spark, {settings.BROADCAST_ROWS: 2}), pytest.raises(
        ValueError, match="stop"
    ):
        read_stop_words(spark, odd_dir)
