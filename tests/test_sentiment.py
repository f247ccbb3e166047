import csv
import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from corvane import settings
from corvane.operators.learning import metrics
from corvane.operators.learning import text_classifier as classifier
from corvane.plans import ratings, sentiment, tweets, tweets_sql
from corvane.sources.csv_files import write_csv, write_report
from corvane.sources.tables import local_table, read_table
from corvane.streaming.tweets import stream_sentiment_scoring
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    configured,
    get_file_mtimes,
    get_physical_plan,
    get_sorted_rows,
    run_sql,
)

LABELLED_TWEETS_SQL = f"{tweets_sql.TWEETS_WITH_TEXT} AND airline_sentiment IS NOT NULL"


def assert_beats_majority_baseline(rows):
    baseline = max(Counter(row.airline_sentiment for row in rows).values()) / len(rows)
    is_correct = [
        row.prediction == row.airline_sentiment for row in rows if row.split == "test"
    ]
    assert abs(len(is_correct) - 0.2 * len(rows)) <= 2.5 * math.sqrt(len(rows))
    assert fmean(is_correct) >= baseline + 0.1


def assert_valid_probabilities(rows, classes):
    for row in rows:
        assert len(row.probability) == len(classes) and sum(
            row.probability
        ) == pytest.approx(1)
        assert row.probability[classes.index(row.prediction)] == max(row.probability)


def write_tweet_tables(tmp_path, *examples) -> str:
    rows = [
        (str(i), label, None, None, text, None)
        for i, (text, label) in enumerate(examples)
    ]
    return write_tables(tmp_path, tweets=rows, stop_words=[("the",)])


def test_overall_metrics_for_known_confusion_matrix(spark):
    predictions_df = local_table(
        spark, [(0, 0), (0, 1), (0, 1), (1, 1), (1, 2)], "label int, guess int"
    )
    metrics_df = metrics.overall_metrics(
        metrics.confusion_counts(predictions_df, "label", "guess")
    )
    assert_same_rows(metrics_df, [(5, 2, 0.4, 0.46)])


def test_empty_and_colliding_class_names_get_unique_columns(spark, tmp_path):
    classes = ["", "A.b", "a.B", "actual"]
    schema = "actual string, predicted string, n long"
    counts_df = local_table(
        spark, [("x", name, n) for n, name in enumerate(classes, start=1)], schema
    )
    report_df = write_report(
        metrics.pivot_confusion_matrix(counts_df, classes), str(tmp_path / "report")
    )
    assert report_df.columns == ["actual", "_", "A.b", "a.B_", "actual_"]
    assert ("x", 1, 2, 3, 4) in report_df.collect()


def test_export_overwrites_previous_report(spark, small_dir, odd_dir, tmp_path):
    for data_dir in (small_dir, odd_dir):
        ratings.rating_confusion_export(spark, data_dir, str(tmp_path / "report"))
    (report_file,) = (tmp_path / "report").glob("*.csv")
    assert report_file.read_text().splitlines()[:3] == [
        "actual,negative,neutral,positive,other",
        "Neutral,0,1,0,0",
        "mixed,0,0,0,0",
    ]


def test_hashed_features_count_every_token(spark, tmp_path):
    token_counts = {
        "": 1,
        "  ": 0,
        " a  b ": 4,
        "The x y x": 3,
        "X\tx\ny": 3,
        "a\u00a0b": 1,
        "the": 0,
    }
    data_dir = write_tweet_tables(
        tmp_path, *[(text, None) for text in [*token_counts, None]]
    )
    rows_by_text = {
        row.text: row for row in tweets.tweet_hashed_features(spark, data_dir).collect()
    }
    assert {text: row.n_tokens for text, row in rows_by_text.items()} == token_counts
    assert all(sum(row.counts) == row.n_tokens for row in rows_by_text.values())
    assert all(row.buckets == sorted(set(row.buckets)) for row in rows_by_text.values())
    assert rows_by_text["The x y x"][3:] == rows_by_text["X\tx\ny"][3:]


def test_top_tokens_per_bucket_match_hashed_features(spark, tmp_path):
    counts = {f"w{i}": i % 4 + 1 for i in range(20)}
    examples = [(token, "neutral") for token in Counter(counts).elements()]
    data_dir = write_tweet_tables(tmp_path, *examples, ("the", "neutral"), ("w1", None))
    hashed_df = tweets.tweet_hashed_features(spark, data_dir, buckets=3).filter(
        "n_tokens = 1"
    )
    bucket_by_token = {row.text: row.buckets[0] for row in hashed_df.collect()}
    expected = []
    for bucket in range(3):
        ranked = sorted(
            (-n, token)
            for token, n in counts.items()
            if bucket_by_token[token] == bucket
        )
        expected += [
            (bucket, rank, token, -n) for rank, (n, token) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        tweets.sentiment_bucket_tokens(spark, data_dir, buckets=3), expected
    )


def test_tokenizer_matches_mllib(spark):
    texts = [
        "",
        " ",
        " It's  THE ${x}\\\tend \n",
        "a\x0bb\x0c\r\nc\u00a0d",
        "the",
        "Σ İ",
    ]
    df = local_table(spark, [(text,) for text in texts], "text string")
    stop_words = ["the", "it's", "${x}\\"]
    tokenized_df = Tokenizer(inputCol="text", outputCol="pieces").transform(df)
    remover = StopWordsRemover(
        inputCol="pieces", outputCol="tokens", stopWords=stop_words
    )
    tokenizer, _ = classifier.hashing_stages(stop_words, 10)
    assert_same_rows(
        tokenizer.transform(df), remover.transform(tokenized_df).drop("pieces")
    )


def test_random_split_preserves_all_tweets(spark, odd_dir):
    split_df = tweets.tweet_random_split(spark, odd_dir)
    assert_same_rows(
        split_df.drop("split"), run_sql(tweets_sql.TWEETS_WITH_TEXT, odd_dir)
    )


def test_holdout_predictions(spark, medium_dir):
    rows = sentiment.sentiment_holdout_predictions(spark, medium_dir).collect()
    assert get_sorted_rows(row[:3] for row in rows) == get_sorted_rows(
        run_sql(LABELLED_TWEETS_SQL, medium_dir)
    )
    assert_valid_probabilities(rows, ["negative", "neutral", "positive"])
    assert_beats_majority_baseline(rows)


def test_tfidf_predictions_are_independent_of_broadcast_limit(spark, medium_dir):
    rows = sentiment.sentiment_tfidf_classifier(spark, medium_dir).collect()
    assert get_sorted_rows(row[:3] for row in rows) == get_sorted_rows(
        run_sql(LABELLED_TWEETS_SQL, medium_dir)
    )
    assert_beats_majority_baseline(rows)
    with configured(spark, {settings.BROADCAST_ROWS: 2_000}):
        assert_same_rows(sentiment.sentiment_tfidf_classifier(spark, medium_dir), rows)


def test_tfidf_classifier_keeps_tweets_without_terms(spark, odd_dir):
    scored_df = sentiment.sentiment_tfidf_classifier(spark, odd_dir).dropna()
    assert_same_rows(
        scored_df.drop("split", "prediction"), run_sql(LABELLED_TWEETS_SQL, odd_dir)
    )


def test_training_job_saves_tuned_model_and_report(spark, medium_dir, tmp_path):
    source_path, model_path, output_path = (
        str(tmp_path / name) for name in ("tweets", "model", "output")
    )
    write_csv(read_table(spark, medium_dir, "tweets"), source_path)
    confusion_counts = get_sorted_rows(
        sentiment.train_sentiment_model(
            spark, source_path, model_path, output_path, seed=3
        )
    )
    label_counts = Counter(
        run_sql(LABELLED_TWEETS_SQL, medium_dir)["airline_sentiment"].to_pylist()
    )
    n_test = sum(n for _, _, n in confusion_counts)
    assert (
        len(confusion_counts) == 9
        and abs(n_test - 0.2 * label_counts.total())
        <= 2.5 * label_counts.total() ** 0.5
    )
    n_correct = sum(
        n for actual, predicted, n in confusion_counts if actual == predicted
    )
    assert n_correct / n_test >= max(label_counts.values()) / label_counts.total() + 0.1

    (report_file,) = (tmp_path / "output" / "confusion").glob("*.csv")
    exported = {
        row["actual"]: row
        for row in csv.DictReader(report_file.read_text().splitlines())
    }
    assert all(
        int(exported[actual][predicted]) == n
        for actual, predicted, n in confusion_counts
    )
    predictions_df = spark.read.parquet(f"{output_path}/predictions")
    loaded_model = PipelineModel.load(model_path)
    assert loaded_model.stages[-2].numFeatures > 10
    rescored_df = classifier.predict(
        loaded_model, predictions_df.drop("probability", "prediction")
    )
    assert_same_rows(rescored_df, predictions_df)


def test_grid_search_handles_classes_missing_from_folds(spark, odd_dir):
    rows = sentiment.sentiment_grid_scores(spark, odd_dir).collect()
    assert {row[:3] for row in rows} == {
        (n, r, 8) for n in (10, 100, 1000) for r in (0.1, 0.01)
    }
    assert all(
        len(row.fold_f1) == 3 and row.mean_f1 == fmean(row.fold_f1) for row in rows
    )
    assert [row.mean_f1 for row in rows if row.is_best] == [
        max(row.mean_f1 for row in rows)
    ]


def test_cross_validation_excludes_validation_fold_from_training(spark):
    swapped_rows = [("up", "a", 0), ("down", "b", 0), ("up", "b", 1), ("down", "a", 1)]
    consistent_rows = [(text, text, fold) for text, _, fold in swapped_rows]
    for rows, expected_f1 in ((swapped_rows, 0.0), (consistent_rows, 1.0)):
        df = local_table(spark, rows * 5, "text string, label string, fold int")
        classes = metrics.class_names(df, "label")
        grid = [classifier.Hyperparameters()]
        scores = classifier.cross_validate(df, "label", classes, [], grid, folds=2)
        assert scores == {grid[0]: [expected_f1, expected_f1]}


def test_saved_model_is_overwritten_and_scores_unlabelled_tweets(
    spark, odd_dir, tmp_path
):
    single_class_dir = write_tweet_tables(
        tmp_path / "data", ("fine", "neutral"), ("so", None)
    )
    model_path = str(tmp_path / "model")
    single_class_df = sentiment.sentiment_saved_model_scoring(
        spark, single_class_dir, model_path
    )
    assert get_sorted_rows(single_class_df) == [("1", "so", None, [1.0], "neutral")]
    first, second = rows = sentiment.sentiment_saved_model_scoring(
        spark, odd_dir, model_path
    ).collect()
    assert_valid_probabilities(rows, ["Neutral", "negative", "neutral", "positive"])
    assert first.probability == second.probability
    _, negative_prob, _, positive_prob = first.probability
    assert positive_prob > negative_prob


@pytest.mark.parametrize("n_classes", [2, 3])
def test_exported_token_coefficient_is_highest_for_its_class(
    spark, tmp_path, n_classes
):
    examples = [("bad", "negative"), ("okay", "neutral"), ("good", "positive")][
        :n_classes
    ]
    data_dir = write_tweet_tables(tmp_path, *examples * 10)
    rows = sentiment.sentiment_model_coefficients(spark, data_dir).collect()
    hashed_df = tweets.tweet_hashed_features(
        spark, data_dir, buckets=len(rows) // n_classes
    )
    bucket_by_token = {row.text: row.buckets[0] for row in hashed_df.collect()}
    for token, label in examples:
        bucket_rows = [row for row in rows if row.bucket == bucket_by_token[token]]
        assert max(bucket_rows, key=lambda row: row.weight).airline_sentiment == label


def test_models_meet_minimum_scores_on_supplied_tweets(spark, medium_dir):
    grid_df = sentiment.sentiment_grid_scores(spark, medium_dir)
    assert grid_df.filter("is_best").first().mean_f1 >= 0.6
    unlabelled_rows = (
        sentiment.sentiment_saved_model_scoring(spark, medium_dir).dropna().collect()
    )
    assert fmean(row.prediction == row.first_rating for row in unlabelled_rows) >= 0.55
    streamed_rows = stream_sentiment_scoring(spark, medium_dir).dropna().collect()
    baseline = max(
        Counter(row.airline_sentiment for row in streamed_rows).values()
    ) / len(streamed_rows)
    assert (
        fmean(row.prediction == row.airline_sentiment for row in streamed_rows)
        >= baseline + 0.1
    )


def test_parameter_grid_and_fold_count_are_configurable(spark, odd_dir):
    grid_df = sentiment.sentiment_grid_scores(
        spark, odd_dir, buckets=[7], strengths=[0.5], folds=2
    )
    assert [(*row[:2], len(row.fold_f1)) for row in grid_df.collect()] == [(7, 0.5, 2)]


def test_scoring_new_files_does_not_modify_saved_model(spark, tmp_path):
    model_path, source_path, output_path = (
        tmp_path / name for name in ("model", "new.csv", "scored")
    )
    source_path.write_text('text,tweet_id\n"so\nGOOD",1\nbad,2\n,3\n')
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        sentiment.score_tweet_files(
            spark, str(model_path), str(source_path), str(output_path)
        )
    data_dir = write_tweet_tables(
        tmp_path / "data", *[("good", "up"), ("bad", "down")] * 3
    )
    classifier.save(sentiment.fit_classifier_from_dir(spark, data_dir), str(model_path))
    mtimes_before = get_file_mtimes(model_path)
    scored_df = sentiment.score_tweet_files(
        spark, str(model_path), str(source_path), str(output_path)
    )
    assert get_sorted_rows(scored_df.drop("probability")) == [
        ("1", "so\nGOOD", "up"),
        ("2", "bad", "down"),
    ]
    assert get_file_mtimes(model_path) == mtimes_before


def test_large_confusion_matrix_is_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(metrics, "MAX_CLASSES", 10)
    counts_df = spark.range(300).selectExpr(
        "string(id) actual", "string(id + 1) predicted", "id n"
    )
    with configured(spark, {settings.TASK_ROWS: 10_000}):
        matrix_df = metrics.dense_confusion_matrix(counts_df, also=["unseen"])
    assert "RoundRobinPartitioning(10)" in get_physical_plan(matrix_df)
    totals_df = matrix_df.selectExpr(
        "count(*)", "count(DISTINCT actual, predicted)", "sum(n)"
    )
    assert totals_df.first() == (302**2, 302**2, sum(range(300)))
