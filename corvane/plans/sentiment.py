"""Jobs that tune, fit, save and apply a sentiment classifier for tweets."""

from collections.abc import Collection, Sequence
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.operators.learning import metrics
from corvane.operators.learning import text_classifier as classifier
from corvane.operators.learning.text_classifier import (
    HASH_BUCKET_COUNTS,
    PARAM_GRID,
    REG_PARAMS,
    Hyperparameters,
    build_param_grid,
)
from corvane.operators.sampling import random_split
from corvane.operators.skew import ensure_min_partitions
from corvane.plans.tweets import LABEL, labelled
from corvane.sources.csv_files import read_csv_with_header, write_report
from corvane.sources.tables import local_table, read_stop_words, read_table, write_table
from corvane.workspace import Stored, new_temp_path

FOLDS = 3
TEST_FRACTION = 0.2

ParamGrid = Sequence[Hyperparameters]


class _LabelledDataset:
    """Labelled tweets with train/test split and fold assignments, materialized once for reuse."""

    def __init__(
        self, tweets: DataFrame, test_fraction: float, seed: int, folds: int = FOLDS
    ) -> None:
        self.table = Stored(
            random_split(labelled(tweets), test_fraction, seed, folds), "examples"
        )
        self.classes = metrics.class_names(self.table.frame, LABEL)
        self.train = self.table.frame.filter(F.col("split") == "train")
        self.test = self.table.frame.filter(F.col("split") == "test")
        self._folds = folds

    def tune(
        self, stop_words: Collection[str], param_grid: ParamGrid
    ) -> dict[Hyperparameters, list[float]]:
        train_args = self.train, LABEL, self.classes
        return classifier.cross_validate(
            *train_args, stop_words, param_grid, self._folds
        )

    def fit_tuned(
        self, stop_words: Collection[str], param_grid: ParamGrid = PARAM_GRID
    ) -> PipelineModel:
        return classifier.fit_tuned(
            self.train, LABEL, self.classes, stop_words, param_grid, self._folds
        )


def train_sentiment_model(
    spark: SparkSession,
    tweets: str,
    model: str,
    output: str,
    seed: int = 1,
    stop_words: Collection[str] | None = None,
    buckets: Sequence[int] = HASH_BUCKET_COUNTS,
    strengths: Sequence[float] = REG_PARAMS,
    folds: int = FOLDS,
    multi_line: bool = True,
) -> DataFrame:
    """Tune a classifier on tweet CSV files, save it, and evaluate it on a 20% holdout set.

    Writes test predictions to ``<output>/predictions`` and the pivoted confusion matrix
    to ``<output>/confusion``. Returns the matrix as (actual, predicted, n).
    """
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    dataset = _LabelledDataset(
        read_csv_with_header(spark, tweets, multi_line), TEST_FRACTION, seed, folds
    )
    best_model = dataset.fit_tuned(stop_words, build_param_grid(buckets, strengths))
    classifier.save(best_model, model)
    scored = classifier.predict(best_model, dataset.test.drop("split", "fold"))
    predictions = write_table(scored, f"{output}/predictions")
    confusion_counts = metrics.confusion_counts(predictions, LABEL, "prediction")
    matrix = write_table(
        metrics.dense_confusion_matrix(confusion_counts, dataset.classes), None
    )
    write_report(
        metrics.pivot_confusion_matrix(matrix, dataset.classes), f"{output}/confusion"
    )
    return matrix


def fit_default_classifier(
    tweets: DataFrame, stop_words: Collection[str]
) -> PipelineModel:
    """Fit a classifier with default hyperparameters on the labelled tweets."""
    train_df = labelled(tweets)
    classes = metrics.class_names(train_df, LABEL)
    return classifier.fit(ensure_min_partitions(train_df), LABEL, classes, stop_words)


def fit_classifier_from_dir(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit a classifier with default hyperparameters on all labelled tweets in ``data_dir``."""
    return fit_default_classifier(
        read_table(spark, data_dir, "tweets"), read_stop_words(spark, data_dir)
    )


def score_tweet_files(
    spark: SparkSession, model: str, tweets: str, output: str, multi_line: bool = True
) -> DataFrame:
    """Score tweet CSV files with a saved model (read-only) and write the predictions.

    The files need ``tweet_id`` and ``text``; rows with null text are dropped. A missing model fails
    the job, and a model fitted on an empty dataset produces no rows.
    """
    loaded_model = PipelineModel.load(model)
    tweets_df = read_csv_with_header(spark, tweets, multi_line).select(
        "tweet_id", "text"
    )
    scored = classifier.predict(
        loaded_model, tweets_df.filter(F.col("text").isNotNull())
    )
    return write_table(
        scored.filter(F.lit(classifier.has_classes(loaded_model))), output
    )


def sentiment_grid_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    buckets: Sequence[int] = HASH_BUCKET_COUNTS,
    strengths: Sequence[float] = REG_PARAMS,
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate the hyperparameter grid (by default, six combinations and three folds)."""
    dataset = _LabelledDataset(read_table(spark, data_dir, "tweets"), 0.0, seed, folds)
    scores = dataset.tune(
        read_stop_words(spark, data_dir), build_param_grid(buckets, strengths)
    )
    best_params = classifier.select_best_params(scores)
    return local_table(
        spark,
        [
            (
                params.num_features,
                params.reg_param,
                dataset.table.rows,
                f1,
                fmean(f1),
                params == best_params,
            )
            for params, f1 in scores.items()
        ],
        "num_features int, reg_param double, n_rows long, "
        "fold_f1 array<double>, mean_f1 double, is_best boolean",
    )


def sentiment_holdout_predictions(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Fit on 80% of the labelled tweets and return class probabilities for both splits."""
    dataset = _LabelledDataset(
        read_table(spark, data_dir, "tweets"), TEST_FRACTION, seed
    )
    stop_words = read_stop_words(spark, data_dir)
    model = classifier.fit(dataset.train, LABEL, dataset.classes, stop_words)
    return classifier.predict(model, dataset.table.frame.drop("fold"))


def sentiment_saved_model_scoring(
    spark: SparkSession, data_dir: str, new_model: str | None = None
) -> DataFrame:
    """Fit, save and reload a model, then score the unlabelled tweets.

    Overwrites ``new_model``; use `score_tweet_files` to apply an existing model. The job
    fails unless the reloaded model's predictions exactly match those of the fitted model.
    """
    fitted_model = fit_classifier_from_dir(spark, data_dir)
    model_path = new_model or new_temp_path(spark, "model")
    classifier.save(fitted_model, model_path)
    loaded_model = PipelineModel.load(model_path)
    tweets = read_table(spark, data_dir, "tweets")
    unlabelled = tweets.filter(F.col("text").isNotNull() & F.col(LABEL).isNull())
    fitted_preds, loaded_preds = (
        classifier.predict(model, unlabelled.select("tweet_id", "text", "first_rating"))
        for model in (fitted_model, loaded_model)
    )
    row_hash = F.hash("text", "probability", "prediction").cast("long")
    signed_hashes = fitted_preds.select(row_hash.alias("digest")).union(
        loaded_preds.select(-row_hash)
    )
    if signed_hashes.agg(F.sum(F.col("digest").cast("decimal(38)"))).first()[0]:
        raise RuntimeError("The loaded model does not predict as the fitted one does")
    return loaded_preds


def sentiment_model_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Tune on all labelled tweets and export coefficients per class and bucket, with intercepts."""
    dataset = _LabelledDataset(read_table(spark, data_dir, "tweets"), 0.0, seed)
    coefficients = classifier.extract_coefficients(
        spark, dataset.fit_tuned(read_stop_words(spark, data_dir))
    )
    return write_table(coefficients.withColumnRenamed("label", LABEL), output)


def sentiment_tfidf_classifier(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Classify tweets using L2-normalized TF-IDF, as in cosine search, instead of hashed counts."""
    dataset = _LabelledDataset(
        read_table(spark, data_dir, "tweets"), TEST_FRACTION, seed
    )
    is_train = F.col("split") == "train"
    scored = classifier.classify_by_tfidf(
        dataset.table, is_train, LABEL, dataset.classes
    )
    return scored.drop("fold", "probability")
