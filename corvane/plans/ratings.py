"""Jobs that evaluate support agents' initial ratings against ground-truth sentiment labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corvane.operators.learning import metrics
from corvane.sources.csv_files import write_report
from corvane.sources.tables import read_table
from corvane.workspace import new_temp_path

SENTIMENTS = ("negative", "neutral", "positive")


def _read_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_table(spark, data_dir, "tweets")
    return metrics.confusion_counts(tweets, "airline_sentiment", "first_rating")


def rating_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense confusion matrix, including zero counts and prediction-only classes."""
    return metrics.dense_confusion_matrix(_read_confusion_cells(spark, data_dir))


def rating_confusion_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    classes: Sequence[str] = SENTIMENTS,
) -> DataFrame:
    """Export the confusion matrix as a wide CSV report, overwriting any existing report."""
    report = metrics.pivot_confusion_matrix(
        _read_confusion_cells(spark, data_dir), classes, other="other"
    )
    return write_report(report, output or new_temp_path(spark, "report"))


def rating_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for each sentiment."""
    return metrics.per_class_metrics(
        _read_confusion_cells(spark, data_dir)
    ).withColumnRenamed("label", "sentiment")


def rating_overall_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and support-weighted F1, the metric used to tune classifiers."""
    return metrics.overall_metrics(_read_confusion_cells(spark, data_dir))
