"""Streaming sentiment scoring and rating accuracy monitoring for tweets."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.operators.learning.text_classifier import predict, save
from corvane.plans.sentiment import fit_classifier_from_dir
from corvane.plans.tweets import LABEL, filter_tweets_with_text
from corvane.sources.tables import stream_table
from corvane.streaming.runner import Target, run_stream
from corvane.streaming.sinks import stream_aggregate_to_table, get_or_create_artifact


def stream_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score incoming tweets with a saved ``model``, by default one fitted on all labelled data."""
    target = target or Target.fresh(spark)

    def fit_and_save(location: str) -> None:
        save(fit_classifier_from_dir(spark, data_dir), location)

    classifier = PipelineModel.load(
        model or get_or_create_artifact(spark, target, "model", fit_and_save)
    )
    predictions = predict(
        classifier, filter_tweets_with_text(stream_table(spark, data_dir, "tweets"))
    )
    output_df = predictions.withColumn("confidence", F.array_max("probability")).drop(
        "probability"
    )
    run_stream(
        output_df.writeStream.format("parquet").option("path", target.output), target
    )
    return spark.read.schema(output_df.schema).parquet(target.output)


def stream_daily_rating_accuracy(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Maintain daily first-rating accuracy per airline. Late tweets are counted by event date."""
    rated_tweets = stream_table(spark, data_dir, "tweets").dropna(
        subset=[LABEL, "first_rating"]
    )
    n = F.count("*")
    n_correct = F.count_if(F.col(LABEL) == F.col("first_rating"))
    daily_accuracy = rated_tweets.groupBy(
        "airline", F.col("tweet_created").cast("date").alias("tweet_day")
    ).agg(n.alias("n"), n_correct.alias("n_correct"), (n_correct / n).alias("accuracy"))
    return stream_aggregate_to_table(
        daily_accuracy, ["airline", "tweet_day"], target or Target.fresh(spark)
    )
