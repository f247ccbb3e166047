"""Jobs that load, split and profile tweets and their labels."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvane.functions.information import GAIN_DECIMALS
from corvane.functions.text import lowercase_words
from corvane.operators.books.entities import extract_entities
from corvane.operators.learning import metrics
from corvane.operators.learning.text_classifier import hashing_stages
from corvane.operators.ordering import add_row_numbers, top_k_per_group
from corvane.operators.sampling import random_split
from corvane.operators.skew import ensure_min_partitions
from corvane.sources.csv_files import read_csv_with_header
from corvane.sources.tables import read_stop_words, read_table

LABEL = "airline_sentiment"


def filter_tweets_with_text(tweets: DataFrame) -> DataFrame:
    """Select the modelling columns and drop tweets with null text. Empty strings are kept."""
    return tweets.select("tweet_id", "text", LABEL).filter(F.col("text").isNotNull())


def labelled(tweets: DataFrame) -> DataFrame:
    """Return the tweets whose text and label are both non-null."""
    return filter_tweets_with_text(tweets).filter(F.col(LABEL).isNotNull())


def load_tweets(spark: SparkSession, tweets: str, multi_line: bool = True) -> DataFrame:
    """Read tweet CSV files, including multiline quoted fields, and drop rows with null text."""
    return filter_tweets_with_text(read_csv_with_header(spark, tweets, multi_line))


def tweet_random_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 1
) -> DataFrame:
    """Split the tweets into train and test sets, deterministically for a given seed."""
    return random_split(
        filter_tweets_with_text(read_table(spark, data_dir, "tweets")), test_share, seed
    )


def sentiment_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sentiment classes by descending frequency, with their counts and proportions."""
    tweets = labelled(read_table(spark, data_dir, "tweets"))
    counts = tweets.groupBy(LABEL).agg(F.count("*").alias("n"))
    indexed = add_row_numbers(counts, [F.desc("n"), LABEL], "label", start=0)
    share = F.col("n") / indexed.agg(F.sum("n")).scalar()
    return indexed.select(LABEL, F.col("label").cast("int"), "n", share.alias("share"))


def tweet_hashed_features(
    spark: SparkSession, data_dir: str, buckets: int = 1000
) -> DataFrame:
    """Return each tweet's hashed token counts, which the classifier uses as features."""
    hashing_pipeline = PipelineModel(
        hashing_stages(read_stop_words(spark, data_dir), buckets)
    )
    tweets = ensure_min_partitions(
        filter_tweets_with_text(read_table(spark, data_dir, "tweets"))
    )
    hashed = hashing_pipeline.transform(tweets).withColumn(
        "features", F.unwrap_udt("features")
    )
    return hashed.select(
        "tweet_id",
        "text",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.col("features.indices").alias("buckets"),
        F.col("features.values").cast("array<int>").alias("counts"),
    )


def sentiment_bucket_tokens(
    spark: SparkSession, data_dir: str, buckets: int = 1000, k: int = 3
) -> DataFrame:
    """Return the ``k`` most frequent tokens per hash bucket, to help interpret model weights."""
    tokeniser, hasher = hashing_stages(read_stop_words(spark, data_dir), buckets)
    tweets = tokeniser.transform(
        ensure_min_partitions(labelled(read_table(spark, data_dir, "tweets")))
    )
    counts = tweets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    hashed = hasher.transform(counts.withColumn("tokens", F.array("token")))
    token_buckets = hashed.withColumn("bucket", F.unwrap_udt("features")["indices"][0])
    top_tokens = top_k_per_group(
        token_buckets, ["bucket"], [F.desc("count"), "token"], k
    )
    return top_tokens.selectExpr("bucket", "rank", "token", "count AS n")


def airline_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each airline's labels: number of classes, majority class and entropy."""
    return metrics.class_profile(
        read_table(spark, data_dir, "tweets"), "airline", LABEL
    )


def sentiment_term_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of each term's presence with respect to sentiment."""
    tweets = ensure_min_partitions(labelled(read_table(spark, data_dir, "tweets")))
    tokens = lowercase_words("text", read_stop_words(spark, data_dir))
    gains = metrics.term_information_gain(tweets, tokens, LABEL).withColumnRenamed(
        "n_holders", "n_tweets"
    )
    return gains.withColumn("gain", F.round("gain", GAIN_DECIMALS))


def tweet_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment distribution of the tweets that mention each entity."""
    tweets = labelled(read_table(spark, data_dir, "tweets"))
    mentions = tweets.select(
        F.explode(F.array_distinct(extract_entities("text"))).alias("entity"), LABEL
    )
    counts = mentions.groupBy("entity", LABEL).agg(F.count("*").alias("n_tweets"))
    entity_total = F.sum("n_tweets").over(Window.partitionBy("entity"))
    return counts.withColumn("share", F.col("n_tweets") / entity_total)
