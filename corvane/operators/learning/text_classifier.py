"""Text classification using logistic regression on hashed token counts or TF-IDF vectors.

Examples are rows with ``text`` and a label column. Scoring adds ``probability``, one value per
class in the order of ``classes``, and ``prediction``, the most probable class.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvane.concurrency import run_concurrently
from corvane.functions.text import classifier_tokens_sql
from corvane.operators.ordering import add_row_numbers
from corvane.operators.search import cosine
from corvane.operators.skew import find_hot_keys, salted_join
from corvane.sources.tables import local_table
from corvane.workspace import Stored

MAX_ITERATIONS = 10
# Limit the vocabulary size because MLlib holds the model as one dense array in every task.
MAX_TERMS = 100_000_000
# Below this many vectors per task, task startup overhead exceeds the processing time.
_MIN_VECTORS_PER_TASK = 50_000


@dataclass(frozen=True)
class Hyperparameters:
    """The number of hash buckets and the L2 regularization strength."""

    num_features: int = 1000
    reg_param: float = 0.1


def build_param_grid(
    bucket_counts: Sequence[int], reg_params: Sequence[float]
) -> tuple[Hyperparameters, ...]:
    """Return every combination of hash bucket count and L2 regularization strength."""
    return tuple(Hyperparameters(*pair) for pair in product(bucket_counts, reg_params))


# Default search space for hyperparameter tuning.
HASH_BUCKET_COUNTS = (10, 100, 1000)
REG_PARAMS = (0.1, 0.01)
PARAM_GRID = build_param_grid(HASH_BUCKET_COUNTS, REG_PARAMS)


def hashing_stages(stop_words: Collection[str], num_features: int) -> list[Transformer]:
    """Return stages that tokenise ``text``, drop stop words and hash ``tokens`` to ``features``."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    return [_tokeniser_stage(stop_words), hasher]


def fit(
    examples: DataFrame,
    label_col: str,
    classes: Sequence[str],
    stop_words: Collection[str],
    params: Hyperparameters = Hyperparameters(),
) -> PipelineModel:
    """Fit a pipeline that includes preprocessing and class names, so it can be saved standalone."""
    preprocessing = hashing_stages(stop_words, params.num_features)
    hashed = PipelineModel(preprocessing).transform(examples)
    vectors = Stored(
        hashed.select("features", _encode_label(label_col, classes)), "features"
    )
    classifier = _fit_logistic_regression(
        vectors.frame, vectors.rows, len(classes), params.reg_param
    )
    vectors.release()
    return PipelineModel([*preprocessing, classifier, _label_decoder_stage(classes)])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` to a batch or streaming DataFrame."""
    scored = model.transform(df)
    probability = F.col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)
    return scored.select(*df.columns, probability.alias("probability"), "prediction")


def has_classes(model: PipelineModel) -> bool:
    """Return False if the model was fitted on no examples and therefore predicts null."""
    return isinstance(model.stages[-1], IndexToString)


def save(model: PipelineModel, path: str) -> None:
    """Save a model for ``PipelineModel.load``, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)


def cross_validate(
    examples: DataFrame,
    label_col: str,
    classes: Sequence[str],
    stop_words: Collection[str],
    grid: Sequence[Hyperparameters] = PARAM_GRID,
    folds: int = 3,
) -> dict[Hyperparameters, list[float]]:
    """Return the weighted F1 on each held-out fold for every parameter combination.

    Examples must have a ``fold`` column. Texts are tokenised and hashed once for all fits, which
    run concurrently. An empty fold scores 0.
    """
    hashed = _HashedFolds(examples, label_col, classes, stop_words, grid, folds)
    scores = hashed.scores()
    hashed.table.release()
    return scores


def fit_tuned(
    examples: DataFrame,
    label_col: str,
    classes: Sequence[str],
    stop_words: Collection[str],
    grid: Sequence[Hyperparameters] = PARAM_GRID,
    folds: int = 3,
) -> PipelineModel:
    """Like `fit`, but use the best parameters from `cross_validate` and reuse its vectors."""
    hashed = _HashedFolds(examples, label_col, classes, stop_words, grid, folds)
    best_params = select_best_params(hashed.scores())
    classifier = hashed.fit(best_params, range(folds))
    hashed.table.release()
    preprocessing = hashing_stages(stop_words, best_params.num_features)
    return PipelineModel([*preprocessing, classifier, _label_decoder_stage(classes)])


class _HashedFolds:
    """A materialized table of each example's fold, label index and one vector per feature size."""

    def __init__(
        self,
        examples: DataFrame,
        label_col: str,
        classes: Sequence[str],
        stop_words: Collection[str],
        grid: Sequence[Hyperparameters],
        folds: int,
    ) -> None:
        if folds < 2:
            raise ValueError("Cross-validation needs at least two folds")
        feature_cols = {
            params.num_features: f"hashed_{params.num_features}" for params in grid
        }
        hashers = [
            HashingTF(inputCol="tokens", outputCol=feature_cols[n], numFeatures=n)
            for n in feature_cols
        ]
        hashed = PipelineModel([_tokeniser_stage(stop_words), *hashers]).transform(
            examples
        )
        vectors = hashed.select(
            "fold", _encode_label(label_col, classes), *feature_cols.values()
        )
        fold_counts = {
            f"n_{fold}": F.count_if(F.col("fold") == fold) for fold in range(folds)
        }
        self.table = Stored(
            vectors.sortWithinPartitions("fold"), "folds", **fold_counts
        )
        self._grid, self._n_classes = grid, len(classes)
        self._sizes = [self.table[name] for name in fold_counts]

    def fit(self, params: Hyperparameters, folds: Collection[int]) -> Transformer:
        n_rows = sum(self._sizes[fold] for fold in folds)
        return _fit_logistic_regression(
            self._vectors(params, folds), n_rows, self._n_classes, params.reg_param
        )

    def scores(self) -> dict[Hyperparameters, list[float]]:
        folds = range(len(self._sizes))
        trials = [partial(self._trial, *args) for args in product(self._grid, folds)]
        scores = iter(run_concurrently(self.table.frame.sparkSession, trials))
        return {params: [next(scores) for _ in folds] for params in self._grid}

    def _trial(self, params: Hyperparameters, held_out: int) -> float:
        if not self._sizes[held_out]:
            return 0.0
        model = self.fit(params, set(range(len(self._sizes))) - {held_out})
        validation_df = _coalesce_by_row_count(
            self._vectors(params, [held_out]), self._sizes[held_out]
        )
        evaluator = MulticlassClassificationEvaluator(
            labelCol="class_no", predictionCol="predicted_no"
        )
        return evaluator.evaluate(model.transform(validation_df))

    def _vectors(self, params: Hyperparameters, folds: Collection[int]) -> DataFrame:
        features = F.col(f"hashed_{params.num_features}").alias("features")
        return self.table.frame.filter(F.col("fold").isin(*folds)).select(
            "class_no", features
        )


def select_best_params(scores: dict[Hyperparameters, list[float]]) -> Hyperparameters:
    """Return the hyperparameters with the highest mean score, taking the first on a tie."""
    return max(scores, key=lambda params: fmean(scores[params]))


def extract_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the coefficients as (label, bucket, weight, intercept), one row per class and bucket.

    Probabilities are the softmax of the class scores, including for binary models.
    """
    classifier, label_decoder = model.stages[-2:]
    rows = []
    if isinstance(classifier, LogisticRegressionModel):
        # A binary model stores only the log-odds of the second class.
        scale_factors = np.array([-0.5, 0.5] if classifier.numClasses == 2 else [1.0])
        weights = scale_factors[:, None] * classifier.coefficientMatrix.toArray()
        intercepts = scale_factors * classifier.interceptVector.toArray()
        rows = list(
            zip(label_decoder.getLabels(), weights.tolist(), intercepts.tolist())
        )
    table = local_table(
        spark, rows, "label string, weights array<double>, intercept double"
    )
    return table.select(
        "label", F.posexplode("weights").alias("bucket", "weight"), "intercept"
    )


def classify_by_tfidf(
    examples: Stored,
    is_train: Column,
    label_col: str,
    classes: Sequence[str],
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a vocabulary and a classifier on the rows matching ``is_train``, then score all rows."""
    vectors = Stored(
        _add_tfidf_features(examples, is_train), "features", n=F.count_if(is_train)
    )
    train_df = vectors.frame.filter(is_train).select(
        "features", _encode_label(label_col, classes)
    )
    classifier = _fit_logistic_regression(
        train_df, vectors["n"], len(classes), reg_param
    )
    return predict(
        PipelineModel([classifier, _label_decoder_stage(classes)]), vectors.frame
    ).drop("features")


def _add_tfidf_features(examples: Stored, is_train: Column) -> DataFrame:
    """Add unit-length TF-IDF ``features``, computed once per distinct text.

    Each term has its own feature index. Raises ValueError if the vocabulary exceeds ``MAX_TERMS``.
    """
    df = examples.frame.withColumn("text_id", F.unhex(F.md5("text")))
    vocabulary = cosine.fit_vocabulary(df.filter(is_train))
    term_indices = add_row_numbers(
        vocabulary.terms.drop("idf"), [F.desc("df"), "term"], "index", start=0
    )
    n_terms = max(1, term_indices.count())
    if n_terms > MAX_TERMS:
        raise ValueError(
            f"A regression cannot hold {n_terms} terms; hash them with `fit` instead"
        )

    weights = cosine.unit_vectors(
        df.select("text_id", "text").distinct(), "text_id", vocabulary
    )
    entries = (
        salted_join(weights, term_indices, ["term"], vocabulary.hot)
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("entries"))
    )
    hot_keys = find_hot_keys(df, ["text_id"], at_most=examples.rows)
    # File name and row index distinguish duplicate rows, so salting can spread them across tasks.
    with_position = df.select("*", "_metadata.file_name", "_metadata.row_index")
    features = _sparse_vector(n_terms, F.col("entries.index"), F.col("entries.weight"))
    joined = salted_join(with_position, entries, ["text_id"], hot_keys, "left")
    return joined.select(*examples.frame.columns, features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector via JSON, so that no Python worker is needed."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.coalesce(indices, F.array()).alias("indices"),
        F.coalesce(values, F.array()).alias("values"),
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _add_columns_stage(columns_sql: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")


def _tokeniser_stage(stop_words: Collection[str]) -> Transformer:
    # HashingTF fails on null, and Spark may run a prediction filter before the null-text filter.
    return _add_columns_stage(
        f"coalesce({classifier_tokens_sql('text', stop_words)}, array()) AS tokens"
    )


def _encode_label(label_col: str, classes: Sequence[str]) -> Column:
    """Encode the label as a class index. Its metadata keeps classes with no rows in the model."""
    position = F.array_position(
        F.lit(list(classes)).cast("array<string>"), F.col(label_col)
    )
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    return (position - 1).cast("double").alias("class_no", metadata=metadata)


def _fit_logistic_regression(
    vectors: DataFrame, n_rows: int, n_classes: int, reg_param: float
) -> Transformer:
    """Fit a logistic regression model.

    With no rows or fewer than two classes, return a stage that outputs uniform probabilities.
    """
    if not n_rows or n_classes < 2:
        probability_sql = f"array_repeat(try_divide(1D, {n_classes}), {n_classes})"
        return _add_columns_stage(
            f"{probability_sql} AS probability, 0D AS predicted_no"
        )
    return LogisticRegression(
        labelCol="class_no",
        predictionCol="predicted_no",
        maxIter=MAX_ITERATIONS,
        regParam=reg_param,
    ).fit(_coalesce_by_row_count(vectors, n_rows))


def _label_decoder_stage(classes: Sequence[str]) -> Transformer:
    if not classes:
        return _add_columns_stage("string(NULL) AS prediction")
    return IndexToString(
        inputCol="predicted_no", outputCol="prediction", labels=list(classes)
    )


def _coalesce_by_row_count(vectors: DataFrame, n_rows: int) -> DataFrame:
    return vectors.coalesce(max(1, math.ceil(n_rows / _MIN_VECTORS_PER_TASK)))
