"""Class distributions and classification metrics, computed from counts pre-aggregated per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane import settings
from corvane.functions.information import weighted_entropy, n_log_n
from corvane.operators.ordering import add_running_totals
from corvane.sources.tables import local_table
from corvane.workspace import Stored

MAX_CLASSES = 10_000


def class_names(df: DataFrame, *columns: str) -> list[str]:
    """Return the distinct class labels sorted by code point; raise if over ``MAX_CLASSES``."""
    labels = df.select(F.explode(F.array(*columns))).dropna().distinct()
    rows = labels.orderBy(labels.columns).take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"{' and '.join(columns)} hold more than {MAX_CLASSES} classes"
        )
    return [row[0] for row in rows]


def _majority_label(label_col: str, count_col: str) -> Column:
    """Return the non-null label with the highest count, breaking ties by smallest label."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("lack"), F.col(label_col).alias("label")
    )
    return F.min(F.when(F.col(label_col).isNotNull(), sort_key))["label"]


def class_profile(df: DataFrame, group: str, label_col: str) -> DataFrame:
    """Return (group, n_rows, n_labelled, n_classes, majority, entropy) for each group.

    Rows with a null label count as unlabelled.
    """
    n_labelled = F.when(F.col(label_col).isNotNull(), F.col("count")).otherwise(0)
    total_entropy = n_log_n(F.sum(n_labelled)) - F.sum(n_log_n(n_labelled))
    return (
        df.groupBy(group, label_col)
        .count()
        .groupBy(group)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(n_labelled).alias("n_labelled"),
            F.count(label_col).alias("n_classes"),
            _majority_label(label_col, "count").alias("majority"),
            F.try_divide(total_entropy, F.sum(n_labelled)).alias("entropy"),
        )
    )


def term_information_gain(
    examples: DataFrame, terms: Column, label_col: str
) -> DataFrame:
    """Return (term, n_holders, gain, majority): each term's information gain about the label.

    Mutual information is symmetric, so it is computed as H(term) - H(term | label). A class that
    never contains the term adds nothing to the conditional entropy, which keeps the counts sparse.
    """
    class_sizes = examples.groupBy(label_col).agg(F.count("*").alias("class_size"))
    classes = Stored(
        class_sizes, "classes", n=F.coalesce(F.sum("class_size"), F.lit(0))
    )
    doc_terms = examples.select(
        label_col, F.explode(F.array_distinct(terms)).alias("term")
    )
    counts = doc_terms.groupBy("term", label_col).count().join(classes.frame, label_col)
    count = F.col("count")
    doc_freq = F.sum("count")
    n_docs = F.lit(classes["n"])
    within_class_entropy = F.sum(weighted_entropy([count, F.col("class_size") - count]))
    gain = (
        weighted_entropy([doc_freq, n_docs - doc_freq]) - within_class_entropy
    ) / n_docs
    return counts.groupBy("term").agg(
        doc_freq.alias("n_holders"),
        F.greatest(gain, F.lit(0.0)).alias("gain"),
        _majority_label(label_col, "count").alias("majority"),
    )


def confusion_counts(
    df: DataFrame, actual_col: str, predicted_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return (actual, predicted, n) per group for observed label pairs, excluding null labels."""
    pairs = df.select(*groups, actual_col, predicted_col).toDF(
        *groups, "actual", "predicted"
    )
    valid_pairs = pairs.dropna(subset=["actual", "predicted"])
    return valid_pairs.groupBy(*pairs.columns).agg(F.count("*").alias("n"))


def dense_confusion_matrix(cells: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Zero-fill missing (actual, predicted) pairs over the classes in ``cells`` and ``also``.

    Classes are indexed and each generates its own matrix row, so parallelism scales with the
    number of classes.
    """
    spark = cells.sparkSession
    extra_cells = local_table(
        spark, [(name, name, 0) for name in also], cells.schema.toDDL()
    )
    stacked = cells.union(extra_cells).selectExpr(
        "stack(2, actual, predicted, n, predicted, actual, 0L) AS (actual, predicted, n)"
    )
    sparse_cells = Stored(stacked, "cells", k=F.count_distinct("actual"))
    n_classes = sparse_cells["k"]
    classes = sparse_cells.frame.selectExpr("actual", "1 AS classes").distinct()
    indexed = add_running_totals(
        classes, [], ["actual"], ["classes"], at_most=n_classes
    )
    zeros = (
        classes.repartition(
            math.ceil(n_classes * n_classes / settings.task_rows(spark)) or 1
        )
        .selectExpr("actual", f"explode(sequence(0, {n_classes - 1})) AS no", "0L AS n")
        .join(indexed.selectExpr("classes_before AS no", "actual AS predicted"), "no")
    )
    all_cells = sparse_cells.frame.unionByName(zeros.drop("no"))
    return all_cells.groupBy("actual", "predicted").agg(F.sum("n").alias("n"))


def pivot_confusion_matrix(
    cells: DataFrame, classes: Sequence[str], other: str | None = None
) -> DataFrame:
    """Pivot to one row per actual class and one column per predicted class in ``classes``.

    If ``other`` is given, the remaining predictions are summed into a column of that name. A
    class that appears only as a prediction gets a row of zeros.
    """
    predicted, n = F.col("predicted"), F.col("n")
    columns = [(name, predicted == name) for name in classes]
    if other:
        columns.append((other, ~predicted.isin(list(classes))))
    column_names = _disambiguate_column_names(
        ["actual", *(name for name, _ in columns)]
    )
    stacked = cells.selectExpr(
        "predicted", "stack(2, actual, n, predicted, 0L) AS (actual, n)"
    )
    sums = [F.sum(F.when(condition, n).otherwise(0)) for _, condition in columns]
    pivoted = (
        stacked.groupBy("actual").agg(*sums)
        if sums
        else stacked.select("actual").distinct()
    )
    return pivoted.toDF(*column_names)


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to names that are empty or repeat an earlier name, ignoring case.

    Spark cannot write columns whose names differ only in case.
    """
    unique_names = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def per_class_metrics(cells: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return counts, precision, recall and F1 per group and ``label``; division by zero gives 0."""
    stacked = cells.selectExpr(
        *groups,
        """stack(2, actual, n, 0L, if(actual = predicted, n, 0L), predicted, 0L, n, 0L)
           AS (label, n_actual, n_predicted, n_correct)""",
    )
    counts = [
        F.sum(name).alias(name) for name in ("n_actual", "n_predicted", "n_correct")
    ]
    return (
        stacked.groupBy(*groups, "label")
        .agg(*counts)
        .selectExpr(
            "*",
            "coalesce(try_divide(n_correct, n_predicted), 0) AS precision",
            "coalesce(try_divide(n_correct, n_actual), 0) AS recall",
            "coalesce(try_divide(2 * n_correct, n_actual + n_predicted), 0) AS f1",
        )
    )


def overall_metrics(cells: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return (n, n_correct, accuracy, weighted_f1) per group, weighting F1 by class support."""
    n, n_correct = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("n_actual", "n_correct")
    )
    return (
        per_class_metrics(cells, groups)
        .groupBy(*groups)
        .agg(
            n.alias("n"),
            n_correct.alias("n_correct"),
            F.try_divide(n_correct, n).alias("accuracy"),
            F.try_divide(F.sum(F.col("f1") * F.col("n_actual")), n).alias(
                "weighted_f1"
            ),
        )
    )
