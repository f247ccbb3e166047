"""Classify text quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvane.llm.kneser_ney import KneserNey
from corvane.llm.support.batches import temp_column_name
from corvane.operators.skew import broadcast_if_small
from corvane.workspace import Stored

# Perplexities are quantized on a log scale with this many steps per factor of ten.
_STEPS = 10_000
_STEPS_PER_BAND = 200


def fit_trusted_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_documents: int | None = None,
    order: int = 3,
    seed: int = 0,
) -> KneserNey:
    """Train on every document whose ``doc_id`` is in ``trusted``.

    Null and duplicate ids are ignored. For a trial run, ``max_documents`` takes a seeded id sample.
    """
    ids = trusted.select("doc_id").dropna().distinct()
    if max_documents is not None:
        ids = ids.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_documents
        )
    training_docs = docs.join(
        broadcast_if_small(ids, ids.count()), "doc_id", "left_semi"
    )
    return KneserNey.fit(training_docs, order)


def classify_quality(
    docs: DataFrame, model: KneserNey, quantile: float = 0.9
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``perplexity``, a per-language ``threshold`` and ``kept``.

    The threshold is the given ``quantile`` of perplexity over documents with the same ``lang``,
    rounded up by at most 0.03%. Documents at or below it are kept, so ties are never split. A null
    ``lang`` forms its own group. Null and empty texts are scored as a single end token.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"The quantile must be above 0 and at most 1, not {quantile}")
    scored = Stored(model.perplexities(docs), "perplexities").frame
    group_col = temp_column_name()
    cutoff_col = temp_column_name()
    step = F.ceil(F.log10("perplexity") * _STEPS)
    steps = scored.select(F.struct("lang").alias("group"), step.alias("step"))
    thresholds = Stored(
        quantile_steps(steps, quantile).toDF(group_col, cutoff_col), "thresholds"
    )
    threshold_lookup = broadcast_if_small(thresholds.frame, thresholds.rows)
    with_thresholds = scored.withColumn(group_col, F.struct("lang")).join(
        threshold_lookup, group_col
    )
    output_cols = {
        "threshold": F.pow(10, F.col(cutoff_col) / _STEPS),
        "kept": step <= F.col(cutoff_col),
    }
    return with_thresholds.withColumns(output_cols).drop(group_col, cutoff_col)


def quantile_steps(steps: DataFrame, quantile: float) -> DataFrame:
    """Return the lowest integer ``step`` per ``group`` whose cumulative row share reaches ``quantile``.

    The search first finds the band of steps and then the step within it, so a single task handles
    only a few hundred counts per group.
    """
    band = F.floor(F.col("step") / _STEPS_PER_BAND)
    histogram = steps.groupBy("group", "step").count().withColumn("band", band)
    group_window = Window.partitionBy("group")
    bands = histogram.groupBy("group", "band").agg(F.sum("count").alias("size"))
    rows_before = F.sum("size").over(group_window.orderBy("band")) - F.col("size")
    cumulative_bands = bands.withColumns(
        {"before": rows_before, "total": F.sum("size").over(group_window)}
    )

    def reaches_quantile(extra_rows: Column | int) -> Column:
        return (F.col("before") + extra_rows) / F.col("total") >= quantile

    cutoff_bands = cumulative_bands.filter(
        ~reaches_quantile(0) & reaches_quantile(F.col("size"))
    )
    candidates = histogram.join(cutoff_bands, ["group", "band"])
    running_totals = candidates.withColumn(
        "so_far", F.sum("count").over(group_window.orderBy("step"))
    )
    qualifying_steps = running_totals.filter(reaches_quantile(F.col("so_far")))
    return qualifying_steps.groupBy("group").agg(F.min("step").alias("step"))
