"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.llm.support.batches import BATCH_BYTES_KEY
from corvane.llm.support.weighted_sums import HOT_KEYS_CONF_KEY
from corvane.sources.tables import local_table, write_table

# Low limits, so that even a few rows produce many batches, many shards, and non-hot keys.
SMALL_BATCH_CONF = {
    BATCH_BYTES_KEY: 20_000,
    HOT_KEYS_CONF_KEY: 20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(n_words: int, seed: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  outer   and  inner spaces \n\n lines\r\nend ",
    "ÄÖÜ Straße İstanbul naïve no\xa0break 漢字かな 🙂 ▁mark ﬁ",
    "nul\0inside <s> </s> <unk>",
    "12345 !!! ---",
    "same " * 300,
    "x" * 30_000,
    random_text(25_000, seed=99),
]

# Edge-case texts, a duplicate row, one id with two texts, null ids and negative ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1_000),
    (2_000, random_text(80, seed=1)),
    (2_000, random_text(80, seed=1)),
    (2_000, random_text(70, seed=2)),
    (None, random_text(80, seed=1)),
    (None, random_text(60, seed=3)),
    (None, None),
    (-5, random_text(70, seed=2)),
]


def tokenise(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenise_lower(text: str | None) -> list[str]:
    return tokenise((text or "").translate(_LOWER))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Write the rows to a few Parquet files and return them as a DataFrame."""
    return write_table(local_table(spark, rows, schema).coalesce(3), None)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    common_names = ("key", "row", "found", "number", "node", "count", "weight", "a.b")
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in dict.fromkeys(common_names + names)),
    )
