"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

- documents: doc_id, text, lang, source, n_chars
- embeddings: vec_id, embedding, label
- pages: page_id, url, html
- benchmark: item_id, text
- labels: doc_id, quality (1 for high-quality text), toxic (1 for text to exclude from training)
"""

from pyspark.sql import DataFrame, SparkSession

from corvane.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))
