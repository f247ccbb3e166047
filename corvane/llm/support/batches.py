"""Helpers for processing texts with NumPy in size-bounded batches and adding result columns."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from corvane import settings

BATCH_BYTES_KEY = "spark.corvane.batchBytes"
_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
ROW_BYTES = 64

Fields = dict[str, np.ndarray | pa.Array | list]


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size in bytes of text. A task needs up to 40 times that in memory."""
    return settings.get_positive_int(spark, BATCH_BYTES_KEY, 6 << 20)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at the text batch size, unless the session sets a limit.

    Spark's default is up to ten times larger, and both the JVM and Python buffer it off-heap.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, get_batch_bytes(spark))


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``batch_bytes`` of ``text``, without splitting a text.

    Batch boundaries depend only on the row sequence, not on how the input was batched.
    """
    pending, bytes_seen = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        end_offsets = bytes_seen + np.cumsum(sizes)
        start = 0
        for boundary in (
            np.flatnonzero(
                end_offsets // batch_bytes > (end_offsets - sizes) // batch_bytes
            )
            + 1
        ):
            yield pa.concat_batches([*pending, batch[start:boundary]])
            pending, start = [], boundary
        if start < len(batch):
            pending.append(batch[start:])
        bytes_seen += sizes.sum()
    if pending:
        yield pa.concat_batches(pending)


def arrow_struct_type(schema_ddl: str) -> pa.StructType:
    """Convert a DDL schema string to an Arrow struct type."""
    return to_arrow_type(StructType.fromDDL(schema_ddl))


def to_struct_array(values: Fields, struct_type: pa.StructType) -> pa.StructArray:
    """Combine named arrays of equal length into a struct array."""
    columns = [pa.array(values[field.name], field.type) for field in struct_type]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def to_list_array(row_indices: np.ndarray, n_rows: int, items: Fields) -> pa.ListArray:
    """Group ``items`` into ``n_rows`` lists of structs by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(items.values()), list(items))
    return pa.ListArray.from_arrays(offsets, structs)


def apply_text_udf(
    column: str,
    compute: Callable[[pa.Array], Fields],
    result_schema: str,
    batch_bytes: int,
) -> Column:
    """Run ``compute`` on batches of about ``batch_bytes``, giving a ``result_schema`` struct per text."""
    result_type = arrow_struct_type(result_schema)

    def compute_in_batches(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], batch_bytes)
        results = [
            to_struct_array(compute(batch["text"]), result_type) for batch in batches
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    # Mark as nondeterministic, or filter pushdown on a result field would evaluate the UDF twice.
    return F.arrow_udf(compute_in_batches, result_schema).asNondeterministic()(
        sanitize_utf8(column)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
