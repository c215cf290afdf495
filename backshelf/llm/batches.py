"""Run NumPy kernels over a text column in slices, so that task memory is independent of input size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a kernel's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
# The executor and Python worker each hold several off-heap copies of a batch, and Spark's default limit is 64 MiB.
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# With vectored reads, each I/O thread retains an off-heap buffer as large as a row group's entire text column.
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id bigint, text string"``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays given in schema order."""
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def lists(values: Any, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield ``(row_slice, texts)`` pairs of about ``max_bytes`` each, never splitting a text. Nulls become empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = pc.binary_length(texts).to_numpy() + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end]


def limit_native_memory(spark: SparkSession) -> None:
    """Cap the Arrow batch size and disable vectored Parquet reads, without overriding existing session settings."""
    for setting, value in {
        BATCH_BYTES_SETTING: BATCH_BYTES,
        VECTORED_READS_SETTING: False,
    }.items():
        if all(
            spark.conf.get(key, None) is None
            for key in (setting, f"spark.hadoop.{setting}")
        ):
            spark.conf.set(setting, value)


def prepare_text_column(df: DataFrame, source: str = "text") -> Column:
    """Return the ``source`` column as valid UTF-8. Also applies `limit_native_memory` to the session."""
    limit_native_memory(df.sparkSession)
    return F.make_valid_utf8(F.col(source).cast("string"))


def with_text_columns(
    df: DataFrame,
    kernel: Callable[[pa.LargeStringArray], Sequence[Any]],
    ddl: str,
    source: str = "text",
) -> DataFrame:
    """Add the columns in ``ddl``, computed by ``kernel`` with one value per row. Only the text is sent to Python."""
    schema = arrow_schema(ddl)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        outputs = [
            build_record_batch(kernel(chunk), schema).to_struct_array()
            for _, chunk in iter_text_slices(texts)
        ]
        return pa.concat_arrays(outputs)

    result = F.arrow_udf(apply_kernel, StructType.fromDDL(ddl))(
        prepare_text_column(df, source)
    )
    return df.withColumns({name: result[name] for name in schema.names})


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence[Any]],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``kernel`` over each slice, passing ``text`` positionally and the other columns as keyword arguments."""
    schema = arrow_schema(ddl)
    other_cols = [name for name in df.columns if name != "text"]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], max_bytes):
                yield build_record_batch(
                    kernel(
                        texts, **{name: batch[name][row_slice] for name in other_cols}
                    ),
                    schema,
                )
            # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return df.withColumn("text", prepare_text_column(df)).mapInArrow(apply_kernel, ddl)
