"""Intermediate tables in the cluster's shared checkpoint directory.

Results used by multiple steps are written once as Parquet under ``spark.checkpoint.dir``. Unlike a cache, a
scratch table survives executor loss, lets later steps read only the columns they need, and has an exactly known
size, which determines whether it can be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from backshelf.sources.filesystem import FileSystem, TemporaryFolder, child

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BYTES_PER_FIELD = 12

_Result = TypeVar("_Result")


class TableSize(NamedTuple):
    """Row count and uncompressed size of a table. ``n_bytes`` is None for deeply nested schemas."""

    n_rows: int
    n_bytes: int | None


_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, purpose: str = "table") -> str:
    """Return a unique path in the shared directory, cleaned up when the scratch scope or application ends."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return child(folder.path, f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Long-running jobs need this cleanup."""
    path = scratch_path(spark, "scope")
    folder = FileSystem(spark, path).make_temporary_folder(path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def releases_scratch(job: Callable[..., _Result]) -> Callable[..., _Result]:
    """Wrap a job in a `scratch_scope`. It must take the session first and return only data stored elsewhere."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> _Result:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return materialize_with(rows)[0]


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Call `materialize` unless the DataFrame has already been written or measured."""
    return rows if rows in _size_cache else materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate files.

    Its scratch tables are deleted at the end. Each step's shuffle files are deleted as soon as that step has
    written its result, instead of waiting for the next JVM garbage collection.
    """
    path = scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return write_table(compute(), path)[0]
    finally:
        if previous_setting != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def materialize_with(
    rows: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named SQL aggregates in the same pass."""
    return write_table(rows, scratch_path(rows.sparkSession), **totals)


def write_table(
    rows: DataFrame, path: str, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new Parquet table. Return a DataFrame over it and the named SQL aggregates observed while writing."""
    observation = Observation()
    metric_exprs = {**totals, **_size_aggregates(rows.schema)}
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    observed_df.write.parquet(path)
    metrics = observation.get
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _size_cache[written_df] = TableSize(metrics["table_rows"], metrics["table_bytes"])
    return written_df, {name: metrics[name] for name in totals}


def get_table_size(rows: DataFrame) -> TableSize:
    """Return a table's size. This scans the table unless the size is cached, as it is after a write."""
    if rows not in _size_cache:
        _size_cache[rows] = TableSize(
            *rows.selectExpr(*_size_aggregates(rows.schema).values()).first()
        )
    return _size_cache[rows]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]] | pa.Table, schema: str
) -> DataFrame:
    """Create a DataFrame of settings or model parameters, using Arrow so that scans need no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        )
    df = spark.createDataFrame(rows, spark_schema)
    _size_cache[df] = TableSize(
        rows.num_rows, rows.nbytes + rows.num_rows * BYTES_PER_FIELD * len(spark_schema)
    )
    return df


def _size_aggregates(schema: StructType) -> dict[str, str]:
    size_exprs = [f"count(*) * {BYTES_PER_FIELD * (len(schema) + 1)}"]
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(sum(octet_length(`{field.name}`)), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(
                f"coalesce(sum(array_size(`{field.name}`)), 0) * {BYTES_PER_FIELD}"
            )
        elif not isinstance(data_type, AtomicType):
            size_exprs.append("CAST(NULL AS bigint)")
    return {"table_rows": "count(*)", "table_bytes": " + ".join(size_exprs)}


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        path = child(_get_shared_folder(spark), f"backshelf-{uuid.uuid4().hex}")
        _application_folders[app_id] = FileSystem(spark, path).make_temporary_folder(
            path
        )
    return _application_folders[app_id]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
