"""Helpers for building input tables and comparing results."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from backshelf.operators.tfidf import Corpus
from backshelf.scratch import literal_table

CATEGORIES_TYPE = pa.list_(pa.list_(pa.string()))
RATING_FIELDS = [
    ("user_id", pa.string()),
    ("item_id", pa.string()),
    ("rating", pa.float64()),
    ("ts", pa.int64()),
]
LINE_FIELDS = [("line_id", pa.int64()), ("line", pa.string())]
CONTENT_FIELDS = [("categories", CATEGORIES_TYPE), ("description", pa.string())]
TABLE_SCHEMAS = {
    "ratings": RATING_FIELDS,
    "rating_lines": LINE_FIELDS,
    "rating_feed": [
        ("event_id", pa.int64()),
        *RATING_FIELDS,
        ("received_ts", pa.int64()),
    ],
    "products": [("item_id", pa.string()), *CONTENT_FIELDS],
    "metadata_lines": LINE_FIELDS,
    "product_changes": [
        ("change_id", pa.int64()),
        ("item_id", pa.string()),
        ("changed_ts", pa.int64()),
        ("is_removed", pa.bool_()),
        *CONTENT_FIELDS,
    ],
    "stop_words": [("word", pa.string())],
    "start_centers": [
        ("cluster_id", pa.int64()),
        ("term", pa.string()),
        ("weight", pa.float64()),
    ],
    "embeddings": [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ],
}


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, fields in TABLE_SCHEMAS.items():
        schema = pa.schema(fields)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def runs(query, *cases: str):
    """Parametrize a test so the ``result`` fixture holds the output of ``query`` for each named case."""
    return pytest.mark.parametrize(
        ("query", "case"), [(query, case) for case in cases], ids=cases
    )


def create_documents(spark, texts: list[str]):
    """Create a DataFrame with one row per text: a sequential ``item_id`` and the whitespace-split ``words``."""
    rows = [(str(i), text.split()) for i, text in enumerate(texts)]
    return literal_table(spark, rows, "item_id string, words array<string>")


def build_corpus(spark, texts: list[str]) -> Corpus:
    """Fit a TF-IDF corpus on ``texts``."""
    return Corpus.fit(create_documents(spark, texts), F.col("words"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [
        tuple(row) for row in (table.collect() if hasattr(table, "collect") else table)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``directory``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, (float, list)) and value is not None
    ]
    return exact_values, repr(_round_for_sorting(row))


def _round_for_sorting(value):
    if isinstance(value, (list, tuple)):
        return [_round_for_sorting(element) for element in value]
    return f"{value + 0.0:.4g}" if isinstance(value, float) else value


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def collect_task_metrics(spark, job) -> dict[str, int]:
    """Run a job and sum its shuffle write bytes (``shuffled``) and result bytes sent to the driver (``returned``)."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    # Skipped stages may already have been evicted from Spark's status store.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for info in jobs for stage_id in info.stageIds},
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return {
        "shuffled": sum(stage.shuffleWriteBytes() for stage in stages),
        "returned": sum(stage.resultSize() for stage in stages),
    }
