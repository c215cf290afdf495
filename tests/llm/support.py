"""Synthetic text and DataFrame helpers for testing the training-data operators."""

import os
import random
from itertools import product

import duckdb
from pyspark.sql import functions as F

from backshelf.llm.tables import SCHEMAS
from backshelf.scratch import literal_table

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba ke li mo nu ra se ti vo zé".split(), repeat=3)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "\n",
    "x",
    "Ünï çödé 😀 漢字 nbsp",
    "a\r\nb\x0bc\x0cd\x00e",
]


def prose(seed, n_words: int = 80) -> str:
    """Generate a line of synthetic words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def documents(spark, rows):
    """Create a DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    return literal_table(spark, list(rows), "doc_id bigint, text string").repartition(3)


def with_extra_columns(df, *column_names: str):
    """Add a column containing the string literal ``extra`` for each given name."""
    return df.withColumns({name: F.lit("extra") for name in column_names})


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the training-data tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if os.path.exists(f"{data_dir}/{name}.parquet"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
