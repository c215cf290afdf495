"""Test that each query with a reference SQL statement matches its rows, columns and types exactly."""

import importlib
import inspect

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

MODULES = (
    "files",
    "popularity",
    "catalog",
    "features",
    "recommendations",
    "similarity",
    "models",
    "updates",
)


def collect_reference_queries() -> dict:
    reference_queries = {}
    for module_name in MODULES:
        query_module = importlib.import_module(f"backshelf.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"backshelf.queries.{module_name}_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and name.upper() in statements:
                reference_queries[name] = (query, statements[name.upper()])
    return reference_queries


REFERENCE_QUERIES = collect_reference_queries()


@pytest.mark.parametrize(
    ("query", "sql"), list(REFERENCE_QUERIES.values()), ids=list(REFERENCE_QUERIES)
)
@pytest.mark.parametrize("case", ["sample", "odd", "huge", "empty"])
def test_query_matches_reference_sql(result, shop, sql, case):
    expected = run_sql(shop, sql)
    assert result.column_names == expected.column_names
    assert [field.type.id for field in result.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(result, expected)
    assert result.num_rows > 0 or case == "empty"


@pytest.mark.parametrize(
    ("name", "session"),
    [
        ("remove_stop_words", "spark"),
        ("remove_stop_words", "huge_spark"),
        ("description_tfidf", "spark"),
        ("shelf_recommendations_by_characters", "spark"),
    ],
)
def test_large_stop_word_list_join_matches_reference_sql(
    request, odd_shop, tmp_path, name, session
):
    tables, (query, sql) = generate_edge_case_tables(), REFERENCE_QUERIES[name]
    tables["stop_words"] += [(f"unused{i}",) for i in range(50_000)]
    assert_same_rows(
        query(request.getfixturevalue(session), write_tables(tmp_path, **tables)),
        run_sql(odd_shop, sql),
    )
