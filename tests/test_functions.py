"""Unit tests for the column expressions."""

import pytest

from backshelf.functions import categories, numeric, text
from backshelf.scratch import literal_table
from tests.support import session_settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = literal_table(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_words_extracts_lowercase_alphanumeric_tokens(spark):
    actual = evaluate_expression(
        spark,
        text.words("x", ["the"]),
        ["The kid's CAFÉ_2 <b>冒険</b>", "cafés", "", "the ★"],
    )
    assert actual == [
        ["kid", "s", "café", "2", "b", "冒険", "b"],
        ["cafe", "s"],
        [],
        [],
    ]


def test_characters_splits_into_code_points(spark):
    assert evaluate_expression(spark, text.characters("x"), ["a 🎮\n", ""]) == [
        ["a", " ", "🎮", "\n"],
        [],
    ]


def test_remove_stop_words_matches_whole_tokens_only(spark):
    cleaned = text.remove_stop_words("x", ["the", "it's", "a\\b"])
    actual = evaluate_expression(
        spark, cleaned, ["The the the, game game", " the\x0b\tit's a\\b", "the end"]
    )
    assert actual == ["The the, game game", "", "the end"]


def test_fields_are_split_on_every_colon(spark):
    lines = ['{"a": "b:c"}', "no colon", "ends:", ""]
    assert evaluate_expression(spark, text.first_field("x"), lines) == [
        '{"a"',
        "no colon",
        "ends",
        "",
    ]
    assert evaluate_expression(spark, text.last_field("x"), lines) == [
        'c"}',
        "no colon",
        "",
        "",
    ]
    assert evaluate_expression(spark, text.field_count("x"), lines) == [3, 1, 2, 1]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            categories.categories_text,
            ["[['A', 'Kid's'], [], None, ['A', None, '']]", "[]", "[[]]", None],
        ),
        (categories.labels, [["A", "Kid's", "A", ""], [], [], None]),
        (categories.shelf, ["Kid's", None, None, None]),
        (categories.category_nodes, [[["A"], ["A", "Kid's"]], [], [], None]),
    ],
)
def test_category_expressions(spark, function, expected):
    values = [[["A", "Kid's"], [], None, ["A", None, ""]], [], [[]], None]
    assert (
        evaluate_expression(spark, function("x"), values, "array<array<string>>")
        == expected
    )


def test_non_finite_values_become_null(spark):
    values = [-1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(
        spark, numeric.finite_or_null("x"), values, "double"
    ) == [-1.5, None, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        dates = evaluate_expression(
            spark,
            numeric.utc_date("x").cast("string"),
            [-1, 86_399, 86_400, 2**62],
            "bigint",
        )
    assert dates == ["1969-12-31", "1970-01-01", "1970-01-02", None]
