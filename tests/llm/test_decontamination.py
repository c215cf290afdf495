"""Tests for detecting leaked and reparameterised benchmark items. All questions are synthetic."""

import pytest

from backshelf.llm import decontamination
from backshelf.llm.decontamination import Decontaminator
from backshelf.scratch import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_same_rows

QUESTION_TEMPLATE = "{0} walks {1} {2} to school while {3} walks {4} {5} more than {6} does. How many {7} does {8} walk in total?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 5, "miles", "Tom", "miles", "Ann"
)
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Jane", "1,500", "m", "Bo", "twenty-one", "m", "Mary Jane", "m", "Bo"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Eve", 3, "kg", "Bo", 5, "hours", "Max", "liters", "Ida"
)
PASSAGE = prose("item", 40)
SHORT_QUESTION = "name the largest moon of ours"


def benchmark(spark, *extra_rows):
    rows = [(1, ORIGINAL_QUESTION), (2, PASSAGE), (3, SHORT_QUESTION), *extra_rows]
    return literal_table(spark, rows, "item_id bigint, text string")


def surround_with_prose(text, seed=0):
    return f"{prose(seed, 30)} {text} {prose(seed + 1, 30)}"


def test_locates_leaks_and_requires_consistent_slot_values(spark):
    words = PASSAGE.split()
    texts = {
        1: surround_with_prose(ORIGINAL_QUESTION),
        2: surround_with_prose(REWRITTEN_QUESTION),
        3: surround_with_prose(ORIGINAL_QUESTION.upper().replace(" ", " ,\n")),
        4: surround_with_prose(" ".join(words[10:30])),
        5: surround_with_prose(" ".join([*words[:10], "inserted", *words[10:20]])),
        6: surround_with_prose(SHORT_QUESTION),
        7: surround_with_prose(INCONSISTENT_QUESTION),
        8: surround_with_prose(" ".join(words[:12])),
        9: surround_with_prose(
            "Tom walks 3 miles to the shop and Ann stays at home for 5 days."
        ),
    }
    leaks = (
        Decontaminator()
        .leaks(documents(spark, texts.items()), benchmark(spark))
        .collect()
    )
    assert {
        row.doc_id: (row.item_id, row.coverage, row.is_reparameterised) for row in leaks
    } == {
        1: (1, 1.0, False),
        2: (1, 1.0, True),
        3: (1, 1.0, False),
        4: (2, 0.5, False),
        5: (2, 0.5, False),
        6: (3, 1.0, False),
    }
    spans = {row.doc_id: texts[row.doc_id][row.start : row.end] for row in leaks}
    assert [spans[1], spans[2], spans[6]] == [
        ORIGINAL_QUESTION[:-1],
        REWRITTEN_QUESTION[:-1],
        SHORT_QUESTION,
    ]


@pytest.mark.parametrize(
    ("session", "filter_bits"), [("spark", 2**28), ("huge_spark", 64)]
)
def test_handles_edge_case_rows_regardless_of_filter_saturation(
    request, monkeypatch, session, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    spark = request.getfixturevalue(session)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(5)),
        (None, prose(6)),
        (23, "too short"),
    ]
    contaminated_rows = [
        (20, PASSAGE),
        (None, PASSAGE),
        (21, prose(7, 30_000) + " " + PASSAGE),
        *[(22, surround_with_prose(PASSAGE))] * 30,
    ]
    docs = with_extra_columns(
        documents(spark, clean_rows + contaminated_rows), "contaminated", "key"
    )
    items = benchmark(
        spark,
        (2, PASSAGE),
        (4, None),
        (5, ""),
        (6, "too short"),
        (None, prose("unused")),
    )
    flagged = Decontaminator().flag(docs, with_extra_columns(items, "doc_id"))
    assert_same_rows(
        flagged.select("doc_id", "text", "contaminated", "n_leaked_items", "key"),
        [(*row, False, 0, "extra") for row in clean_rows]
        + [(*row, True, 1, "extra") for row in contaminated_rows],
    )


@pytest.mark.parametrize("session", ["spark", "huge_spark"])
def test_detects_reparameterised_items_with_many_slots(request, session):
    spark = request.getfixturevalue(session)
    items = {
        4: "Tom ran 5 km in 2 hours 30 minutes. What was his speed?",
        5: "What is the mean of 12, 15, 18, 21, 24, 27 and 30?",
        None: "Sort 4, 9, 2, 7, 5 then 14, 19, 12, 17, 15 then 24, 29, 22, 27, 25 upwards",
        6: "41, 42, 43, 44, 45, 46, 47, 48, 49",
    }
    texts = {
        1: "Ann ran 8 km in 3 hours 10 minutes. What was his speed?",
        None: "What is the mean of 3, 5, 8, 13, 21, 34 and 55?",
        3: "Sort 1, 8, 3, 6, 0 then 31, 38, 33, 36, 30 then 51, 58, 53, 56, 50 upwards",
        4: items[6],
        5: "What is the mean of 3, 5, 8, 13, 21, 3 and 3?",
        6: "What is the mean of 3, 5, 8, 13, 21 or so? Then try 1, 2, 4, 6, 7, 9 and 10.",
        7: "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14 and 15",
        8: "Sort 1, 8, 3, 6, 0 then 31, 38, 33, 36, 30 then 51, 58, 53",
    }
    docs = documents(
        spark,
        [(doc_id, f"and so on; {text}; and so on") for doc_id, text in texts.items()],
    )
    leaks = Decontaminator().leaks(
        docs, benchmark(spark, *items.items(), (7, items[4]))
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "coverage", "is_reparameterised"),
        [
            (1, 4, 1.0, True),
            (1, 7, 1.0, True),
            (None, 5, 1.0, True),
            (3, None, 1.0, True),
            (4, 6, 1.0, False),
        ],
    )


def test_detects_leak_followed_by_inconsistent_numbers(spark):
    template = "{0} wrote down the marks that {1} gave to {2} pupils and asks for the median of {3}"
    item_text = template.format("Tom", "Ann", 12, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11")
    leaked_text = template.format(
        "Eve", "Bo", 30, "21, 22, 23, 24, 25, 25, 25, 25, 25, 25, 25"
    )
    leaks = Decontaminator().leaks(
        documents(spark, [(1, leaked_text)]), benchmark(spark, (4, item_text))
    )
    assert_same_rows(leaks.select("item_id", "coverage"), [(4, 22 / 28)])


def test_handles_empty_documents_or_benchmark(spark):
    assert Decontaminator().flag(documents(spark, []), benchmark(spark)).isEmpty()
    docs = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert_same_rows(
        Decontaminator().keep_clean(docs, benchmark(spark).limit(0)),
        [(1, ORIGINAL_QUESTION)],
    )
