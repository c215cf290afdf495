"""Tests for prefix-target expansion. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from backshelf.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    compute_conversation_digests,
    build_prefix_examples,
)
from backshelf.scratch import literal_table
from tests.llm.support import with_extra_columns
from tests.support import get_physical_plan


def make_turns_df(spark, rows):
    return literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def get_loss_span_text(example) -> str:
    return example.text[example.loss_start : example.loss_end]


def test_builds_one_example_per_reply_with_full_prefix(spark):
    rows = [
        (1, 3, "assistant", "4 😀"),
        (1, 0, "user", "1+1?"),
        (1, 2, "user", "2+2?"),
        (1, 1, "assistant", "2"),
    ]
    first, second = (
        build_prefix_examples(make_turns_df(spark, [*rows, (1, 4, "user", "bye")]))
        .orderBy("n_turns")
        .collect()
    )
    assert first.text == "<s>user<|text|>1+1?</s><s>assistant<|text|>2</s>"
    assert (
        second.text
        == first.text + "<s>user<|text|>2+2?</s><s>assistant<|text|>4 😀</s>"
    )
    assert [get_loss_span_text(first), get_loss_span_text(second)] == ["2", "4 😀"]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    fragments = [
        *DEFAULT_TEMPLATE.control_strings,
        "\\",
        "<",
        "[",
        "/s>",
        "s>",
        "|",
        "\n",
        "$1",
        "é",
        "<\\/s>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    rows = [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)]
    examples = build_prefix_examples(make_turns_df(spark, rows), keep_unanswered=True)
    results = (
        examples.select("text", DEFAULT_TEMPLATE.parse(F.col("text")))
        .orderBy("conv_id")
        .collect()
    )
    assert [[tuple(turn) for turn in turns] for _, turns in results] == [
        [(text, text)] for text in texts
    ]
    for formatted, _ in results:
        assert [
            formatted.count(marker) for marker in DEFAULT_TEMPLATE.control_strings
        ] == [1, 1, 1, 0, 0, 0]


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, None, "no role"),
            (1, "assistant", None),
            (None, "assistant", "unnumbered"),
        ],
        2: [(0, "assistant", "tie"), (0, "assistant", "tie"), (0, "user", "")],
        3: [(0, "user", "never answered")],
        4: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(131)
        ],
        None: [(0, "assistant", "long " * 200_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = with_extra_columns(
        make_turns_df(spark, rows), "turns", "n_turns", "loss_start"
    )
    digests = {
        row.conv_id: row
        for row in compute_conversation_digests(
            build_prefix_examples(turns_df, keep_unanswered=True)
        ).collect()
    }
    assert digests.keys() == conversations.keys()
    for conv_id, expected_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in expected_turns
        )
        replies = [
            text or "" for _, role, text in expected_turns if role == "assistant"
        ]
        assert digests[conv_id][1:5] == (
            len(expected_turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
            sum(map(len, replies)),
            hashlib.sha256("".join(replies).encode()).hexdigest(),
        )
        assert digests[conv_id].n_examples == len(replies) + (
            expected_turns[-1][1] != "assistant"
        )


def test_empty_input_yields_no_examples_and_plan_has_no_python_udfs(spark):
    assert compute_conversation_digests(
        build_prefix_examples(make_turns_df(spark, []))
    ).isEmpty()
    plan = get_physical_plan(
        compute_conversation_digests(
            build_prefix_examples(make_turns_df(spark, [(1, 0, "user", "hi")]))
        )
    )
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("marker", ["<", "<a<", "<\\>", "<s>>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
