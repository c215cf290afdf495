"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output size is quadratic in conversation length, so cap how many turns of a conversation each task expands.
TURNS_PER_TASK = 64


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as ``turn_start + role + text_start + text + turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker
    or ``reserved`` string: ``</s>`` becomes ``<\/s>``. Escaping is lossless and prevents text from injecting a turn.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        tokens = self.control_strings
        first_chars = {token[:1] for token in tokens}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )
        if any(
            a.startswith(b)
            for i, a in enumerate(tokens)
            for j, b in enumerate(tokens)
            if i != j
        ):
            raise ValueError("no control string may start with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The special tokens that never appear inside an escaped role or text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text. Null becomes an empty string."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        ]
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def format_turn(self, role: Column, text: Column) -> Column:
        """Format a single turn with its markers."""
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )
        return F.concat(header, self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted string into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.text_start, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with all earlier turns as context and loss on that reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result has ``conv_id``,
    the example's ``n_turns``, its formatted ``text``, and the loss mask as the code point range
    ``[loss_start, loss_end)``. ``is_complete`` flags examples that contain the whole conversation. With
    ``keep_unanswered``, conversations that do not end in a reply also get a complete example, with an empty mask,
    so that every turn appears in the output.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and rows
    are not deduplicated. Rows with a null ``conv_id`` form one conversation. Examples are never truncated, so each
    conversation must fit in a single row. Empty input produces no examples.
    """

    def to_struct(turn: Column) -> Column:
        return F.struct(
            turn["role"].alias("role"),
            template.format_turn(turn["role"], turn["text"]).alias("formatted"),
        )

    sorted_turns = F.expr(
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text)))"
    )
    conversations = turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, to_struct).alias("turns")
    )
    chunks = conversations.selectExpr(
        "conv_id",
        "turns",
        "size(turns) AS n_all",
        f"explode(sequence(1, size(turns), {TURNS_PER_TASK})) AS first_turn",
    ).withColumn("turns", F.expr(f"slice(turns, 1, first_turn + {TURNS_PER_TASK - 1})"))
    rebalanced = chunks.filter("first_turn = 1").union(
        chunks.filter("first_turn > 1").repartition("conv_id", "first_turn")
    )

    last_turn = F.element_at("turns", F.col("n_turns"))
    is_reply = last_turn["role"].eqNullSafe(target_role)
    is_complete = F.expr("n_turns = n_all")
    all_prefixes = rebalanced.withColumn(
        "n_turns", F.expr("explode(sequence(first_turn, size(turns)))")
    )
    prefixes = all_prefixes.filter(
        is_reply | is_complete if keep_unanswered else is_reply
    )
    reply_chars = F.length(
        F.substring_index(last_turn["formatted"], template.text_start, -1)
    ) - len(template.turn_end)
    examples = prefixes.select(
        "conv_id",
        "n_turns",
        is_complete.alias("is_complete"),
        F.array_join(F.slice("turns.formatted", 1, F.col("n_turns")), "").alias("text"),
        F.when(is_reply, reply_chars).otherwise(0).alias("loss_chars"),
    )
    loss_end = F.length("text") - len(template.turn_end)
    return examples.withColumns(
        {"loss_start": loss_end - F.col("loss_chars"), "loss_end": loss_end}
    ).drop("loss_chars")


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted examples and return one row of audit counts and checksums per conversation.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the complete example, each serialized as a role line
    and a text line. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in all loss masks, in order.
    ``formatted_chars`` is the total length of the conversation's ``n_examples`` examples.
    """
    loss_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_complete"), template.parse(F.col("text")))
    ).select(
        "conv_id",
        "n_turns",
        F.array_size("turns").cast("bigint").alias("n_parsed"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        template.unescape(loss_text).alias("trained"),
        F.length("text").alias("n_chars"),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max("n_parsed").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.expr(
                "array_join(sort_array(collect_list(struct(n_turns, trained))).trained, '') AS trained"
            ),
            F.sum("n_chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )
