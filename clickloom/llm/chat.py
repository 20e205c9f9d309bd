"""Format conversations for training with a finite-state machine over roles, using only built-in Spark functions.

The state is the role of the previous turn. A template defines the allowed role transitions, the terminal roles,
the turn delimiters and the loss mask.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lag,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    struct,
    substr,
    transform,
    when,
)

from clickloom.llm.frames import column, clean_text

TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class RoleRule:
    """A role's allowed transitions, whether it can start or end a conversation, and whether the loss includes it."""

    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    loss: bool = False


STANDARD_ROLES = {
    "system": RoleRule(followed_by=("user",), may_open=True),
    "user": RoleRule(followed_by=("assistant",), may_open=True),
    "assistant": RoleRule(followed_by=("user", "tool"), may_close=True, loss=True),
    "tool": RoleRule(followed_by=("assistant", "tool")),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    special token. Escaping is reversible and prevents message text from injecting extra turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    roles: Mapping[str, RoleRule] = field(default_factory=STANDARD_ROLES.copy)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token
            for token in (self.start, self.end, *self.reserved)
        ):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )

    def escape(self, text: Column) -> Column:
        """Escape special tokens and backslashes in ``text``."""
        special_tokens = (self.start, self.end, *self.reserved)
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, conversation: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = regexp_extract(turn, r"(?s)^(?:[^\\\n]++|\\.)*+", 0)
            text = substr(turn, length(role) + 2)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = regexp_extract_all(
            conversation,
            lit(f"(?s){re.escape(self.start)}(.*?){re.escape(self.end)}\n"),
        )
        return transform(turns, parse_turn)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return ``conv_id``, zero-based ``position``, ``role``, ``error`` and ``segments`` of ``(text, loss)`` per turn.

    Turns are never truncated. ``error`` is ``unknown_role``, ``cannot_open``, ``cannot_follow`` or ``cannot_close``
    if role validation fails, and null otherwise. Null roles and texts are treated as empty, and null ids form one
    conversation. Turns are ordered by number (nulls last), then by role and text; duplicate rows remain separate turns.
    Other columns are ignored, and empty input produces no rows.

    Long conversations are partitioned into blocks by turn number; only each block's size and last state carry over.
    """
    normalized_df = turns_df.select(
        struct(
            column(conversation_col).alias("conv_id"),
            floor(column(turn_col) / TURNS_PER_BLOCK).alias("number"),
        ).alias("block"),
        column(turn_col).alias("turn"),
        clean_text(role_col).alias("role"),
        clean_text(text_col).alias("text"),
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    blocks_df = normalized_df.groupBy("block").agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    block_states_df = blocks_df.select(
        "block",
        lag("last.role").over(conv_window).alias("entry_state"),
        (F.sum("size").over(conv_window) - col("size")).alias("earlier"),
        F.sum("size")
        .over(
            conv_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    turn_states_df = normalized_df.join(block_states_df, "block").withColumns(
        {
            "state": coalesce(lag("role").over(block_window), "entry_state"),
            "position": col("earlier") + row_number().over(block_window) - 1,
        }
    )
    error = _role_error(
        template, col("state"), col("role"), col("position") == col("total") - 1
    )
    segments = _turn_segments(template, col("role"), col("text"))
    return turn_states_df.select(
        "block.conv_id",
        "position",
        "role",
        error.alias("error"),
        segments.alias("segments"),
    )


def assemble_conversations(
    formatted_turns_df: DataFrame, max_turns: int | None = None
) -> DataFrame:
    """Aggregate ``format_turns`` output into examples with ``conv_id``, ``part``, ``error``, ``segments`` and ``text``.

    ``error`` is the first error in the example. Each example is a single row, so set ``max_turns`` if a conversation
    may be too large for one row; longer conversations are then split into multiple parts.
    """
    part = floor(col("position") / max_turns) if max_turns else lit(0).cast("long")
    examples_df = formatted_turns_df.groupBy("conv_id", part.alias("part")).agg(
        expr("min_by(error, position) FILTER (WHERE error IS NOT NULL) AS error"),
        expr(
            "flatten(sort_array(collect_list(struct(position, segments))).segments) AS segments"
        ),
    )
    return examples_df.withColumn("text", array_join("segments.text", ""))


def _role_error(
    template: ChatTemplate, prev_role: Column, role: Column, is_last: Column
) -> Column:
    rules = template.roles.items()
    is_valid_transition = lit(False)
    for name, rule in rules:
        is_valid_transition |= (prev_role == name) & role.isin(*rule.followed_by)
    return (
        when(~role.isin(*template.roles), "unknown_role")
        .when(
            prev_role.isNull()
            & ~role.isin([name for name, rule in rules if rule.may_open]),
            "cannot_open",
        )
        .when(prev_role.isNotNull() & ~is_valid_transition, "cannot_follow")
        .when(
            is_last & ~role.isin([name for name, rule in rules if rule.may_close]),
            "cannot_close",
        )
    )


def _turn_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    loss_mask = role.isin([name for name, rule in template.roles.items() if rule.loss])
    escaped_role = replace(template.escape(role), lit("\n"), lit("\\\n"))
    segments = (
        (concat(lit(template.start), escaped_role, lit("\n")), lit(False)),
        (template.escape(text), loss_mask),
        (lit(template.end + "\n"), loss_mask & lit(template.loss_on_end)),
    )
    return array(
        *[
            struct(segment.alias("text"), mask.alias("loss"))
            for segment, mask in segments
        ]
    )
