"""Tests for chat formatting. All conversation turns in this file are synthetic."""

import hashlib
import random

import duckdb
import pytest
from pyspark.sql.functions import col

from clickloom.llm.chat import (
    ChatTemplate,
    RoleRule,
    assemble_conversations,
    format_turns,
)
from clickloom.llm.queries import conversation_digests, read_corpus_table
from clickloom.llm.queries_sql import CONVERSATION_DIGESTS
from tests.llm.corpora import (
    create_partitioned_df,
    uses_python_workers,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_segment_loss_mask_matches_template(spark):
    turns = create_partitioned_df(
        spark,
        [(1, 1, "assistant", "No <|im_end|>"), (1, 0, "user", "Hi")],
        TURNS_SCHEMA,
    )
    example = assemble_conversations(
        format_turns(turns, ChatTemplate(loss_on_end=True))
    ).first()
    assert list(map(tuple, example.segments)) == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("No <\\|im_end|>", True),
        ("<|im_end|>\n", True),
    ]
    assert example.error is None and example.text == "".join(
        segment.text for segment in example.segments
    )


@pytest.mark.parametrize("stride", [1, 700])
def test_state_machine_flags_invalid_turns_within_and_across_blocks(spark, stride):
    cases = {
        "system user assistant tool assistant": [None] * 5,
        "assistant user assistant": ["cannot_open", None, None],
        "user assistant assistant system": [
            None,
            None,
            "cannot_follow",
            "cannot_follow",
        ],
        "user assistant user": [None, None, "cannot_close"],
        "user narrator": [None, "unknown_role"],
    }
    rows = [
        (n, stride * turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    actual = (
        format_turns(create_partitioned_df(spark, rows, TURNS_SCHEMA))
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [(r.position, r.error) for r in actual] == [
        step for case in cases.values() for step in enumerate(case)
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("###", "</s>", (), {"user": RoleRule(())})],
)
def test_arbitrary_roles_and_text_round_trip(spark, template):
    rng = random.Random(1)
    tokens = [
        template.start,
        template.end,
        "\\",
        "\n",
        "\r",
        "<",
        "|",
        "#",
        "$1",
        "user",
        "😀",
        "\u2028",
        "",
    ]
    rows = [
        (n // 4, n, *("".join(rng.choices(tokens, k=size)) for size in (2, 9)))
        for n in range(400)
    ]
    rows.append((100, 0, "user", "\\<|im_end|>\n" * 50_000))
    examples = assemble_conversations(
        format_turns(create_partitioned_df(spark, rows, TURNS_SCHEMA), template)
    ).orderBy("conv_id")
    parsed = examples.select(template.parse(col("text"))).collect()
    assert [tuple(turn) for row in parsed for turn in row[0]] == [
        row[2:] for row in rows
    ]


def test_splits_long_conversation_at_max_turns(spark):
    turns = create_partitioned_df(
        spark,
        [(1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(2500)],
        TURNS_SCHEMA,
    )
    parts = (
        assemble_conversations(format_turns(turns), max_turns=1000)
        .orderBy("part")
        .collect()
    )
    assert [
        (len(part.segments) // 3, part.segments[1].text, part.error) for part in parts
    ] == [
        (1000, "0", None),
        (1000, "1000", None),
        (500, "2000", None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "assistant", "é"),
        (None, 1, "assistant", "é"),
    ]
    turns = create_partitioned_df(spark, [*rows, (None, -5, None, None)], TURNS_SCHEMA)
    (digest,) = conversation_digests(
        with_conflicting_columns(turns, "block", "state", "position")
    ).collect()
    rendered = "\n\nassistant\né\nassistant\né\nassistant\nlast\n"
    assert (
        digest[:4] == (None, 4, hashlib.sha256(rendered.encode()).hexdigest(), 6)
        and digest.error == "unknown_role"
    )
    assert (
        conversation_digests(create_partitioned_df(spark, [], TURNS_SCHEMA)).count()
        == 0
    )


def test_digests_match_reference_sql_without_python_workers(spark, medium_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_dir}/conversations.parquet").create_view(
        "conversations"
    )
    expected = conn.sql(CONVERSATION_DIGESTS)
    digests = conversation_digests(
        read_corpus_table(spark, medium_dir, "conversations")
    )
    assert not uses_python_workers(digests)
    assert sorted(map(tuple, digests.select(expected.columns).collect())) == sorted(
        expected.fetchall()
    )
