"""Tests for greedy string tiling against a brute-force reference, and contamination detection on synthetic data."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.decontamination import find_contamination
from clickloom.llm.queries import contamination_report
from clickloom.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    create_documents_df,
    create_partitioned_df,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [2**20, -1], ids=["broadcast", "shuffle"]
)


def find_tiles_brute_force(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while (
                    i + length < len(item)
                    and j + length < len(text)
                    and item[i + length] == text[j + length]
                ):
                    length += 1
                longest_match = max(
                    longest_match, (i, j, length), key=lambda tile: tile[2]
                )
        i, j, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + length], text[j : j + length] = ["item mark"] * length, [
            "text mark"
        ] * length


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, text, min_match):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == find_tiles_brute_force(item, text, min_match)


@PARAMETRIZE_JOIN_STRATEGIES
def test_detects_copied_reformatted_and_reordered_items_but_ignores_fragments(
    spark, limit
):
    words = generate_text(1, 30).split()
    thirds = [" ".join(words[start : start + 10]) for start in (0, 10, 20)]
    rows = [
        (1, f"{generate_text(2, 7)} {' '.join(words)} {generate_text(3, 50)}"),
        (2, "“" + "”, — ".join(words).upper()),
        (
            3,
            f"{thirds[2]} {generate_text(4, 40)} {thirds[0]} {generate_text(5, 40)} {thirds[1]}",
        ),
        (4, f"{thirds[0]} {generate_text(6, 9)} " * 5),
        (5, f"{generate_text(7, 90_000)} {thirds[1]} {thirds[2]}"),
        (6, " ".join(reversed(words))),
    ]
    benchmark_df = create_partitioned_df(
        spark, [(7, " ".join(words)), (8, generate_text(8, 30))], ITEMS_SCHEMA
    )
    result_rows = find_contamination(
        create_documents_df(spark, rows), benchmark_df, max_broadcast_bytes=limit
    ).collect()
    leaks = {
        row.doc_id: [
            (leak.item_id, leak.coverage, list(map(tuple, leak.tiles)))
            for leak in row.leaks
        ]
        for row in result_rows
    }
    assert leaks == {
        1: [(7, 1.0, [(0, 7, 30)])],
        2: [(7, 1.0, [(0, 0, 30)])],
        3: [(7, 1.0, [(0, 50, 10), (10, 100, 10), (20, 0, 10)])],
        4: [],
        5: [(7, 2 / 3, [(10, 90_000, 20)])],
        6: [],
    }


def test_broadcast_and_shuffle_joins_match_on_skewed_data(spark):
    items = [
        (0, generate_text(0, 5)),
        *((item_id, generate_text(item_id, 20)) for item_id in range(1, 40)),
    ]
    quotes = [items[0][1] if doc_id % 3 == 0 else "" for doc_id in range(900)] + [
        text for _, text in items
    ]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(100 + doc_id, 30)} {quote}")
            for doc_id, quote in enumerate(quotes)
        ],
    )
    broadcast_rows, shuffle_rows = (
        sorted(
            find_contamination(
                docs_df,
                create_partitioned_df(spark, items, ITEMS_SCHEMA),
                max_broadcast_bytes=limit,
            ).collect()
        )
        for limit in (2**20, -1)
    )
    assert broadcast_rows == shuffle_rows and [
        bool(row.leaks) for row in shuffle_rows
    ] == list(map(bool, quotes))


def test_detects_item_in_unsegmented_cjk_text(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "老师问小明有三个苹果 吃了一个还剩几个呢"),
            (2, "小明今天买了三个苹果和一个梨。"),
        ],
    )
    rows = find_contamination(
        docs_df,
        create_partitioned_df(
            spark, [(7, "小明有三个苹果，吃了一个，还剩几个？")], ITEMS_SCHEMA
        ),
    ).collect()
    assert {row.doc_id: [leak.coverage for leak in row.leaks] for row in rows} == {
        1: [1.0],
        2: [],
    }


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_case_documents_and_items(spark, limit):
    items = [
        (1, generate_text(906, 20)),
        (1, generate_text(906, 20)),
        (None, generate_text(909, 20)),
        (2, None),
        (3, ""),
        (4, "Ünïcode😀"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "LEAKS"
    )
    rows = find_contamination(
        docs_df,
        create_partitioned_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=limit,
    ).collect()
    contaminated = sorted(
        (
            (row.doc_id, [leak.item_id for leak in row.leaks])
            for row in rows
            if row.leaks
        ),
        key=str,
    )
    assert contaminated == [(906, [1]), (906, [1]), (None, [None])]
    assert len(rows) == len(make_edge_case_rows()) and preserves_input_columns(rows)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_empty_documents_or_benchmark_table(spark, limit):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_partitioned_df(spark, rows, ITEMS_SCHEMA),
            max_broadcast_bytes=limit,
        ).count()
        == 0
    )
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_partitioned_df(spark, [], ITEMS_SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert result_df.first().leaks == []


def test_contamination_report_flags_exactly_the_documents_containing_an_item(
    spark, medium_dir
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [
        normalize(row["text"]) for row in read_sample_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows(medium_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        expected_ids
        and {
            row.doc_id
            for row in contamination_report(spark, medium_dir).collect()
            if row[1]
        }
        == expected_ids
    )
