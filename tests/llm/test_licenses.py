"""Tests for license detection on hand-written notices."""

import random

import duckdb
import pytest

from clickloom.llm.license_templates import LicenseTemplate
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.queries import license_report
from clickloom.llm.queries_sql import NAMED_LICENSES
from tests.llm.corpora import (
    create_documents_df,
    preserves_input_columns,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)

MIT_LICENSE_TEXT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"


def collect_license_matches(spark, texts, **options):
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(match.start, match.label, match.score == 1) for match in row.licenses]
        for row in rows
    ]


def test_detects_every_whole_phrase_occurrence_of_license_names(spark):
    cases = {
        "MIT license, mit-LICENSE": [(0, "mit", True), (2, "mit", True)],
        "the general\npublic_license": [(1, "gpl", True)],
        "mit der license, submit license, mit licenses, mit élicense": [],
        "M\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T license": [],
        "license mit": [],
        f"{generate_text(1, 50_000)} Apache License": [(50_000, "apache", True)],
    }
    assert collect_license_matches(spark, cases) == list(cases.values())


def test_reworded_notice_matches_only_if_key_phrases_are_intact(spark):
    cases = {
        f"Note. {MIT_LICENSE_TEXT} documentation files": [(1, "mit", True)],
        MIT_LICENSE_TEXT.replace("person", "party").replace("software", "work"): [
            (0, "mit", False)
        ],
        MIT_LICENSE_TEXT.removeprefix("Permission is ")
        + " documentation files": [(-2, "mit", False)],
        MIT_LICENSE_TEXT.replace("free of charge", "for a fee")
        + " documentation files": [],
        "hereby granted, free of charge": [],
    }
    assert collect_license_matches(spark, cases) == list(cases.values())


def test_notice_with_inserted_or_deleted_words_matches_once(spark):
    notice = f"{MIT_LICENSE_TEXT} documentation files"
    cases = {
        notice.replace("to any", "and for good, to any"): [(0, "mit", True)],
        notice.replace("any person", "anyone"): [(0, "mit", False)],
        notice.replace("free of", "free of any"): [],
    }
    assert collect_license_matches(spark, cases) == list(cases.values())
    assert collect_license_matches(spark, cases, max_shift=0) == [[], [], []]


def test_detects_version_from_standard_headers_and_spdx_tags(spark):
    gpl_clause = "General Public License as published by the Free Software Foundation"
    cases = {
        f"under the terms of the GNU {gpl_clause}; either version 2 of the License": {
            "gpl",
            "gpl-2.0",
        },
        f"under the terms of the GNU {gpl_clause}, version 3.": {"gpl", "gpl-3.0"},
        f"under the terms of the GNU Lesser {gpl_clause}; either version 2.1": {
            "gpl",
            "lgpl",
        },
        "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
        "# SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
    }
    assert [
        {label for _, label, _ in matches}
        for matches in collect_license_matches(spark, cases)
    ] == list(cases.values())


def test_indexed_search_matches_brute_force(spark):
    rng = random.Random(1)
    template_words = "a b c d e f".split()
    # Every document contains every word, so all words have the same weight.
    texts = [
        rng.choices(template_words, k=120) + template_words[::-1] for _ in range(40)
    ]

    def find_match_starts(words):
        for start in range(-2, len(words)):
            within_shift = [
                template_words[i]
                in words[max(start + i - 1, 0) : max(start + i + 2, 0)]
                for i in (0, 1, 4, 5)
            ]
            if words[start + 2 : start + 4] == ["c", "d"] and sum(within_shift) >= 2:
                yield start

    template = LicenseTemplate("own", " ".join(template_words), ("c d",))
    actual = collect_license_matches(
        spark, map(" ".join, texts), templates=[template], max_shift=1
    )
    assert any(actual) and [
        [start for start, _, _ in matches] for matches in actual
    ] == [list(find_match_starts(text)) for text in texts]


def test_rare_words_have_higher_weight(spark):
    template = LicenseTemplate("own", "kept common rare", ("kept",))
    texts = [
        "kept other rare",
        "kept common other",
        "\N{KELVIN SIGN}ept common rare",
        *["common"] * 60,
    ]
    assert collect_license_matches(spark, texts, templates=[template], min_score=0.7)[
        :3
    ] == [[(0, "own", False)], [], []]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + [(None, "CC BY-NC")] * 2),
        "licenses",
        "N_WORDS",
    )
    rows = scan_licenses(docs_df).collect()
    assert sorted(row.n_words for row in rows) == [
        0,
        0,
        0,
        0,
        1,
        1,
        3,
        3,
        90,
        90,
        90,
        90,
        90,
        120_000,
    ]
    assert [match.label for row in rows for match in row.licenses] == [
        "cc-by-nc"
    ] * 2 and preserves_input_columns(rows)
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_rejects_template_missing_its_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("own", "some words", ("other words",))],
        )


def test_license_report_matches_sql_without_python_workers_or_shuffle(
    spark, medium_dir
):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NAMED_LICENSES)
    report_df = license_report(spark, medium_dir)
    assert not uses_python_workers(report_df) and "Exchange" not in get_physical_plan(
        report_df
    )
    rows = report_df.collect()
    assert sorted(
        tuple(row[name] for name in expected.columns) for row in rows
    ) == sorted(expected.fetchall())
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
