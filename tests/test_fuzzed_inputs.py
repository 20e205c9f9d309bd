"""Fuzz tests comparing the CSV and JSON parsers with Python's standard library on synthetic input."""

import csv
import json
import math
import math
import random
import re
from collections import Counter
from fractions import Fraction

from clickloom.operators.requests import (
    NUMERIC_FIELDS,
    REQUEST_FIELDS,
    validate_requests,
)
from clickloom.schemas import IMPRESSION_FIELDS
from clickloom.sources import csv_files
from clickloom.sources.archive import parse_archive, restore_csv_files
from tests.builders import CONTEXT, impression, request, make_table

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMBER_FRAGMENTS = ["0", "0", "1", "2", "7", ".", ".", "-", "+", "e", " "]
TEXT_FRAGMENTS = [
    "a",
    "null",
    " ",
    "\t",
    ",",
    '"',
    "'",
    "\\",
    "#",
    "é",
    "🧳",
    "\x00",
    "\x1c",
    "\x85",
    "\u2028",
]


def generate_random_string(rng: random.Random, fragments: list[str]) -> str:
    return "".join(rng.choices(fragments, k=rng.randrange(5)))


def parse_typed_value(text: str | None, dtype: str) -> object:
    if not text or dtype == "string":
        return text or None
    if not DECIMAL_PATTERN.fullmatch(text):
        return None
    if dtype == "double":
        return float(text) if math.isfinite(float(text)) else None
    value = Fraction(text)
    limit = 2**31 if dtype == "int" else 2**63
    return int(value) if value.denominator == 1 and -limit <= value < limit else None


def test_csv_parsing_matches_stdlib_csv(spark, tmp_path):
    rng = random.Random(1)
    archive_rows = []
    expected = Counter()
    for file_id in range(6):
        columns = rng.sample(
            [*IMPRESSION_FIELDS, "note", "spare"], rng.randrange(1, 15)
        )
        lines = [",".join(columns)]
        for _ in range(600):
            fields = [
                generate_random_string(
                    rng, rng.choice([NUMBER_FRAGMENTS, TEXT_FRAGMENTS])
                )
                for _ in range(rng.randrange(17))
            ]
            needs_quotes = (
                "," in field or field.startswith('"') or rng.random() < 0.2
                for field in fields
            )
            quoted_fields = ('"' + field.replace('"', '""') + '"' for field in fields)
            lines.append(
                ",".join(
                    variants[should_quote]
                    for should_quote, *variants in zip(
                        needs_quotes, fields, quoted_fields
                    )
                )
            )
        archive_rows += [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines)
        ]
        for record in csv.DictReader(line for line in lines if line.strip(" ")):
            expected[
                tuple(
                    parse_typed_value(record.get(name), dtype)
                    for name, dtype in IMPRESSION_FIELDS.items()
                )
            ] += 1
    archive_df = make_table(spark, "impression_lines", archive_rows)
    restore_csv_files(archive_df, str(tmp_path))
    for content in (
        csv_files.read_csv_content(spark, str(tmp_path))[0],
        parse_archive(archive_df),
    ):
        actual = Counter(
            map(tuple, csv_files.parse_impressions(content).drop("source").collect())
        )
        assert (actual - expected, expected - actual) == (Counter(), Counter())


def test_csv_export_round_trips_random_text(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        generate_random_string(rng, [*TEXT_FRAGMENTS, "\r", "\n"]) for _ in range(4000)
    ]
    rows = (
        impression(i, region=text, content_type=text[::-1])
        for i, text in enumerate(texts)
    )
    csv_files.export_impression_csv(
        make_table(spark, "impressions", rows), str(tmp_path)
    )
    actual = sorted(csv_files.read_exported_csv(spark, str(tmp_path)).collect())
    assert [(row.region or "", row.content_type or "") for row in actual] == [
        (text, text[::-1]) for text in texts
    ]


def get_field_error(name: str, value: object) -> str | None:
    if value is None:
        return "missing"
    if name not in NUMERIC_FIELDS:
        return None if isinstance(value, str) else "type"
    if isinstance(value, list | dict) or (
        isinstance(value, str) and not DECIMAL_PATTERN.fullmatch(value)
    ):
        return "type"
    dtype, min_value, max_value = NUMERIC_FIELDS[name]
    if dtype == "int" and math.isfinite(float(value)) and not float(value).is_integer():
        return "type"
    return None if min_value <= float(value) <= max_value else "range"


def get_request_errors(text: str) -> str:
    try:
        fields = json.loads(text)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "body:malformed"
    return ",".join(
        f"{name}:{error}"
        for name in REQUEST_FIELDS
        if (error := get_field_error(name, fields.get(name)))
    )


def test_request_validation_matches_stdlib_json(spark):
    rng, bodies = random.Random(3), []
    mutation_fragments = [
        *NUMBER_FRAGMENTS,
        *TEXT_FRAGMENTS,
        *"{}[]:/\n\f\ufeff",
        "true",
        "E400",
        "9" * 40,
        "\\u0041",
        "",
    ]
    for _ in range(8000):
        overrides = {
            rng.choice(REQUEST_FIELDS): generate_random_string(rng, NUMBER_FRAGMENTS),
            "extra": [1.5, {"region": None}],
        }
        text = json.dumps(CONTEXT | overrides, ensure_ascii=rng.random() < 0.5)
        offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=18)])
        bodies.append(
            text[:offset]
            + rng.choice(mutation_fragments)
            + text[offset + rng.randrange(2) :]
        )
    actual = validate_requests(
        make_table(spark, "score_requests", map(request, range(len(bodies)), bodies))
    ).collect()
    assert [
        (row.body, row.errors)
        for row in actual
        if row.errors != get_request_errors(row.body)
    ] == []
