"""Tests for reading, restoring and exporting CSV files. The malformed lines are synthetic."""

import gzip
from decimal import Decimal

import pytest

from clickloom.functions.numbers import parse_double, parse_integer
from clickloom.jobs.etl import publish_csv_features, run_etl
from clickloom.operators.quality import infer_column_types
from clickloom.runtime import create_small_df
from clickloom.sources import csv_files
from clickloom.sources.archive import restore_csv_files, restored_file_id
from tests.builders import HEADER, NOON, impression, make_table

PARSEABLE_NUMBERS = [
    "9",
    " +9 ",
    "9.0",
    "9.",
    "-0.9e1",
    "900E-2",
    "9.5",
    ".5",
    "0e99",
    "1e-400",
    "2147483648",
    "-2147483648",
]
PARSEABLE_NUMBERS += [
    "9007199254740993.0",
    "9223372036854775807",
    "9223372036854775808",
    "1e19",
    "1." + "0" * 40 + "1",
]
UNPARSEABLE_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "e5",
    "1e",
    "NaN",
    "Inf",
    "Infinity",
    "0x10",
    "1d",
    "1_000",
    "1,5",
    "1 2",
    "9\n",
    "٣",
]


def record(number: int, user: int = 1) -> str:
    return f"{number},{user},ios,v12,west,9,1,news,video,0.5,60,1"


def test_numeric_parsers_return_exact_value_or_null(spark):
    df = create_small_df(
        spark,
        ({"text": text} for text in PARSEABLE_NUMBERS + UNPARSEABLE_NUMBERS),
        "text string",
    )
    actual = df.selectExpr(
        parse_double("text"),
        parse_integer("text", "int"),
        parse_integer("text", "bigint"),
    ).collect()

    def parse_exact_integer(text: str, bits: int) -> int | None:
        value = Decimal(text)
        return (
            int(value)
            if value == int(value) and -(2**bits) <= value < 2**bits
            else None
        )

    expected = [
        (float(text), parse_exact_integer(text, 31), parse_exact_integer(text, 63))
        for text in PARSEABLE_NUMBERS
    ]
    assert actual == expected + [(None, None, None)] * len(UNPARSEABLE_NUMBERS)


def test_multi_partition_and_compressed_files_use_their_own_headers(spark, tmp_path):
    (tmp_path / "big file.csv").write_text(
        "region,user_id\n" + "".join(f"west,{user_id}\n" for user_id in range(2000))
    )
    (tmp_path / "small.csv.gz").write_bytes(
        gzip.compress("\ufeffuser_id,region\r\n-1,east\r\n".encode())
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    df = csv_files.read_impression_csv(small_partition_session, str(tmp_path)).select(
        "user_id", "region"
    )
    assert df.rdd.getNumPartitions() > 3
    assert sorted(df.collect()) == [
        (-1, "east"),
        *((user_id, "west") for user_id in range(2000)),
    ]


def test_restore_splits_large_file_without_adding_or_dropping_records(spark, tmp_path):
    lines = [HEADER, *map(record, range(25)), HEADER]
    archive_rows = [
        {"file_id": 8, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ][::-1]
    restore_csv_files(
        make_table(spark, "impression_lines", archive_rows),
        str(tmp_path),
        lines_per_piece=10,
    )
    assert [path.read_text().splitlines()[0] for path in tmp_path.rglob("part-*")] == [
        HEADER
    ] * 3
    restored_df = csv_files.read_impression_csv(spark, str(tmp_path))
    actual = restored_df.selectExpr(restored_file_id(), "impression_id").collect()
    assert len(actual) == 26 and set(actual) == {
        (8, impression_id) for impression_id in [*range(25), None]
    }


def test_infers_column_types_from_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'small,large,"real, too",word,\n1,3000000000,9.0,x,\n 2 ,4,NaN\n'
    )
    content, record_count = csv_files.read_csv_content(spark, str(tmp_path))
    assert record_count == 2
    assert sorted(infer_column_types(*content).drop("source").collect()) == [
        (0, "small", "int", 2, 0),
        (1, "large", "bigint", 2, 0),
        (2, "real, too", "double", 2, 0),
        (3, "word", "string", 1, 1),
        (4, "", "string", 0, 2),
    ]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        "a\rb",
        "\r",
        "a\r\nb",
        "\n",
        " a ",
        "\t",
        "#",
        "null",
        "\\N",
        "a\x00b",
        "\ufeff",
    ]
    df = make_table(
        spark,
        "impressions",
        (impression(i, region=text) for i, text in enumerate(texts)),
    )
    csv_files.export_impression_csv(df, str(tmp_path))
    assert [
        row.region
        for row in sorted(csv_files.read_exported_csv(spark, str(tmp_path)).collect())
    ] == texts


@pytest.mark.parametrize("users", [[], [1, 1, 2]])
def test_etl_reports_counts_and_overwrites_output_on_rerun(spark, tmp_path, users):
    input_path = tmp_path / "delivery.csv"
    output_dir = str(tmp_path / "output")
    input_path.write_text("\n".join([HEADER, record(99, user=99)]))
    run_etl(spark, str(input_path), output_dir)
    input_path.write_text(
        "\n".join([HEADER, "garbled", *(record(1, user_id) for user_id in users)])
    )
    report = run_etl(spark, str(input_path), output_dir)
    assert (report.raw_rows, report.feature_rows, report.user_count) == (
        len(users) + 1,
        len(users),
        len(set(users)),
    )
    assert (
        sorted(row.user_id for row in spark.read.parquet(report.feature_path).collect())
        == users
    )


def test_undeclared_columns_are_preserved_with_types_widened_across_files(
    spark, tmp_path
):
    csv_line = "1,7,ios,v12,west,12,0,travel,story,0.25,-1e999,0"
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text(
        f"seen at,{HEADER},bid.price,source,unused,Region,slot\n2026-02-02 12:00:00.000001,{csv_line},3, x ,,z, 5 \n"
    )
    (tmp_path / "raw" / "b.csv").write_text(
        "bid.price,serial,odd_time\n-Inf,3000000000,2026-13-02 12:00:00.000000\n"
    )
    features_df = publish_csv_features(spark, f"{tmp_path}/raw", str(tmp_path))
    (row,) = features_df.collect()
    assert row.session_length_sec == 5000
    assert [(name, dtype, row[name]) for name, dtype in features_df.dtypes[12:-4]] == [
        ("bid.price", "double", 3),
        ("odd_time", "string", None),
        ("seen at", "timestamp_ntz", NOON.replace(microsecond=1)),
        ("serial", "bigint", None),
        ("slot", "int", 5),
        ("source", "string", " x "),
        ("unused", "string", None),
    ]
