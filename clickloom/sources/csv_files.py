"""Read CSV files with differing headers, and export impressions losslessly.

Spark's CSV source applies one column order to a whole directory. Files are therefore read by position, and each
record is then mapped to its own file's header. Files stay splittable, so a large one is read by many tasks.
Spark's warning that such a header "does not conform to the schema" is expected and harmless.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position

from clickloom.functions.numbers import parse_as
from clickloom.functions.sql import (
    array,
    named_columns,
    with_expensive_expressions,
    with_expressions,
)
from clickloom.operators.lookups import join_lookup
from clickloom.runtime import materialize
from clickloom.schemas import IMPRESSION_FIELDS, IMPRESSION_SCHEMA

# RFC 4180 fields: quotes are doubled, surrounding spaces are preserved, and there is no other escape character.
# By default, the parser treats both backslash and NUL as escape characters.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Aggregate expression that gives an upper bound on the column count of any header line.
MAX_HEADER_WIDTH_SQL = "coalesce(max(regexp_count(line, ',')), 0) + 1"
# A line containing only tabs or other control characters counts as a record, but Spark's CSV source skips it.
_IS_BLANK_LINE = r"(line < '!' AND line RLIKE '^[\\x00-\\x20]*\\z')"


class CsvContent(NamedTuple):
    """Untyped headers and records of a set of CSV files. Both DataFrames have the columns ``source`` and ``fields``."""

    headers: DataFrame
    records: DataFrame


def read_impression_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV file under ``path`` into typed impressions, with the file's URI in ``source``.

    Columns are matched by exact header name. Unknown columns and extra fields are ignored; missing columns, empty
    fields and unparseable numbers are null. Empty or space-only lines are skipped. Multiline records are unsupported.
    """
    content, _ = read_csv_content(spark, path)
    return parse_impressions(content)


def read_csv_content(spark: SparkSession, path: str) -> tuple[CsvContent, int]:
    """Return the content and record count of the files under ``path``. An initial text scan finds the headers."""
    lines = select_nonblank_lines(spark.read.text(path, recursiveFileLookup=True))
    file_stats = materialize(describe_files(lines), "csv-files")
    totals = file_stats.selectExpr(
        MAX_HEADER_WIDTH_SQL,
        "coalesce(sum(record_count), 0)",
        "bool_or(has_invisible_line)",
    )
    width, record_count, has_control_only_lines = totals.first()

    parsed = spark.read.options(**CSV_OPTIONS).csv(
        path, _positional_schema(width), header=True, recursiveFileLookup=True
    )
    records = parsed.selectExpr(
        "_metadata.file_path AS source",
        f"{array(_positional_column_names(width))} AS fields",
    )
    if has_control_only_lines:
        records = records.union(
            split_lines(lines.filter(_IS_BLANK_LINE), width).select("source", "fields")
        )
    return CsvContent(split_headers(file_stats, width), records), record_count


def select_nonblank_lines(text_df: DataFrame) -> DataFrame:
    """Return the non-blank lines of a text scan or stream as ``(source, line, in_first_split)``."""
    return text_df.filter("trim(value) != ''").selectExpr(
        "_metadata.file_path AS source",
        "value AS line",
        "_metadata.file_block_start = 0 AS in_first_split",
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's header ``line`` and ``record_count``. Requires unshuffled ``select_nonblank_lines`` output."""
    line_order = f"IF(in_first_split AND NOT {_IS_BLANK_LINE}, monotonically_increasing_id(), NULL)"
    aggregates = named_columns(
        line="min_by(line, place)",
        record_count="count(*) - 1",
        has_invisible_line=f"any({_IS_BLANK_LINE})",
    )
    return with_expressions(lines, place=line_order).groupBy("source").agg(*aggregates)


def split_lines(lines: DataFrame, width: int) -> DataFrame:
    """Add a ``fields`` array with the first ``width`` fields of ``line``, padded with nulls."""
    options = ", ".join(f"{name!r}, {value!r}" for name, value in CSV_OPTIONS.items())
    parsed = with_expensive_expressions(
        lines, _record=f"from_csv(line, '{_positional_schema(width)}', map({options}))"
    )
    fields = array(f"_record.{column}" for column in _positional_column_names(width))
    return parsed.selectExpr("* EXCEPT (_record)", f"{fields} AS fields")


def split_headers(header_lines: DataFrame, width: int) -> DataFrame:
    """Parse header lines into ``(source, fields)``, with exactly one field per column."""
    column_count = (
        """length(regexp_replace(line, '(?<=^|,)(?:"[^"]*")+|[^,]', '')) + 1"""
    )
    return split_lines(header_lines, width).selectExpr(
        "source",
        f"transform(slice(fields, 1, {column_count}), name -> coalesce(name, '')) AS fields",
    )


def parse_impressions(
    content: CsvContent, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract the twelve impression columns from each record using its file's header, and cast them.

    The values of any ``extra_columns`` are appended as raw strings in the ``extra_texts`` array.
    """
    column_positions = content.headers.select(
        "source",
        *named_columns(
            **{
                f"{name}_at": f"int(array_position(fields, '{name}')) - 1"
                for name in IMPRESSION_FIELDS
            }
        ),
        F.array(*[array_position("fields", name) - 1 for name in extra_columns])
        .cast("array<int>")
        .alias("extras_at"),
    )
    # One parser per type rather than per column: the code generated for twelve is too long for the JVM to compile.
    parsers, columns = {}, {}
    for dtype in dict.fromkeys(IMPRESSION_FIELDS.values()):
        names = [name for name in IMPRESSION_FIELDS if IMPRESSION_FIELDS[name] == dtype]
        raw_values = array(f"get(fields, {name}_at)" for name in names)
        parsers[f"{dtype}_values"] = (
            f"transform({raw_values}, text -> {parse_as('text', dtype)})"
        )
        columns |= {
            name: f"{dtype}_values[{index}] AS {name}"
            for index, name in enumerate(names)
        }
    parsed = with_expensive_expressions(
        join_lookup(content.records, column_positions, ["source"]), **parsers
    )
    extra_exprs = (
        ["transform(extras_at, place -> nullif(get(fields, place), '')) AS extra_texts"]
        if extra_columns
        else []
    )
    return parsed.selectExpr(
        "source", *(columns[name] for name in IMPRESSION_FIELDS), *extra_exprs
    )


def export_impression_csv(impressions: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the twelve raw, uncleaned columns as UTF-8 CSV files with headers."""
    raw_df = impressions.selectExpr(*IMPRESSION_FIELDS)
    raw_df.write.options(**CSV_OPTIONS).csv(
        path, mode="overwrite", header=True, lineSep="\n"
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported impressions. Embedded newlines, NaN and infinities are preserved; empty strings become null."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, IMPRESSION_SCHEMA, header=True, multiLine=True, lineSep="\n"
    )


def _positional_column_names(width: int) -> list[str]:
    return [f"field_{position}" for position in range(width)]


def _positional_schema(width: int) -> str:
    # With an extra column that is never selected, the parser pads or truncates ragged records instead of treating
    # them as malformed, which is much slower.
    return ", ".join(
        f"{column} string" for column in _positional_column_names(width + 1)
    )
