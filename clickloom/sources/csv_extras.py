"""Discovery, type inference and parsing of CSV columns that are not in the declared schema."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.functions.sql import array, named_columns
from clickloom.operators.lookups import join_lookup
from clickloom.operators.quality import CSV_TYPES, csv_type_rank
from clickloom.runtime import collect_bounded
from clickloom.schemas import IMPRESSION_FIELDS, ROW_FEATURES
from clickloom.sources.csv_files import CsvContent, parse_impressions

MAX_EXTRA_COLUMNS = 10_000
_DECLARED_COLUMNS = (*IMPRESSION_FIELDS, *ROW_FEATURES, "")
_TIMESTAMP_PATTERN = r"^\\d{4}(-\\d\\d){2} \\d\\d(:\\d\\d){2}[.]\\d{6}\\z"


def infer_extra_columns(content: CsvContent) -> dict[str, str]:
    """Map each undeclared column name to the narrowest type that fits its values across all files.

    Empty names and names that differ from another column's only by case are excluded.
    """
    is_extra = (
        f"NOT array_contains({array(map(repr, _DECLARED_COLUMNS))}, lower(it.name))"
    )
    extras_expr = f"filter(transform(fields, (name, at) -> struct(name, at)), it -> {is_extra}) AS extras"
    headers = content.headers.selectExpr("source", extras_expr).filter(
        "size(extras) > 0"
    )
    values = join_lookup(content.records, headers, ["source"]).selectExpr(
        "inline(transform(extras, it -> struct(it.name, nullif(get(fields, it.at), '') AS value)))"
    )
    header_names = headers.selectExpr("explode(extras.name)", "NULL")
    is_timestamp = f"IF(value IS NULL, NULL, value RLIKE '{_TIMESTAMP_PATTERN}' AND try_cast(value AS timestamp_ntz) IS NOT NULL)"
    narrowest_type = f"coalesce(get({array(map(repr, CSV_TYPES))}, max({csv_type_rank('value')})), 'string')"
    dtypes = (
        values.union(header_names)
        .groupBy("name")
        .agg(
            *named_columns(
                kind=f"IF(every({is_timestamp}), 'timestamp_ntz', {narrowest_type})"
            )
        )
    )
    columns = (
        collect_bounded(dtypes, MAX_EXTRA_COLUMNS, "undeclared CSV columns")
        .sort_by("name")
        .to_pylist()
    )
    name_counts = Counter(column["name"].lower() for column in columns)
    return {
        column["name"]: column["kind"]
        for column in columns
        if name_counts[column["name"].lower()] == 1
    }


def parse_all_columns(content: CsvContent) -> DataFrame:
    """Parse the impression columns, then undeclared columns with inferred types. Empty or missing values are null."""
    extra_types = infer_extra_columns(content)
    raw_values = col("extra_texts")
    typed_columns = [
        raw_values[index].try_cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(extra_types.items())
    ]
    return parse_impressions(content, list(extra_types)).select(
        *IMPRESSION_FIELDS, *typed_columns
    )
