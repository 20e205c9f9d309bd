"""Validation of JSON scoring requests. Everything here is stateless and works on batches and streams alike."""

import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from clickloom.functions.json_bodies import normalize_json_object
from clickloom.functions.numbers import parse_double
from clickloom.functions.sql import (
    double,
    named_columns,
    with_expensive_expressions,
    with_expressions,
)
from clickloom.operators.features import add_row_features
from clickloom.schemas import CATEGORICAL_INPUTS


class NumericFieldRule(NamedTuple):
    """The SQL type and the inclusive range of a numeric field."""

    kind: str
    low: float
    high: float


NUMERIC_FIELDS = {
    "hour_of_day": NumericFieldRule("int", 0, 23),
    "day_of_week": NumericFieldRule("int", 0, 6),
    "historical_ctr": NumericFieldRule("double", 0, 1),
    "session_length_sec": NumericFieldRule("double", 0, sys.float_info.max),
}
REQUEST_FIELDS = (*CATEGORICAL_INPUTS, *NUMERIC_FIELDS)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` and add the nine typed fields, ``errors`` and ``is_valid``.

    ``errors`` is ``body:malformed`` unless the body is a single JSON object. Otherwise it lists each invalid field as
    ``FIELD:missing``, ``FIELD:type`` or ``FIELD:range``. String fields accept any JSON string. Numeric fields also accept
    booleans and numeric strings. As usual in JSON, a number is rounded to the nearest double before validation, so an
    hour of ``9.00000000000000000001`` is 9.
    """
    error_exprs = ", ".join(map(_field_error_sql, REQUEST_FIELDS))
    numeric_casts = (
        f"CAST(IF({_is_in_range(name)}, {name}, NULL) AS {rule.kind}) AS {name}"
        for name, rule in NUMERIC_FIELDS.items()
    )
    validated = _parse_bodies(requests).selectExpr(
        *(f"`{column}`" for column in requests.columns),
        *CATEGORICAL_INPUTS,
        *numeric_casts,
        f"IF(_is_object, concat_ws(',', {error_exprs}), 'body:malformed') AS errors",
    )
    return with_expressions(validated, is_valid="errors = ''")


def build_request_features(requests: DataFrame) -> DataFrame:
    """Return the valid requests with the twelve model inputs. Unlike in training, session lengths are not capped."""
    return add_row_features(
        validate_requests(requests)
        .filter("is_valid")
        .drop("body", "errors", "is_valid")
    )


def error_report(validated: DataFrame) -> DataFrame:
    """Count requests per day, caller and error, along with their share of that caller's requests for the day."""
    # Every request also counts under a null error, which yields the totals in the same pass.
    errors_expr = (
        "IF(is_valid, array(string(NULL)), array_append(split(errors, ','), NULL))"
    )
    counts = (
        validated.selectExpr("*", f"explode({errors_expr}) AS error")
        .groupBy(
            *named_columns(received_date="to_date(received_at)"), "caller", "error"
        )
        .agg(
            *named_columns(request_count="count(*)", first_request_id="min(request_id)")
        )
    )
    total_requests = "max(request_count) OVER (PARTITION BY received_date, caller)"
    shares = counts.selectExpr(
        "* EXCEPT (first_request_id)",
        f"request_count / {total_requests} AS error_share",
        "first_request_id",
    )
    return shares.filter("error IS NOT NULL")


def _parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``_is_object`` and, per field, ``_has_FIELD`` and its value, which is null on a type mismatch."""
    # Spark's JSON parsers ignore trailing content after the first value. Parsing "[body, hash of body]" and finding
    # that hash as the second element confirms that the body was exactly one value.
    first_pass = with_expensive_expressions(
        requests, _first="try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    )
    rejected_body = expr(
        r"IF(_first IS NULL AND body RLIKE '(?s)^\\s*[{].*[}]\\s*$', body, NULL)"
    )
    document_expr = "coalesce(_first, try_parse_json(concat('[', _rewritten, ',', xxhash64(body), ']')))"
    reparsed = with_expressions(
        first_pass.withColumn("_rewritten", _reparse_rejected_bodies(rejected_body)),
        _document=document_expr,
    )
    variant_exprs = {
        f"_{name}": f"try_variant_get(_document, '$[0].{name}')"
        for name in REQUEST_FIELDS
    }
    extracted = with_expressions(reparsed, **variant_exprs)

    output_exprs = {
        "_is_object": r"body RLIKE '^\\s*[{]' AND try_variant_get(_document, '$[1]', 'bigint') = xxhash64(body)"
    }
    for name in REQUEST_FIELDS:
        is_string = f"schema_of_variant(_{name}) = 'STRING'"
        string_value = f"try_cast(_{name} AS string)"
        output_exprs[f"_has_{name}"] = (
            f"_{name} IS NOT NULL AND NOT is_variant_null(_{name})"
        )
        if name in NUMERIC_FIELDS:
            output_exprs[name] = (
                f"IF({is_string}, {parse_double(string_value)}, try_cast(_{name} AS double))"
            )
        else:
            output_exprs[name] = f"IF({is_string}, {string_value}, NULL)"
    return with_expensive_expressions(extracted, **output_exprs)


def _reparse_rejected_bodies(rejected_body: Column) -> Column:
    """Reparse the few bodies Spark rejected, since they may only have exceeded its length or nesting limits."""

    @arrow_udf("string")
    def normalize_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                body and normalize_json_object(body, REQUEST_FIELDS)
                for body in bodies.to_pylist()
            ],
            pa.string(),
        )

    return normalize_bodies(rejected_body)


def _is_in_range(name: str) -> str:
    rule = NUMERIC_FIELDS[name]
    return f"({name} >= {double(rule.low)} AND {name} <= {double(rule.high)})"


def _field_error_sql(name: str) -> str:
    """Return SQL for a field's first validation error, or null if it is valid."""
    error_conditions = {"missing": f"NOT _has_{name}", "type": f"{name} IS NULL"}
    if name in NUMERIC_FIELDS:
        if NUMERIC_FIELDS[name].kind == "int":
            error_conditions["type"] += f" OR {name} != rint({name})"
        error_conditions["range"] = f"NOT {_is_in_range(name)}"
    branches = " ".join(
        f"WHEN {condition} THEN '{name}:{error_code}'"
        for error_code, condition in error_conditions.items()
    )
    return f"CASE {branches} END"
