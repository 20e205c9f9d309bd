"""Strict parsing of numeric strings. Malformed values become null instead of raising an error."""

from clickloom.functions.sql import is_finite

_DECIMAL = "^ *[+-]?(?=[.]?[0-9])([0-9]*+)[.]?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *\\\\z"
_DIGITS = "^ *[+-]?[0-9]++ *\\\\z"


def is_decimal(text: str) -> str:
    """Check whether ``text`` is a decimal number with optional sign, exponent and surrounding spaces."""
    return f"{text} RLIKE '{_DECIMAL}'"


def is_digits(text: str) -> str:
    """Check whether ``text`` is a sequence of digits with optional sign and surrounding spaces."""
    return f"{text} RLIKE '{_DIGITS}'"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double. A plain cast would also accept ``NaN``, ``Inf``, ``0x1p3`` and ``1d``."""
    return f"IF({is_decimal(text)}, try_cast({text} AS double), NULL)"


def parse_integer(text: str, data_type: str) -> str:
    """Parse a decimal string as an ``int`` or ``bigint`` if it is integral and in range: ``9.0`` and ``0.9e1`` are 9.

    The check uses the string's digits, so long ids keep their precision and a tiny fraction is never rounded away.
    """
    integer, fraction, exponent = (
        f"regexp_extract({text}, '{_DECIMAL}', {group})" for group in (1, 2, 3)
    )
    significant_digits = (
        f"length(trim(TRAILING '0' FROM concat({integer}, {fraction})))"
    )
    digits_before_point = (
        f"length({integer}) + coalesce(double(nullif({exponent}, '')), 0)"
    )
    return f"""CASE
        WHEN {is_digits(text)} THEN try_cast({text} AS {data_type})
        WHEN NOT coalesce({is_decimal(text)}, false) THEN NULL
        WHEN {significant_digits} = 0 THEN 0
        WHEN {significant_digits} <= {digits_before_point} AND abs(try_cast({text} AS double)) < 1e19
            THEN try_cast(try_cast({text} AS decimal(38, 0)) AS {data_type})
    END"""


def parse_as(text: str, data_type: str) -> str:
    """Parse a CSV field as the SQL type ``data_type``. Empty fields and numbers that overflow become null."""
    if data_type == "string":
        return f"nullif({text}, '')"
    if data_type == "double":
        number = f"try_cast({text} AS double)"
        return f"IF({is_decimal(text)} AND {is_finite(number)}, {number}, NULL)"
    return parse_integer(text, data_type)
