"""Normalize valid JSON objects that exceed the limits of Spark's parser."""

import json
import math
import re
from collections.abc import Sequence

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)


def normalize_json_object(text: str, field_names: Sequence[str]) -> str | None:
    """Re-serialize the given fields as JSON that any parser accepts, or return None if ``text`` is not a JSON object.

    Numbers of any length become doubles, and nested values of any depth become empty arrays.
    """
    token_stack = [[]]
    try:
        for token in _STRING_OR_BRACKET.split(text):
            if token in ("[", "{"):
                token_stack.append([])
            token_stack[-1].append(token)
            if token in ("]", "}") and len(token_stack) > 2:
                _parse_flat(token_stack.pop())
                token_stack[-1].append("[]")
        fields = _parse_flat(sum(token_stack, [])) if len(token_stack) == 2 else None
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    return (
        "{"
        + ",".join(
            f"{json.dumps(name)}:{_to_json_literal(fields[name])}"
            for name in field_names
            if name in fields
        )
        + "}"
    )


def _parse_flat(tokens: list[str]) -> object:
    # ``parse_constant=int`` raises ValueError on NaN and Infinity, which are not valid JSON.
    return json.loads("".join(tokens), parse_int=float, parse_constant=int)


def _to_json_literal(value: object) -> str:
    return (
        ("1e999" if value > 0 else "-1e999")
        if isinstance(value, float) and math.isinf(value)
        else json.dumps(value)
    )
