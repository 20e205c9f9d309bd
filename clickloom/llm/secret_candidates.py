"""Regex rules for finding candidate secrets in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Rule(NamedTuple):
    """A detection rule that matches when the capture group of ``pattern`` has at least ``min_length`` characters.

    Matches of high-confidence (``is_firm``) rules are always reported.
    """

    kind: str
    pattern: str
    min_length: int
    is_firm: bool


class Candidate(NamedTuple):
    """A candidate secret at code point offsets ``[start, end)``, with the index in ``RULES`` of the matching rule.

    ``match_start`` is the start of the full regex match. For an assignment, that is at the variable name.
    """

    start: int
    rule: int
    end: int
    match_start: int


# Patterns must be valid in both RE2, which prefilters the texts, and Python's re, which finds the match offsets.
RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 16, True),
    Rule("hex", r"([0-9a-f]{32,})", 32, True),
    Rule(
        "setting",
        r"""(?i)(?:pwd|pass|auth|credentials?|key)["']? *[:=] *["']?([^\s"',;]+)""",
        8,
        False,
    ),
    Rule("url", r"://[^\s:/@]+:([^\s/@]+)@", 4, False),
    Rule("opaque", r"([A-Za-z0-9+/_-]{20,}={0,2})", 20, False),
)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield ``(index, text, candidates)`` for each text with candidates, which are sorted by start and then by rule."""
    has_match = np.stack(
        [
            pc.match_substring_regex(texts, rule.pattern).to_numpy(False)
            for rule in RULES
        ],
        axis=1,
    )
    for text_index in np.flatnonzero(has_match.any(axis=1)).tolist():
        text = texts[text_index].as_py()
        candidates = [
            Candidate(match.start(1), rule_index, match.end(1), match.start())
            for rule_index in np.flatnonzero(has_match[text_index]).tolist()
            for match in re.finditer(RULES[rule_index].pattern, text, re.ASCII)
            if match.end(1) - match.start(1) >= RULES[rule_index].min_length
        ]
        if candidates:
            yield text_index, text, sorted(candidates)
