"""Random draws that depend only on a seed, a purpose and a row key.

Unlike ``rand``, they do not change when a table is repartitioned or a task is retried.
"""

from collections.abc import Mapping
from itertools import accumulate

from clickloom.functions.sql import double


def uniform(key: str, purpose: str, seed: int) -> str:
    """A uniform number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({seed}, {purpose!r}, {key}), 11) / {double(2**53)})"


def portable_uniform(key: str, purpose: str, seed: int) -> str:
    """A uniform number in [0, 1) that any system can reproduce: 32 bits of the MD5 of ``seed:purpose:key``."""
    digest = f"md5(concat('{seed}:{purpose}:', string({key})))"
    return f"(bigint(conv(left({digest}, 8), 16, 10)) / {double(2**32)})"


def uniform_int(draw: str, bound: int) -> str:
    """Turn a uniform draw into one of 0 to ``bound - 1``."""
    return f"floor({draw} * {bound})"


def weighted_choice(draw: str, weights: Mapping[str, float]) -> str:
    """Turn a uniform draw into one of the words in ``weights``, in proportion to its weight."""
    *words, last = weights
    total = sum(weights.values())
    ends = accumulate(weights.values())
    branches = " ".join(
        f"WHEN {draw} < {double(end / total)} THEN {word!r}"
        for word, end in zip(words, ends)
    )
    return f"CASE {branches} ELSE {last!r} END"


def exponential(draw: str, mean: float) -> str:
    """Turn a uniform draw into an exponential one by inverting the distribution function."""
    return f"({double(-mean)} * log1p(-{draw}))"


def normal(key: str, purpose: str, seed: int, mean: float, deviation: float) -> str:
    """A normal draw, by the Box-Muller transform of two uniform ones."""
    radius = f"sqrt({exponential(uniform(key, f'{purpose}:radius', seed), 2)})"
    angle = f"2 * pi() * {uniform(key, f'{purpose}:angle', seed)}"
    return f"({double(mean)} + {double(deviation)} * {radius} * cos({angle}))"
