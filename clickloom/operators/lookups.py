"""Joining a large table with hot keys to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``df`` to a materialized ``lookup``, which is scanned first to estimate its size.

    A small lookup is broadcast. A large one is joined on a salted key, which spreads hot keys across partitions.
    """
    lookup_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(broadcast(lookup), list(on))
    salted = df.selectExpr("*", f"pmod(hash(*), {NUM_SALT_BUCKETS}) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"]).drop("_salt")
