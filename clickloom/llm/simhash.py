"""Near-duplicate detection by SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Only distinct fingerprints are indexed, so exact duplicates share one entry. If two fingerprints differ in at most
``r`` bits, their first segments differ in at most ``r // 2`` or their second in at most ``(r - 1) // 2``. Probing
those small Hamming balls in one table per segment finds every matching pair. Oversized buckets skip pairwise
comparison and are recursively re-indexed on the bits that are not yet part of the bucket key.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, inline, isnull, struct

from clickloom.llm.components import connected_components
from clickloom.llm.frames import (
    column,
    typed_literal,
    compact_partitions,
    row_key,
    clean_text,
)
from clickloom.llm.hot_keys import salted_join
from clickloom.llm.words import text_udf
from clickloom.runtime import Materializer, materialize, scratch_tables

HASH_SEED = 42
MAX_DISTANCE = 7
SHINGLES_PER_CHUNK = 2**15
_HAMMING_BALLS_SCHEMA = (
    "map<string, array<array<struct<flips: bigint, free: bigint, budget: int>>>>"
)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's shingles, including duplicates, as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return text_udf(fingerprint_batch, "bigint")(text)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_CHUNK):
        shingles = zip(
            *[
                words[start + shift : start + shift + SHINGLES_PER_CHUNK]
                for shift in range(width)
            ]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``is_first``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. ``is_first`` flags the document with that id, and ``key`` is the ``row_key`` for joining back
    to the input.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated. Null
    ids sort last, and different texts with the same id are separate documents. Duplicate rows get identical results,
    other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = docs.select(
        column(id_col).alias("doc_id"),
        fingerprint(clean_text(text_col), shingle_words).alias("fingerprint"),
        row_key(id_col, text_col).alias("key"),
    )
    members_df = materialize(fingerprints_df, "fingerprints")
    num_docs = members_df.count()
    with scratch_tables(docs.sparkSession, "simhash") as write:

        def store(df: DataFrame) -> DataFrame:
            return write(compact_partitions(df, num_docs))

        sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "key")
        nodes_df = store(
            members_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components_df = connected_components(
            find_hamming_pairs(nodes_df, max_distance, store), store
        )
        joined_df = nodes_df.join(
            components_df.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        assigned_df = store(
            joined_df.withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_df = store(
            assigned_df.groupBy("component").agg(F.min("first").alias("first"))
        )
        canonical_lookup_df = salted_join(
            assigned_df.drop("first"), canonical_df, "component"
        )
        canonical_lookup_df = materialize(
            compact_partitions(canonical_lookup_df, num_docs), "simhash-groups"
        )
    return salted_join(members_df, canonical_lookup_df, "fingerprint").selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key",
        "key = first.key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``. The schema is unchanged."""
    groups_df = near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    keyed_df = docs.select(
        row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    canonical_df = keyed_df.join(
        groups_df.filter("is_first").select("key"), "key", "left_semi"
    )
    numbered_df = canonical_df.selectExpr(
        "row", "row_number() OVER (PARTITION BY key ORDER BY key) AS copy"
    )
    return numbered_df.filter("copy = 1").select("row.*")


def find_hamming_pairs(
    nodes: DataFrame, max_distance: int, store: Materializer, max_bucket: int = 256
) -> DataFrame:
    """Find all pairs ``a``, ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits. Pairs may repeat.

    Each probe is compared with at most ``max_bucket`` fingerprints. This limit does not affect which pairs are found.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 2:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and max_bucket at least 2."
        )
    # ``free`` masks the bits that are not part of the bucket key, and ``budget`` is how many of them may still differ.
    index_df = nodes.selectExpr("fingerprint AS b", "-1L AS free")
    probes_df = nodes.selectExpr(
        "fingerprint AS a",
        "fingerprint AS sought",
        "-1L AS free",
        f"{max_distance} AS budget",
    )
    bucket_cols, masks, pair_dfs = ["free", "value"], [-1], []
    while True:
        submasks = {
            mask: [sum(half) for half in _split_mask_bits(mask)] for mask in masks
        }
        hamming_balls = {
            mask: [
                list(_hamming_ball_probes(mask, radius))
                for radius in range(max_distance + 1)
            ]
            for mask in masks
        }
        mask_key = col("free").cast("string")
        index_df = index_df.select(
            "b",
            explode(
                typed_literal(submasks, "map<string, array<bigint>>")[mask_key]
            ).alias("free"),
        )
        index_df = index_df.selectExpr("*", "b & ~free AS value")
        probe_fields = inline(
            typed_literal(hamming_balls, _HAMMING_BALLS_SCHEMA)[mask_key][col("budget")]
        )
        probes_df = probes_df.select("a", "sought", probe_fields).selectExpr(
            "a",
            "sought ^ flips AS sought",
            "free",
            "budget",
            "(sought ^ flips) & ~free AS value",
        )
        if not pair_dfs:
            # Pairs are symmetric, so probing in one direction is enough.
            probes_df = probes_df.filter("sought <= a")
        oversized_df = store(
            index_df.groupBy(bucket_cols).count().filter(col("count") > max_bucket)
        )
        candidates_df = probes_df.join(
            index_df.join(oversized_df, bucket_cols, "left_anti"), bucket_cols
        )
        pair_dfs.append(
            candidates_df.filter(
                f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
            ).select("a", "b")
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        index_df = index_df.join(oversized_df, bucket_cols, "left_semi")
        probes_df = probes_df.join(oversized_df, bucket_cols, "left_semi")
        masks = [half for pair in submasks.values() for half in pair]


def _split_mask_bits(mask: int) -> tuple[list[int], list[int]]:
    """Split the set bits of a mask into two segments of signed 64-bit values."""
    bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if mask & bit
    ]
    return bits[: len(bits) // 2], bits[len(bits) // 2 :]


def _hamming_ball_probes(mask: int, max_distance: int) -> Iterator[dict[str, int]]:
    """Yield the Hamming ball probes for both segments of ``mask``: bits to flip, remaining mask and distance budget."""
    first, second = _split_mask_bits(mask)
    for segment, rest, radius in (
        (first, second, max_distance // 2),
        (second, first, (max_distance - 1) // 2),
    ):
        for distance in range(radius + 1):
            for flipped in combinations(segment, distance):
                yield {
                    "flips": sum(flipped),
                    "free": sum(rest),
                    "budget": max_distance - distance,
                }
