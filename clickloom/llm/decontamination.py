"""Detect benchmark items in training documents with greedy string tiling, even if fragmented or reordered.

A seed is an n-gram of ``min_match`` words, and every tile consists of seeds. Documents and items are therefore joined
on seeds, and only pairs whose shared seeds could reach the coverage threshold are tiled. A typical benchmark is
broadcast to avoid shuffling the corpus. A larger one uses a shuffle join with the same result: a size-bounded Bloom
filter prunes document seeds before the shuffle, and frequently matched seeds and items are salted to handle skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    sort_array,
    struct,
)

from clickloom.llm.frames import (
    left_join_on_key,
    column,
    row_key,
    clean_text,
    unique_column_name,
    with_struct_fields,
)
from clickloom.llm.hot_keys import salted_join
from clickloom.llm.tiling import greedy_tiles
from clickloom.llm.words import RollingHash, Words, arrow_type, concat_ranges, text_udf
from clickloom.runtime import Materializer, materialize, scratch_tables

MAX_BROADCAST_BYTES = 16 * 2**20
FILTER_BITS = 22
# Maximum Bloom filter size in 64-bit words (32 MB), for benchmarks that are too large to broadcast.
MAX_BLOOM_FILTER_WORDS = 2**22
_TILING_SCHEMA = "coverage: double, tiles: array<struct<item_start: bigint, text_start: bigint, length: bigint>>"


@dataclass(frozen=True)
class TilingRule:
    """Leak thresholds: tiles of at least ``min_match`` words must cover ``min_coverage`` of an item's words."""

    min_match: int = 4
    min_coverage: float = 0.6

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be at least 1, and min_coverage above 0 and at most 1."
            )

    def seeds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all seed hashes in order, along with the index of the text containing each seed."""
        hashes = RollingHash(len(words.hashes)).windows(words.hashes, self.min_match)
        text_indices = words.owners
        valid_starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[self.min_match - 1 :]
        )
        return hashes[valid_starts], text_indices[valid_starts]

    def leak(self, item: np.ndarray, text: np.ndarray) -> dict | None:
        """Return the item's coverage and tiles in the text, or ``None`` if coverage is below ``min_coverage``."""
        tiles = greedy_tiles(item, text, self.min_match)
        coverage = sum(length for _, _, length in tiles) / len(item)
        return (
            {"coverage": coverage, "tiles": sorted(tiles)}
            if coverage >= self.min_coverage
            else None
        )


class SeedIndex:
    """A sorted index of benchmark seed hashes, with a prefilter that rejects most non-matches in one lookup."""

    def __init__(self, items: pa.Table, rule: TilingRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._items = Words.of(items["item"].combine_chunks())
        seeds, item_indices = rule.seeds(self._items)
        order = np.argsort(seeds)
        self._seeds, self._holders, self._lengths = (
            seeds[order],
            item_indices[order],
            self._items.counts,
        )
        self._may_match = np.zeros(2**FILTER_BITS, bool)
        self._may_match[seeds >> np.uint64(64 - FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the leaked benchmark items found in each text."""
        words = Words.of(texts)
        leaks = [[] for _ in range(len(texts))]
        seeds, text_indices = self._rule.seeds(words)
        candidates = np.flatnonzero(
            self._may_match[seeds >> np.uint64(64 - FILTER_BITS)]
        )
        hits = candidates[
            self._seeds.take(self._seeds.searchsorted(seeds[candidates]), mode="clip")
            == seeds[candidates]
        ]
        matched_text_indices, group_starts = np.unique(
            text_indices[hits], return_index=True
        )
        for text_index, shared_seeds in zip(
            matched_text_indices, np.split(seeds[hits], group_starts[1:])
        ):
            for item_index in self._within_reach(np.unique(shared_seeds)):
                if leak := self._rule.leak(
                    self._items.of_text(item_index), words.of_text(text_index)
                ):
                    leaks[text_index].append({"item_id": self._ids[item_index], **leak})
        return leaks

    def _within_reach(self, shared_seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items that could reach ``min_coverage`` given the shared seeds."""
        starts = self._seeds.searchsorted(shared_seeds)
        ends = self._seeds.searchsorted(shared_seeds, "right")
        item_indices, counts = np.unique(
            self._holders[concat_ranges(starts, ends - starts)], return_counts=True
        )
        return item_indices[
            counts * self._rule.min_match / self._lengths[item_indices]
            >= self._rule.min_coverage
        ]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: TilingRule = TilingRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array with ``(item_id, coverage, tiles)`` for each benchmark item found, sorted by integer id.

    Tile positions are zero-based word offsets; case and punctuation are ignored. Null or empty texts and items shorter
    than a seed never match. Long texts are searched in full. Each duplicate document gets a result, while items are
    deduplicated. Either input may be empty or contain null ids. An existing ``leaks`` column is replaced.
    """
    items_df = benchmark_df.select(
        column(item_id_col).cast("long").alias("item_id"),
        clean_text(item_text_col).alias("item"),
    )
    items_df = items_df.distinct()
    if (
        items_df.selectExpr("coalesce(sum(octet_length(item) + 8), 0)").first()[0]
        <= max_broadcast_bytes
    ):
        return_type = f"array<struct<item_id: bigint, {_TILING_SCHEMA}>>"
        index = SeedIndex(items_df.toArrow(), rule)
        leaks_type = arrow_type(return_type)
        find_leaks = text_udf(
            lambda texts: pa.array(index.leaks(texts), leaks_type), return_type
        )
        return with_struct_fields(
            docs_df, struct(sort_array(find_leaks(clean_text(text_col))).alias("leaks"))
        )

    join_key = row_key(id_col, text_col)
    leaks_col = unique_column_name(docs_df, "found")
    texts_df = docs_df.select(join_key.alias("key"), clean_text(text_col).alias("text"))
    with scratch_tables(docs_df.sparkSession, "decontamination") as store:
        leaks_df = materialize(
            _join_by_shuffle(texts_df, items_df, rule, store).toDF("key", leaks_col),
            "leaks",
        )
    joined_df = left_join_on_key(docs_df, join_key, leaks_df)
    return with_struct_fields(
        joined_df, struct(coalesce(leaks_col, array()).alias("leaks"))
    ).drop(leaks_col)


def _join_by_shuffle(
    texts_df: DataFrame, items_df: DataFrame, rule: TilingRule, store: Materializer
) -> DataFrame:
    """Return the ``key`` and list of leaks for each contaminated text, using a shuffle join."""
    leak_type = arrow_type(f"struct<{_TILING_SCHEMA}>")

    def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                (batch["item"][i : i + 1], batch["text"][i : i + 1])
                for i in range(batch.num_rows)
            )
            leaks = [
                rule.leak(Words.of(item).hashes, Words.of(text).hashes)
                for item, text in pairs
            ]
            yield batch.select(["key", "item_key", "item_id"]).append_column(
                "leak", pa.array(leaks, leak_type)
            )

    keyed_df = store(
        items_df.withColumns(
            {"item_key": row_key("item_id", "item"), "seeds": _seeds(col("item"), rule)}
        )
    )
    item_seeds_df = keyed_df.selectExpr(
        "item_key",
        f"size(seeds) + {rule.min_match - 1} AS words",
        "explode(seeds) AS seed",
    )
    candidate_seeds = array_distinct(
        _seeds(col("text"), rule, _build_bloom_filter(item_seeds_df))
    )
    text_seeds_df = store(
        texts_df.select("key", explode(candidate_seeds).alias("seed"))
    )
    overlap_df = (
        salted_join(text_seeds_df, item_seeds_df, "seed")
        .groupBy("key", "item_key", "words")
        .count()
    )
    candidate_pairs_df = store(
        overlap_df.filter(
            col("count") * rule.min_match / col("words") >= rule.min_coverage
        )
    )
    tiled_df = salted_join(candidate_pairs_df, keyed_df.drop("seeds"), "item_key").join(
        texts_df, "key"
    )
    tiled_df = tiled_df.mapInArrow(
        tile_pairs,
        f"key binary, item_key binary, item_id bigint, leak struct<{_TILING_SCHEMA}>",
    )
    leaks_df = tiled_df.filter("leak IS NOT NULL").distinct()
    return leaks_df.groupBy("key").agg(
        expr("sort_array(collect_list(struct(item_id, leak.coverage, leak.tiles)))")
    )


def _build_bloom_filter(item_seeds_df: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter. A seed's low six bits select the bit, and the rest select the 64-bit word."""
    bloom_filter = np.zeros(
        min(item_seeds_df.count() + 1, MAX_BLOOM_FILTER_WORDS), np.int64
    )
    grouped_seeds = item_seeds_df.groupBy(
        expr(f"pmod(shiftright(seed, 6), {len(bloom_filter)}) AS cell")
    )
    bitmasks = grouped_seeds.agg(
        expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    ).toArrow()
    bloom_filter[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _seeds(
    text: Column, rule: TilingRule, bloom_filter: np.ndarray | None = None
) -> Column:
    """Return a text's seed hashes, optionally keeping only those that pass a filter from ``_build_bloom_filter``."""

    def extract_seeds(chunk: pa.Array) -> pa.Array:
        hashes, text_indices = rule.seeds(Words.of(chunk))
        hashes = hashes.view(np.int64)
        if bloom_filter is not None:
            candidates = np.flatnonzero(
                bloom_filter[(hashes >> 6) % len(bloom_filter)] >> (hashes & 63) & 1
            )
            hashes = hashes[candidates]
            text_indices = text_indices[candidates]
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(chunk) + 1)), hashes
        )

    return text_udf(extract_seeds, "array<bigint>")(text)
