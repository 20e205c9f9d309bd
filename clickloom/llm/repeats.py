"""Exact substring deduplication using suffix arrays over corpus shards.

A suffix array only finds duplicates within its own shard, so texts are split into segments (see ``anchors``) and
segments that share an anchor go to the same shard. A segment with a unique anchor cannot be a duplicate and is never
sorted. For identical segments, only two copies are sorted and the result applies to the rest. Hot anchors, which have
too many distinct segments, are handled recursively by splitting their segments again with longer anchors.

Word-level duplicates are found by the same pipeline, with one symbol per word instead of per byte.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clickloom.llm.anchors import SearchConfig, split_into_segments, text_symbols
from clickloom.llm.frames import (
    left_join_on_key,
    column,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from clickloom.llm.hot_keys import salted_join
from clickloom.llm.induced_sort import MAX_LCP, sort_suffixes, unpack_suffix_tuples
from clickloom.llm.spilling import MemoryBudget, SpillingQueue
from clickloom.llm.words import RollingHash, Words, concat_ranges, text_bytes, text_udf
from clickloom.runtime import Materializer, materialize, scratch_tables, get_parallelism

MAX_SLACK = 255
SLACK_DIVISOR = 16
LOCALITY_BYTES = 2**13
WORD_SYMBOL_BYTES = 8
_RANGE_SCHEMA = "key binary, start bigint, end bigint"
# Bytes map to symbols 1 to 256. Symbol 256 is byte 0xFF, which never occurs in UTF-8. Words map to larger symbols.
_SEPARATOR = 256


@dataclass(frozen=True)
class ShardSettings:
    """Sharding and memory settings for the suffix sort. These do not affect results."""

    shard_bytes: int = 3 * 2**20
    max_anchor_bytes: int = 2**20
    memory: MemoryBudget = MemoryBudget()


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ShardSettings = ShardSettings(),
    min_words: int | None = None,
) -> DataFrame:
    """Add ``spans``, the maximal ``(start, end)`` byte ranges of duplicate substrings, and ``kept``, the remainder.

    A substring of length ``min_bytes`` is a duplicate if it also starts at any other position, including overlapping
    positions and those in the same document. Every occurrence is removed, including the first, and matches never cross
    document boundaries. ``kept`` is binary because a span may end inside a multi-byte character.

    A passage of many short words may be shorter than ``min_bytes``. Set ``min_words`` to also add ``word_spans``, the
    maximal zero-based word ranges covered by duplicate passages of that many words. These are only reported and do not
    affect ``kept``. Words are tokenized by ``Words.of``, ignoring case and punctuation, and compared by 63-bit hash.

    Null, empty and short texts have no spans. Long texts are not truncated. Duplicate rows match each other, and ids
    may be null or non-unique. Empty input produces empty output. Existing columns with the output names are replaced.
    """
    if not 0 < min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be 1 to {MAX_LCP}.")
    if min_words is not None and not 0 < min_words <= MAX_LCP:
        raise ValueError(f"min_words must be 1 to {MAX_LCP}.")
    key = row_key(id_col, text_col)
    content = coalesce(column(text_col).cast("binary"), lit(b""))
    searches = [SearchConfig(min_bytes, _anchor_slack(min_bytes))]
    if min_words:
        searches.append(
            SearchConfig(
                min_words, _anchor_slack(min_words), WORD_SYMBOL_BYTES, _encode_words
            )
        )
    spans_col = unique_column_name(docs, "found")
    with scratch_tables(docs.sparkSession, "repeats") as store:
        texts = docs.select(
            key.alias("key"),
            lit(0).cast("long").alias("base"),
            content.alias("content"),
        )
        windows = _find_repeated_windows(texts, searches, settings, store)
        merged = _merge_ranges(
            windows.withColumn("end", col("end") + _window_length(searches) - 1),
            ["key", "unit"],
        )
        spans_by_unit = expr(
            "map_from_entries(collect_list(struct(unit, spans)))"
        ).alias(spans_col)
        spans = materialize(merged.groupBy("key").agg(spans_by_unit), "repeated-spans")
    byte_spans, word_spans = (
        coalesce(try_element_at(spans_col, lit(unit)), array())
        for unit in (1, WORD_SYMBOL_BYTES)
    )
    fields = [
        byte_spans.alias("spans"),
        _remove_spans(content, byte_spans).alias("kept"),
    ]
    if min_words:
        fields.append(word_spans.alias("word_spans"))
    return with_struct_fields(left_join_on_key(docs, key, spans), struct(*fields)).drop(
        spans_col
    )


def _anchor_slack(window: int) -> int:
    return min(2 * window // 3, MAX_SLACK)


def _window_length(searches: Sequence[SearchConfig]) -> Column:
    """Return the window length of the search that matches each row's ``unit``."""
    return coalesce(
        *[when(col("unit") == search.unit, search.window) for search in searches]
    )


def _encode_words(contents: pa.Array) -> pa.Array:
    """Encode each word as one symbol of ``WORD_SYMBOL_BYTES`` bytes, replacing any invalid UTF-8 first."""
    try:
        texts = contents.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()]
        )
    words = Words.of(texts)
    codes = ((words.hashes >> np.uint64(1)) + np.uint64(_SEPARATOR)).astype(
        f"<u{WORD_SYMBOL_BYTES}"
    )
    offsets = pa.array(words.bounds * WORD_SYMBOL_BYTES, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, offsets.buffers()[1], pa.py_buffer(codes)]
    )


def _find_repeated_windows(
    texts: DataFrame,
    searches: Sequence[SearchConfig],
    settings: ShardSettings,
    store: Materializer,
) -> DataFrame:
    """Return the start offsets of duplicate windows as ``(key, unit, start, end)`` ranges, which may overlap."""
    segments = store(split_into_segments(texts, searches))
    # An anchor's default shard key (``home``) identifies one of the text blocks containing it. Consecutive segments
    # usually share this key, so they reach a shard as one contiguous fragment and their overlaps are sorted only once.
    anchors = segments.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"),
        expr(f"min(xxhash64(key, start * unit DIV {LOCALITY_BYTES})) AS home"),
    )
    candidates = store(
        salted_join(
            segments, store(anchors.filter("sightings > 1").drop("sightings")), "anchor"
        )
    )
    location = struct("key", "base", "start", "end")
    min_max_locations = array_distinct(array(F.min(location), F.max(location))).alias(
        "places"
    )
    segment_groups = candidates.groupBy("digest", "anchor", "home", "unit")
    distinct_segments = store(
        segment_groups.agg(count("*").alias("copies"), min_max_locations)
    )
    duplicate_digests = distinct_segments.filter("copies > size(places)").select(
        "digest"
    )
    duplicates = salted_join(
        candidates.select("digest", "key", "unit", "start", "end"),
        duplicate_digests,
        "digest",
        "left_semi",
    )
    duplicates = duplicates.drop("digest")

    representatives = distinct_segments.selectExpr(
        "anchor", "home", "unit", "inline(places)"
    )
    segment_bytes = (col("end") - col("start") + _window_length(searches)) * col("unit")
    anchor_sizes = representatives.groupBy("anchor").agg(
        F.sum(segment_bytes).alias("bytes")
    )
    # Hot anchors get their own shard key. Oversized ones get a null shard, unless the anchor covers the full window.
    hot_anchors = store(
        anchor_sizes.filter(
            col("bytes") > min(LOCALITY_BYTES, settings.max_anchor_bytes)
        )
    )
    is_full_window = col("unit").isin(
        [search.unit for search in searches if search.slack == 0]
    )
    is_assignable = (col("bytes") <= settings.max_anchor_bytes) | is_full_window
    shard_key = when(isnull("bytes"), col("home")).when(is_assignable, col("anchor"))
    fragments = store(
        _extract_shard_fragments(
            representatives.join(hot_anchors, "anchor", "left").withColumn(
                "shard", shard_key
            ),
            texts,
            searches,
        )
    )

    sizes = dict(
        fragments.groupBy(struct("unit", isnotnull("shard"))).sum("bytes").collect()
    )
    for search in searches:
        search_fragments = fragments.filter(col("unit") == search.unit)
        if (search.unit, True) in sizes:
            num_partitions = max(
                math.ceil(sizes[search.unit, True] / settings.shard_bytes),
                get_parallelism(texts.sparkSession),
            )
            shards = search_fragments.filter("shard IS NOT NULL").repartition(
                num_partitions, "shard"
            )
            matches = shards.mapInArrow(
                partial(_find_shard_repeats, search=search, memory=settings.memory),
                _RANGE_SCHEMA,
            )
            duplicates = duplicates.unionByName(
                store(matches).withColumn("unit", lit(search.unit))
            )
        if (search.unit, False) in sizes:
            unassigned = search_fragments.filter("shard IS NULL").select(
                "key", "base", "content"
            )
            refined_search = SearchConfig(
                search.window, search.slack // SLACK_DIVISOR, search.unit
            )
            duplicates = duplicates.union(
                _find_repeated_windows(unassigned, [refined_search], settings, store)
            )
    return duplicates


def _extract_shard_fragments(
    segments: DataFrame, texts: DataFrame, searches: Sequence[SearchConfig]
) -> DataFrame:
    """Merge contiguous segments in the same shard into fragments and extract their content, encoded for each search."""
    group_cols = ["key", "base", "unit", "shard"]
    runs = _merge_ranges(segments, group_cols).select(
        *group_cols, inline("spans"), _window_length(searches).alias("window")
    )
    slices = expr(
        "collect_list(struct(unit, shard, start, int(end - start + window - 1) * unit AS bytes)) AS wanted"
    )
    joined = texts.join(runs.groupBy("key", "base").agg(slices), ["key", "base"])
    numbered = joined.selectExpr(
        "*", "row_number() OVER (PARTITION BY key, base ORDER BY key) AS copy"
    )
    symbols = map_from_arrays(
        lit([search.unit for search in searches]),
        array(*map(_encode_content, searches)),
    )
    encoded = numbered.filter("copy = 1").withColumn("symbols", symbols)
    content_expr = (
        "substr(symbols[it.unit], int(it.start - base) * it.unit + 1, it.bytes)"
    )
    fragment_fields = (
        f"key, it.unit, it.start AS base, {content_expr} AS content, it.shard, it.bytes"
    )
    return encoded.selectExpr(
        f"inline(transform(wanted, it -> struct({fragment_fields})))"
    )


def _encode_content(search: SearchConfig) -> Column:
    return (
        text_udf(search.encode, "binary")(col("content"))
        if search.encode
        else col("content")
    )


def _merge_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges within each group.

    Starts and ends are sorted independently. A merged range closes wherever the next start exceeds the current end.
    """
    grouped = ranges.groupBy(*group_cols).agg(
        collect_set(struct("start", "end")).alias("held")
    )
    ordered = with_struct_fields(
        grouped,
        expr("struct(sort_array(held.start) AS starts, sort_array(held.end) AS ends)"),
    )
    starts = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ends = "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1))"
    return ordered.selectExpr(
        *group_cols,
        f"zip_with({starts}, {ends}, (start, end) -> struct(start, end)) AS spans",
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. ``content`` is wrapped in a one-element array so it is evaluated once."""

    def concat_gaps(value: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, F.length(value).cast("long")),
            lambda start, end: substr(
                value, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return transform(array(content), concat_gaps)[0]


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], search: SearchConfig, memory: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in a shard: adjacent suffix array entries whose common prefix covers a full window."""
    window = search.window
    text, keys, bases, boundaries = _concatenate_shard(batches, search.unit, memory)
    if len(keys) and len(text) * np.dtype(np.int64).itemsize <= memory.resident_bytes:
        text, keys, bases, boundaries = _prune_unique_substrings(
            text, keys, bases, boundaries, window, memory
        )
    suffixes = sort_suffixes(
        text if search.unit == 1 else _rank_encode(text, memory), window, memory
    )
    is_repeat = memory.array(len(text), bool)
    for chunk in memory.slices(len(text), start=1):
        positions, lcp = unpack_suffix_tuples(suffixes[chunk.start - 1 : chunk.stop])
        match_indices = np.flatnonzero(lcp[1:] == window) + 1
        is_repeat[positions[match_indices]] = is_repeat[
            positions[match_indices - 1]
        ] = True
    for chunk in memory.slices(len(text)):
        repeats = np.flatnonzero(is_repeat[chunk]) + chunk.start
        fragment_ids = np.searchsorted(boundaries, repeats, "right") - 1
        in_bounds = repeats + window < boundaries[fragment_ids + 1]
        repeats = repeats[in_bounds]
        fragment_ids = fragment_ids[in_bounds]
        run_starts = np.flatnonzero(np.diff(repeats, prepend=-2) != 1)
        fragment_ids = fragment_ids[run_starts]
        starts = repeats[run_starts] - boundaries[fragment_ids] + bases[fragment_ids]
        ends = starts + np.diff(run_starts, append=len(repeats))
        yield pa.record_batch(
            {
                "key": pa.array(keys[fragment_ids].tolist(), pa.binary()),
                "start": starts,
                "end": ends,
            }
        )


def _prune_unique_substrings(
    text: np.ndarray,
    keys: np.ndarray,
    bases: np.ndarray,
    boundaries: np.ndarray,
    window: int,
    memory: MemoryBudget,
) -> list[np.ndarray]:
    """Shrink a concatenated shard before sorting by splitting its fragments at unique substrings.

    A duplicate cannot contain a substring that occurs only once. Substrings are sampled by hash, so either all
    occurrences of a substring are counted or none are.
    """
    length = window // 8 + 1
    threshold = (2**64 - 1) // (window // 24 + 1)
    rolling_hash = RollingHash(memory.chunk + length)
    positions = []
    sampled_hashes = []
    for chunk in memory.slices(len(text) - 1):
        hashes = rolling_hash.windows(
            text[chunk.start : chunk.stop + length - 1], length
        )
        sampled_indices = np.flatnonzero(hashes <= threshold)
        positions.append(sampled_indices + chunk.start)
        sampled_hashes.append(hashes[sampled_indices])
    _, first_indices, counts = np.unique(
        np.concatenate(sampled_hashes), return_index=True, return_counts=True
    )
    split_points = np.sort(
        np.concatenate(
            [np.concatenate(positions)[first_indices[counts == 1]], boundaries - 1]
        )
    )
    starts, fragment_ids = (
        split_points[:-1] + 1,
        np.searchsorted(boundaries, split_points[1:], "right") - 1,
    )
    sizes = (
        np.minimum(split_points[1:] + length, boundaries[fragment_ids + 1]) - 1 - starts
    )
    starts, fragment_ids, sizes = (
        values[sizes >= window] for values in (starts, fragment_ids, sizes)
    )
    ends = np.cumsum(sizes + 1)
    pruned = np.append(text[concat_ranges(starts, sizes + 1)], text[-1])
    pruned[ends - 1] = _SEPARATOR
    return [
        pruned,
        keys[fragment_ids],
        bases[fragment_ids] + starts - boundaries[fragment_ids],
        np.append(0, ends),
    ]


def _rank_encode(text: np.ndarray, memory: MemoryBudget) -> np.ndarray:
    """Replace each symbol in ``text`` with its rank in the shard's sorted alphabet."""
    alphabet = pc.unique(text).sort()
    ranks = memory.array(len(text), np.uint32)
    step = max(memory.chunk, len(alphabet))
    for start in range(0, len(text), step):
        ranks[start : start + step] = pc.index_in(text[start : start + step], alphabet)
    return ranks


def _concatenate_shard(
    batches: Iterator[pa.RecordBatch], unit: int, memory: MemoryBudget
) -> list[np.ndarray]:
    """Concatenate a shard's fragments, with a separator after each.

    Returns the text and the fragments' keys, base offsets and boundaries.
    """
    symbol_dtype = np.uint16 if unit == 1 else np.uint64
    text, keys, bases, boundaries = (
        SpillingQueue(memory, dtype)
        for dtype in (symbol_dtype, "V16", np.int64, np.int64)
    )
    total_length = 0
    for batch in batches:
        content, offsets = text_symbols(batch["content"], unit)
        text.append(
            np.insert(content.astype(symbol_dtype) + 1, offsets[1:], _SEPARATOR)
        )
        keys.append(text_bytes(batch["key"])[0].view("V16"))
        bases.append(batch["base"].to_numpy())
        boundaries.append(total_length + offsets[:-1] + np.arange(batch.num_rows))
        total_length += len(content) + batch.num_rows
    text.append(np.zeros(1))
    boundaries.append(np.array([total_length]))
    return [queue.pop_all() for queue in (text, keys, bases, boundaries)]
