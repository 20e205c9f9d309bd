"""Content-defined text segmentation in which identical symbol windows always fall in segments with the same anchor.

A window's anchor is its fixed-length substring with the minimum hash (winnowing; Schleimer, Wilkerson and Aiken,
2003). Adjacent windows usually share an anchor, and each run of such windows forms a segment.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from clickloom.llm.words import RollingHash, text_bytes, text_chunks

WINDOWS_PER_CHUNK = 2**16
_SEGMENT_SCHEMA = "key binary, unit int, base bigint, start bigint, end bigint, anchor bigint, sightings bigint, digest binary"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for windows of ``window`` symbols, ``unit`` bytes each, with anchors ``slack`` symbols shorter.

    The optional ``encode`` converts a chunk of texts to these symbols. Each search is identified by its ``unit``.
    """

    window: int
    slack: int
    unit: int = 1
    encode: Callable[[pa.Array], pa.Array] | None = None


def text_symbols(texts: pa.Array, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and offsets from ``text_bytes`` in symbols of ``unit`` bytes each."""
    content, offsets = text_bytes(texts)
    return content.view(f"<u{unit}"), offsets // unit


def split_into_segments(
    texts_df: DataFrame, searches: Sequence[SearchConfig]
) -> DataFrame:
    """Split ``(key, base, content)`` texts into segments for all searches in a single pass.

    A segment covers the windows starting in ``[start, end)``, measured in symbols and offset by ``base``.
    ``sightings`` counts the occurrences of its ``anchor``, and ``digest`` is a 128-bit hash of its bytes.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash(
            WINDOWS_PER_CHUNK + max(search.window for search in searches)
        )
        for batch in batches:
            if segments := [
                chunk
                for search in searches
                for chunk in _segment_batch(batch, search, hasher)
            ]:
                yield pa.concat_batches(segments)

    return texts_df.mapInArrow(segment_batches, _SEGMENT_SCHEMA)


def _segment_batch(
    batch: pa.RecordBatch, search: SearchConfig, hasher: RollingHash
) -> Iterator[pa.RecordBatch]:
    window, slack, unit, texts = (
        search.window,
        search.slack,
        search.unit,
        batch["content"],
    )
    if search.encode:
        texts = pa.concat_arrays(
            [search.encode(text_chunk) for text_chunk in text_chunks(texts)]
        )
    content, offsets = text_symbols(texts, unit)
    bases = batch["base"].to_numpy()
    for chunk_start, chunk_end in _chunk_ranges(offsets, window):
        chunk = content[chunk_start:chunk_end]
        run_starts, counts, anchors, anchor_counts = _anchor_runs(
            chunk, offsets - chunk_start, window, slack, hasher
        )
        text_indices = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        starts, raw_bytes = (
            bases[text_indices] + chunk_start + run_starts - offsets[text_indices],
            chunk.tobytes(),
        )
        byte_spans = map(
            slice,
            (run_starts * unit).tolist(),
            ((run_starts + counts + window - 1) * unit).tolist(),
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "unit": np.full(len(text_indices), unit, np.int32),
                "base": bases[text_indices],
                "start": starts,
                "end": starts + counts,
                "anchor": anchors.view(np.int64),
                "sightings": anchor_counts,
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(raw_bytes[span], unit)
                        for span in byte_spans
                    ],
                    pa.binary(),
                ),
            }
        )


def _chunk_ranges(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Yield symbol ranges that cover each window exactly once. Identical texts split the same way at any offset."""
    start = 0
    while start < offsets[-1]:
        boundary = int(
            offsets[np.searchsorted(offsets, start + WINDOWS_PER_CHUNK, "right") - 1]
        )
        next_start, overlap = (
            (boundary, 0)
            if boundary > start
            else (start + WINDOWS_PER_CHUNK, window - 1)
        )
        if next_start + overlap - start >= window:
            yield start, next_start + overlap
        start = next_start


def _anchor_runs(
    content: np.ndarray,
    offsets: np.ndarray,
    window: int,
    slack: int,
    hasher: RollingHash,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's first window index, window count, anchor hash and anchor occurrence count."""
    ngram_hashes = hasher.windows(content, window - slack)
    position_mask = np.uint64(2 ** (WINDOWS_PER_CHUNK + window).bit_length() - 1)
    # Pack the position into the low bits so that ties resolve to the leftmost substring.
    min_hashes = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while width <= slack:
        step = min(width, slack + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_run_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
    boundaries = offsets[
        np.searchsorted(offsets, 0) : np.searchsorted(offsets, len(content))
    ]
    is_run_start[
        np.clip(
            np.concatenate([boundaries, boundaries - window + 1]),
            0,
            len(min_hashes) - 1,
        )
    ] = True
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(min_hashes))
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    in_bounds = starts + window <= text_ends
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    text_ends = text_ends[in_bounds]
    anchors = ngram_hashes[min_hashes[starts] & position_mask]
    # Periodic text repeats the same anchor, so merge those runs, up to about one window in length.
    keys = np.stack([anchors.view(np.int64), text_ends, (text_ends - starts) // window])
    heads = np.flatnonzero((np.diff(keys, prepend=-1) != 0).any(axis=0))
    return (
        starts[heads],
        np.add.reduceat(counts, heads),
        anchors[heads],
        np.diff(heads, append=len(starts)),
    )
