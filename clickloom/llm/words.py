"""Vectorized NumPy utilities for text batches: byte buffers, token hashes and rolling hashes over either."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**19
MULTIPLIER = 0x9E3779B97F4A7C15
LONG_WORD_BYTES = 64
STEM_BYTES = 5
_GAP, _LETTER, _MARK = 0, 1, 2
# Half-open code point ranges: typographic, ideographic and full-width punctuation; kana and ideographs.
_WIDE_PUNCTUATION = (
    (0x2000, 0x2040),
    (0x3000, 0x3040),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
)
_UNSPACED_SCRIPTS = ((0x3040, 0x3100), (0x3400, 0xA000))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, ending with the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into chunks whose working arrays fit in the CPU cache."""
    offsets = text_bytes(texts)[1]
    starts = np.flatnonzero(
        np.diff(offsets[:-1] // CHUNK_BYTES, prepend=-1)
    ).tolist() or [0]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def text_udf(
    chunk_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function that returns one value per text in a chunk as an Arrow UDF over a text column."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for chunk in text_chunks(texts)])

    return arrow_udf(process_batch, return_type)


def arrow_type(spark_type: str) -> pa.DataType:
    """Convert a Spark DDL type string to the corresponding Arrow type."""
    return to_arrow_type(DataType.fromDDL(spark_type))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that any subset of their bits can serve as a bucket index."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class RollingHash:
    """Karp-Rabin rolling hash, modulo 2**64, for sequences of up to ``capacity`` values."""

    def __init__(self, capacity: int) -> None:
        self._powers = np.cumprod(np.full(capacity, MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(capacity, pow(MULTIPLIER, -1, 2**64), np.uint64)
        )

    def windows(self, values: np.ndarray, window_size: int) -> np.ndarray:
        """Return the hash of every complete sliding window ``values[i : i + window_size]``."""
        num_windows = max(len(values) - window_size + 1, 0)
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * self._inverses[
            :num_windows
        ]


@dataclass(frozen=True)
class Words:
    """Hashed tokens for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, verbatim: bool = False) -> "Words":
        """Lowercase and tokenize on whitespace and punctuation; ``verbatim`` keeps case and punctuation runs.

        Chinese and Japanese are written without spaces, so each of their characters is a separate token.
        """
        padded, starts, lengths, bounds = _tokenize(texts, verbatim)
        return cls(_hash_slices(padded, starts, lengths), bounds)

    @classmethod
    def with_stems(cls, texts: pa.Array) -> "Words":
        """Like ``of``, but follow each token with its stem, a short byte prefix shared by its inflections."""
        padded, starts, lengths, bounds = _tokenize(texts, False)
        stem_hashes = ~_hash_slices(padded, starts, np.minimum(lengths, STEM_BYTES))
        return cls(
            np.column_stack(
                [_hash_slices(padded, starts, lengths), stem_hashes]
            ).ravel(),
            2 * bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of_text(self, index: int) -> np.ndarray:
        """Return the token hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])


def _tokenize(
    texts: pa.Array, verbatim: bool
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded byte buffer, token start offsets, token lengths and per-text token bounds."""
    content, offsets = text_bytes(texts if verbatim else pc.utf8_lower(texts))
    padded = content.tobytes() + b" " * 8
    byte_types, cjk_starts = _classify_bytes(padded, _MARK if verbatim else _GAP)
    is_boundary = np.concatenate([[True], byte_types[1:] != byte_types[:-1]])
    is_boundary[offsets] = is_boundary[cjk_starts] = is_boundary[cjk_starts + 3] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_types[boundaries])
    starts = boundaries[token_indices]
    return (
        padded,
        starts,
        boundaries[token_indices + 1] - starts,
        np.searchsorted(starts, offsets),
    )


def _classify_bytes(padded: bytes, punct_type: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the type of each byte and the start offsets of three-byte characters in unspaced scripts."""
    ascii_types = bytes(
        _LETTER if chr(code).isalnum() else _GAP if code <= 32 else punct_type
        for code in range(128)
    )
    byte_types = np.frombuffer(
        bytearray(padded.translate(ascii_types + bytes([_LETTER]) * 128)), np.uint8
    )
    content = np.frombuffer(padded, np.uint8)
    lead_offsets = np.flatnonzero(content >> 4 == 0xE)
    code_points = (
        content[lead_offsets[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]
    ) @ [2**12, 2**6, 1]
    punct_starts, cjk_starts = (
        lead_offsets[np.ravel(ranges).searchsorted(code_points, "right") % 2 == 1]
        for ranges in (_WIDE_PUNCTUATION, _UNSPACED_SCRIPTS)
    )
    byte_types[punct_starts[:, None] + np.arange(3)] = punct_type
    return byte_types, cjk_starts


def _hash_slices(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all slices in vectorized 8-byte blocks. Long slices are rare and are hashed individually with xxHash."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    hashes = mix_hash(uint64_view[starts] & masks[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = uint64_view[starts[pending] + offset] & masks[np.minimum(remaining, 8)]
        hashes[pending] = mix_hash(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(
            padded[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
