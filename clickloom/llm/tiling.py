"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over hashed words."""

from collections import defaultdict, deque

import numpy as np

from clickloom.llm.words import RollingHash

Tile = tuple[int, int, int]


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return ``(pattern start, text start, length)`` tiles by repeatedly taking the longest match of unmarked words.

    Ties are broken by the earliest position in the pattern, then in the text. Each match length is found by binary
    search, which avoids enumerating all position pairs on repetitive texts.
    """
    rolling_hash = RollingHash(max(len(pattern), len(text)))
    pattern_marks = np.zeros(len(pattern), bool)
    text_marks = np.zeros(len(text), bool)

    def hash_unmarked_windows(
        words: np.ndarray, marks: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        cumulative_marks = np.concatenate([[0], np.cumsum(marks)])
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, rolling_hash.windows(words, length)[starts]

    def find_matches(length: int) -> list[tuple[int, deque[int]]]:
        """Return ``(pattern start, text positions)`` for each unmarked pattern window that also occurs in the text."""
        pattern_starts, pattern_hashes = hash_unmarked_windows(
            pattern, pattern_marks, length
        )
        text_starts, text_hashes = hash_unmarked_windows(text, text_marks, length)
        positions = defaultdict(deque)
        for start in text_starts[np.isin(text_hashes, pattern_hashes)].tolist():
            positions[text[start : start + length].tobytes()].append(start)
        windows = (
            (start, pattern[start : start + length].tobytes())
            for start in pattern_starts.tolist()
        )
        return (
            [
                (start, positions[window])
                for start, window in windows
                if window in positions
            ]
            if positions
            else []
        )

    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        if not (matches := find_matches(search_length)):
            low, high = min_match - 1, search_length
            while high - low > 1:
                mid = (low + high) // 2
                low, high = (mid, high) if find_matches(mid) else (low, mid)
            search_length = low
        for start, positions in matches:
            while (
                positions
                and text_marks[positions[0] : positions[0] + search_length].any()
            ):
                positions.popleft()
            if positions and not pattern_marks[start : start + search_length].any():
                pattern_marks[start : start + search_length] = text_marks[
                    positions[0] : positions[0] + search_length
                ] = True
                tiles.append((start, positions[0], search_length))
        search_length = min(search_length - bool(matches), int((~pattern_marks).sum()))
    return tiles
