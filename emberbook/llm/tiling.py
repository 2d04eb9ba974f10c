"""Greedy string tiling with Karp-Rabin hashes (Wise, 1993), for one pair of word sequences."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# Polynomial hashes are computed modulo 2 ** 64. The base is odd, so it has a modular inverse.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A run of words common to two sequences, given by its start index in each and its length."""

    pattern_start: int
    text_start: int
    length: int


class HashedWords:
    """A word sequence with prefix hashes, so any window can be hashed in constant time."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
        )
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(words), HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(len(words), HASH_BASE_INVERSE, np.uint64).cumprod()

    def window_hashes(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` words."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]


class _MarkedSequence(HashedWords):
    """A hashed word sequence that tracks which words are already covered by a tile."""

    def __init__(self, words: Sequence[str]):
        super().__init__(words)
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of the windows with no marked words."""
        marked_counts = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self.window_hashes(length)[starts]

    def free_words(self, start: int, length: int) -> Sequence[str] | None:
        window = slice(start, start + length)
        return None if self.marked[window].any() else self.words[window]


def find_greedy_tiles(
    pattern: Sequence[str], text: Sequence[str], min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common unmarked run, down to ``min_length``.

    Tiles never overlap in either sequence and may appear in any order. Ties on length are broken by
    the earliest position in the pattern, then in the text. Hash matches are verified against the
    words to rule out collisions.
    """
    sequences = (_MarkedSequence(pattern), _MarkedSequence(text))
    tiles = []
    length = min(len(pattern), len(text))
    while (
        length := _longest_match_length(*sequences, min_length, length)
    ) >= min_length:
        tiles += _mark_matches(*sequences, length)
        length -= 1
    return tiles


def _longest_match_length(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest unmarked hash match; ``min_length - 1`` if none."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if np.isin(text.free_windows(length)[1], pattern.free_windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[Tile]:
    text_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        *(array.tolist() for array in text.free_windows(length))
    ):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(array.tolist() for array in pattern.free_windows(length))
    ):
        words = (
            pattern.free_words(start, length)
            if window_hash in text_starts_by_hash
            else None
        )
        for text_start in text_starts_by_hash[window_hash] if words else ():
            if text.free_words(text_start, length) == words:
                pattern.marked[start : start + length] = True
                text.marked[text_start : text_start + length] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
