"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude,
Navarro and Ordonez, "The Wavelet Matrix" (2015).
"""

from __future__ import annotations

import numpy as np

# Suffix array sampling interval, in text positions. Locating a match takes fewer steps than this.
SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank, the number of set bits before it."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        ranks = self._ones_before[positions >> 6] + np.bitwise_count(
            words & (mask - np.uint64(1))
        )
        return words & mask != 0, ranks


class WaveletTree:
    """A wavelet tree stored level by level (a wavelet matrix), least significant bit first.

    Each level stably partitions the symbols with zero bits first, so the last leaves them sorted.
    Traversing from position ``i`` along the bits of ``c`` therefore yields the number of smaller
    symbols plus the rank of ``c`` before ``i``, which is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zero_bit_symbols = np.compress(~bits, symbols)
            symbols = np.concatenate((zero_bit_symbols, np.compress(bits, symbols)))
            self._levels.append((RankBitVector(bits), len(zero_bit_symbols)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for ``symbols``, which default to those stored at ``positions``."""
        for level, (bit_vector, n_zeros) in enumerate(self._levels):
            is_set, ranks = bit_vector.read(positions)
            if symbols is not None:
                is_set = symbols & (1 << level) != 0
            positions = np.where(is_set, n_zeros + ranks, positions - ranks)
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique zero sentinel.

    Each iteration sorts only the suffixes that are still tied.
    """
    bit_width = max(1, int(text.max()).bit_length())
    prefix_len = 63 // bit_width
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_len):
        keys <<= bit_width
        keys |= padded[shift : shift + len(text)]

    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        sorted_suffixes = suffixes[tied[order]]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffixes[tied] = sorted_suffixes
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        keys = ranks[sorted_suffixes] * len(text) + ranks[sorted_suffixes + prefix_len]
        prefix_len *= 2
    return suffixes


class FMIndex:
    """Finds patterns in a sequence of positive symbols without storing the original sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, symbols.dtype.type(0))
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern.

        Each row of ``patterns`` is one zero-padded pattern. Its symbols must occur in the sequence.
        """
        ranges = np.tile([[0], [self._rows]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((symbols > 0) & (ranges[0] < ranges[1]))
            ranges[:, active] = self._preceding.sorted_rank(
                ranges[:, active], symbols[active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
        return positions
