"""FM-index over one shard's sequence of word ids, with batched phrase search."""

from __future__ import annotations

import numpy as np

from quayside.llm.blocks import offsets, concat_ranges, run_starts

SAMPLE_RATE = 8
PADDING = -1


class BitVector:
    """Packed bit vector that stores the number of set bits before each 64-bit word, for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.before[word_idx] + np.bitwise_count(self.words[word_idx] & low_mask)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next level, where zeros are stably partitioned before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


class FmIndex:
    """Burrows-Wheeler transform of positive symbols in a wavelet tree, with suffixes sampled every eighth position.

    The tree is stored level by level, least significant bit first. Its leaves are therefore in sorted suffix order,
    so descending from row `i` with symbol `c` ends at C[c] + rank(c, i), which is one backward search step.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self.size = len(text)
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]
        self.levels = []
        bwt = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self.levels.append(BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence of the phrases.

        Each row is one phrase, left-padded with `PADDING` if needed. All of its symbols must occur in the text.
        """
        active = np.arange(len(phrases))
        bounds = np.tile([[0], [self.size]], len(phrases))
        for column in phrases.T[::-1]:
            symbols, next_bounds = column[active], bounds
            for level, bits in enumerate(self.levels):
                next_bounds = bits.descend(next_bounds, symbols >> level & 1)
            bounds = np.where(symbols == PADDING, bounds, next_bounds)
            active = active[bounds[0] < bounds[1]]
            bounds = bounds[:, bounds[0] < bounds[1]]
        counts = bounds[1] - bounds[0]
        return np.repeat(active, counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bits in self.levels:
                rows = bits.descend(rows, bits.get(rows))
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. `text` must end with a unique 0 sentinel."""
    ranks = text.astype(np.int64)
    base = max(len(text), int(text.max()) + 1)
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_len = 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * base + ranks.take(starts + prefix_len, mode="clip")
        order = np.argsort(keys)
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(keys))
        suffixes[tied] = starts = starts[order]
        ranks[starts] = np.repeat(tied[group_starts], group_sizes)
        tied = tied.compress(np.repeat(group_sizes > 1, group_sizes))
        prefix_len = 2 * prefix_len
    return suffixes
