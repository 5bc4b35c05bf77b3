"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard, with vectorized phrase search."""

import numpy as np

from moodgrid.llm.batches import lengths_to_offsets


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<i8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words.view("<u8"))
        )
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[positions >> 6] & ~(-1 << (positions & 63))
        return self._ones_before[positions >> 6] + np.bitwise_count(lower_bits)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, in the pointerless wavelet matrix layout.

    Each level stably sorts the sequence by one more bit, least significant first. Traversing all levels therefore
    yields a symbol's rank plus the number of smaller symbols: the LF mapping used by both search and locate.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries that are smaller than each symbol, or equal to it and before the given position.

        ``symbols`` defaults to the entries at ``positions``.
        """
        for level, vector in enumerate(self._levels):
            bits = vector.at(positions) if symbols is None else symbols >> level & 1
            n_ones = vector.rank(positions)
            positions = np.where(bits, vector.n_zeros + n_ones, positions - n_ones)
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Only suffixes that are still tied are re-sorted, so later passes process only repeated passages.
    """
    symbol_bits = max(int(text.max()).bit_length(), 8)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_len):
        keys = keys << symbol_bits | np.roll(text, -shift)
    slots = suffixes = np.arange(len(text))
    order = np.empty_like(slots)
    ranks = np.empty_like(slots)
    while len(slots):
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        suffixes = suffixes[sort_idx]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order


class FMIndex:
    """The Burrows-Wheeler transform of ``text`` in a wavelet tree, plus every ``sample_rate``-th suffix position.

    Symbols must be non-negative, and the last symbol must be unique.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 8):
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._length = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first row and row count of each phrase ``symbols[start : start + length]`` by backward search.

        Negative values represent symbols that do not occur in the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._length)
        active = np.arange(len(starts))
        remaining = lengths.copy()
        while len(active):
            remaining[active] -= 1
            next_symbols = symbols[starts[active] + remaining[active]]
            unmatched = active[next_symbols < 0]
            high[unmatched] = low[unmatched]
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            low[active], high[active] = self._transform.sorted_rank(
                np.stack([low[active], high[active]]), next_symbols
            )
            active = active[(low[active] < high[active]) & (remaining[active] > 0)]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled_rows.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
