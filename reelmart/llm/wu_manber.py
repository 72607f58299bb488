"""Wu-Manber multi-pattern matching (1994) over sequences of word IDs."""

from collections.abc import Iterator

import numpy as np

from reelmart.llm.arrays import mix64
from reelmart.sources.task_io import pickle_module_by_value

# The scan is vectorised by splitting the text into lanes of this many positions, with one cursor per lane.
LANE_SIZE = 256

# Target number of shift table slots per pattern, before rounding the table size to a power of two.
SLOTS_PER_PATTERN = 32


class WuManber:
    """Matcher for the distinct patterns `symbols[start : start + length]`, one per offset in `starts`.

    The shift table maps the block ending at a cursor to the distance the cursor can advance without
    missing a match. When the shift is zero, candidate patterns are looked up by suffix hash, filtered
    by prefix hash, and verified symbol by symbol.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.symbols = symbols
        self.starts = starts
        self.length = length
        self.block = min((length + 1) // 2, 3)
        self.bits = max((len(starts) * SLOTS_PER_PATTERN).bit_length() - 1, 16)

        max_shift = min(length - self.block + 1, 255)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slot(symbols, starts + length - 1 - shift)] = shift

        keys = self._key(symbols, starts)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start offsets, pattern indices) for all matches in `text`, including overlaps."""
        starts = self._stops(text) - self.length + 1
        keys = self._key(text, starts)
        bucket_positions = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        while (is_pending := bucket_positions < bucket_ends).any():
            starts = starts[is_pending]
            bucket_positions = bucket_positions[is_pending]
            bucket_ends = bucket_ends[is_pending]
            pattern_ids = self.by_key[bucket_positions]
            pattern_starts = self.starts[pattern_ids]
            is_match = np.ones(len(starts), bool)
            for offset in range(self.length):
                is_match &= (
                    text[starts + offset] == self.symbols[pattern_starts + offset]
                )
            yield starts[is_match], pattern_ids[is_match]
            bucket_positions = np.where(is_match, bucket_ends, bucket_positions + 1)

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(text), LANE_SIZE)
        lane_ends = np.minimum(cursors + LANE_SIZE, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slot(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _key(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._slot(text, starts + self.length - 1) << self.bits | self._slot(
            text, starts + self.block - 1
        )

    def _slot(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each position in `ends` to a shift table slot."""
        block = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            block = (block << 21) + text[ends - offset].astype(np.uint64)
        return (mix64(block) >> (64 - self.bits)).astype(np.int64)


pickle_module_by_value(__name__)
