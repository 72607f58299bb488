"""Shingling, MinHash signatures, and pairwise comparison within a tile of documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from reelmart.llm.arrays import (
    lengths_to_bounds,
    distinct,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    mix64,
)
from reelmart.llm.words import WHITESPACE, hash_values, split_words
from reelmart.sources.task_io import pickle_module_by_value

# Standard deviations by which signature agreement may fall below its expected value at the similarity threshold.
VERIFICATION_SLACK = 5

# Shingles per batch for hashing and for set membership lookups.
HASH_BATCH_SIZE = 1024
COMPARISON_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`.

    A signature has `bands` * `rows` values. With the defaults, the probability that a pair shares no
    band or fails signature verification is about 7 in a million at exactly 80% similarity, and under
    1 in 100 million at 85%. Pairs below 80% never match, because matches are confirmed on the full sets.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    seed: int = 0

    @cached_property
    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """The odd multipliers and the offsets for multiply-shift universal hashing."""
        samples = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, self.bands * self.rows, 1), np.uint32
        )
        return samples[0] | 1, samples[1]

    @property
    def least_agreement(self) -> float:
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        return num_hashes * threshold - VERIFICATION_SLACK * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. Short texts with any words are padded to one shingle."""
        words = split_words(texts, WHITESPACE)
        vocabulary, token_ids = words.vocabulary()
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        bounds = lengths_to_bounds(padded_lengths)
        padded = np.zeros(bounds[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(bounds[:-1], words.counts)] = hash_values(vocabulary)[
            token_ids
        ]
        shingles = padded[: bounds[-1]]
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles) + padded[offset : bounds[-1] + offset]
        counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(bounds, counts)
        ]

    def shingle_lists(self, texts: pa.Array) -> tuple[pa.Array]:
        sets = self.shingle_sets(texts)
        return (
            to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_bounds([len(shingles) for shingles in sets]),
            ),
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a non-empty shingle set, hashing each minimum down to two bytes."""
        multipliers, offsets = self.coefficients
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), HASH_BATCH_SIZE):
            hashes = multipliers * shingles[start : start + HASH_BATCH_SIZE].astype(
                np.uint32
            )
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes * multipliers[:, 0] >> 16).astype("<u2").tobytes()

    def sign(self, texts: pa.Array) -> tuple[list, list, list]:
        """Return each text's shingle count, set fingerprint and signature. The last two are None for empty sets."""
        sets = self.shingle_sets(texts)
        return (
            [len(shingles) for shingles in sets],
            [xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets],
            [self.signature(shingles) if len(shingles) else None for shingles in sets],
        )

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that pass signature verification against a row in another component."""
        is_candidate = np.zeros(len(tile), bool)
        for index, candidates in self._verified(tile, tile["component"].to_numpy()):
            is_candidate[index] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def confirmed_links(self, tile: pa.Table) -> pa.Table:
        """Return edges (`a`, `b`) that merge all matching components in a tile, confirmed by exact Jaccard similarity.

        Rows that are already connected are not compared, so there are fewer edges than rows.
        """
        components = tile["component"].to_numpy().copy()
        sets, edges = None, []
        for index, candidates in self._verified(tile, components):
            sets = sets or TileShingleSets(
                self.shingle_sets(tile["text"].combine_chunks())
            )
            overlap = sets.intersections(index, candidates)
            matches = candidates[
                100 * overlap
                >= self.percent * (sets.sizes[index] + sets.sizes[candidates] - overlap)
            ]
            matched_components = distinct(components[matches])
            edges += [(components[index], other) for other in matched_components]
            components[np.isin(components, matched_components)] = components[index]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _verified(
        self, tile: pa.Table, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with later rows in other components that have a compatible size and similar signature.

        A tile with one slice compares rows within it; a tile with two compares rows across them.
        Pairs that also collide in an earlier band are skipped, since that band handles them.
        """
        sizes = tile["size"].to_numpy()
        slices = tile["slice"].to_numpy()
        signatures = np.frombuffer(
            flatten_bytes(tile["signature"].combine_chunks())[0], "<u2"
        ).reshape(len(tile), -1)
        band = tile["band"][0].as_py()
        second_slice_start = int(np.searchsorted(slices, slices[-1]))
        for index in range(second_slice_start or len(tile) - 1):
            remaining = slice(max(index + 1, second_slice_start), None)
            smaller = np.minimum(sizes[remaining], sizes[index])
            larger = np.maximum(sizes[remaining], sizes[index])
            is_eligible = (components[remaining] != components[index]) & (
                100 * smaller >= self.percent * larger
            )
            candidates = remaining.start + np.flatnonzero(is_eligible)
            is_equal = signatures[candidates] == signatures[index]
            is_similar = (
                np.bitwise_count(np.packbits(is_equal, axis=1)).sum(axis=1)
                >= self.least_agreement
            )
            candidates = candidates[is_similar]
            is_equal = is_equal[is_similar]
            in_earlier_band = (
                is_equal[:, : band * self.rows]
                .reshape(len(candidates), band, self.rows)
                .all(axis=2)
                .any(axis=1)
            )
            if not in_earlier_band.all():
                yield index, candidates[~in_earlier_band]


class TileShingleSets:
    """Dictionary-encoded shingle sets that compute one-to-many intersection sizes using a membership mask."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.bounds = lengths_to_bounds(self.sizes)
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self.elements = encoded.indices.to_numpy()
        self.marks = np.zeros(len(encoded.dictionary), np.uint8)

    def intersections(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        shingle_ids = self.elements[self.bounds[index] : self.bounds[index + 1]]
        self.marks[shingle_ids] = 1
        step = max(COMPARISON_BATCH_SIZE // len(shingle_ids), 1)
        counts = [
            self._marked(other_indices[start : start + step])
            for start in range(0, len(other_indices), step)
        ]
        self.marks[shingle_ids] = 0
        return np.concatenate(counts)

    def _marked(self, set_indices: np.ndarray) -> np.ndarray:
        mask = self.marks[
            self.elements[
                concat_ranges(self.bounds[set_indices], self.sizes[set_indices])
            ]
        ]
        return np.add.reduceat(
            mask, lengths_to_bounds(self.sizes[set_indices])[:-1], dtype=np.int64
        )


pickle_module_by_value(__name__)
