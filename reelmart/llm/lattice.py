"""Sample segmentations from the lattice of a SentencePiece vocabulary (Kudo, ACL 2018).

The lattice is built over UTF-8 bytes. It splits into independent chunks, mostly words, wherever two
adjacent bytes never occur together in a piece. The forward pass runs once per distinct chunk in a
batch, and backward sampling then runs independently for each occurrence.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelmart.llm.arrays import (
    lengths_to_bounds,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    mix64,
)
from reelmart.sources.task_io import pickle_module_by_value

SPACE_MARK = "▁"
NO_PIECE = -1

# Processing is vectorized across chunks, one byte per step. The few longer than this are faster in a scalar loop.
LONG_CHUNK = 200

# SplitMix64 state increment. Each random draw is determined by the row's seed and the byte position in the row.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log-probabilities indexed by piece id, plus the ids of the 256 byte fallback pieces."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Self:
        """Load a model with byte fallback. BPE scores are ranks, so Zipf's law is used to derive probabilities."""
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        is_special = [
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
            for piece_id in ids
        ]
        surfaces = [
            (
                b""
                if is_special[piece_id]
                else model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            )
            for piece_id in ids
        ]
        for value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([value])

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(surfaces, scores, byte_ids)

    @cached_property
    def surface_array(self) -> pa.LargeBinaryArray:
        return pa.array(self.surfaces, pa.large_binary())

    def decode(self, piece_ids: pa.Array) -> pa.LargeBinaryArray:
        """Decode each list of piece ids to bytes, stripping the leading space added during encoding."""
        ids = piece_ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))
        )
        data, piece_bounds = flatten_bytes(
            self.surface_array.take(pc.if_else(in_vocabulary, ids, None))
        )
        texts = to_binary_array(
            data,
            piece_bounds[
                lengths_to_bounds(
                    pc.list_value_length(piece_ids).fill_null(0).to_numpy()
                )
            ],
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        return pc.if_else(piece_ids.is_valid(), texts, None)


class SegmentationSampler:
    """Samples segmentations in proportion to the product of their piece probabilities, raised to the power `alpha`.

    The pieces ending at a byte are the longest match and its chain of `shorter` suffixes. Byte
    fallback is used only for characters that have no piece of their own.
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self.byte_ids = vocabulary.byte_ids
        self.scores = alpha * vocabulary.log_probabilities
        self.lengths = np.array([len(surface) for surface in vocabulary.surfaces])
        byte_pieces = set(self.byte_ids.tolist())
        surface_to_id = {
            surface: piece_id
            for piece_id, surface in enumerate(vocabulary.surfaces)
            if surface and piece_id not in byte_pieces
        }

        # Build a trie of the reversed pieces. Each node is a suffix, and edge `n` leads to node `n + 1`.
        nodes = {b"": 0}
        self.shorter = np.full(len(self.lengths), NO_PIECE)
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for surface, piece_id in surface_to_id.items():
            for start in reversed(range(len(surface))):
                nodes.setdefault(surface[start:], len(nodes))
                if start:
                    self.joins[surface[start - 1], surface[start]] = True
                    self.shorter[piece_id] = surface_to_id.get(
                        surface[start:], self.shorter[piece_id]
                    )
        self.edges = pd.Index(
            [nodes[suffix[1:]] << 8 | suffix[0] for suffix in nodes if suffix]
        )
        self.node_pieces = np.array(
            [surface_to_id.get(suffix, NO_PIECE) for suffix in nodes]
        )

    def encode(self, texts: pa.Array, seeds: pa.Array) -> pa.ListArray:
        """Return the sampled piece ids for each text. The result depends only on the text and its seed."""
        texts = texts.cast(pa.large_binary())
        prefixed_texts = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
        )
        data, text_bounds = flatten_bytes(prefixed_texts)
        chunk_bounds = self._chunk_bounds(np.frombuffer(data, np.uint8), text_bounds)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        lattice = Lattice(self, *flatten_bytes(chunks.dictionary))

        # Subtract each text's start offset so that draws depend on the position in the text, not in the batch.
        rng_states = (
            seeds.to_numpy().view(np.uint64)
            - text_bounds[:-1].view(np.uint64) * GOLDEN_GAMMA
        )
        rng_states = np.repeat(
            rng_states, np.diff(np.searchsorted(chunk_bounds, text_bounds))
        )
        pieces_by_end = np.full(len(data) + 1, NO_PIECE, np.int32)
        lattice.sample(
            chunks.indices.to_numpy(), chunk_bounds[1:], rng_states, pieces_by_end
        )
        ends = np.flatnonzero(pieces_by_end != NO_PIECE)
        return to_list_array(
            pieces_by_end[ends],
            np.searchsorted(ends, text_bounds, "right"),
            texts.is_null(),
        )

    def _chunk_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)


class Lattice:
    """Segmentation lattice for a set of chunks, with a node at the start of each chunk and after every byte.

    For each node, `longest` holds the longest piece ending there, and `forward` holds the log of the
    total weight of all paths reaching it.
    """

    def __init__(self, sampler: SegmentationSampler, data: bytes, bounds: np.ndarray):
        self.sampler = sampler
        self.sizes = np.diff(bounds)
        self.starts = bounds[:-1] + np.arange(len(self.sizes))
        nodes = concat_ranges(self.starts + 1, self.sizes)
        self.is_inner = np.zeros(len(data) + len(self.sizes), bool)
        self.is_inner[nodes] = True
        self.longest = self._longest_pieces(np.frombuffer(data, np.uint8), nodes)
        self.forward = np.zeros(len(self.is_inner))

        is_long = self.sizes > LONG_CHUNK
        self._filter_side_by_side(self.starts[~is_long], self.sizes[~is_long])
        for start, size in zip(
            self.starts[is_long].tolist(), self.sizes[is_long].tolist()
        ):
            self._filter_alone(start, size)

    def sample(
        self,
        chunk_ids: np.ndarray,
        chunk_ends: np.ndarray,
        rng_states: np.ndarray,
        pieces_by_end: np.ndarray,
    ) -> None:
        """Sample a segmentation of each chunk, writing each piece id to `pieces_by_end` at the piece's end position."""
        nodes = (self.starts + self.sizes)[chunk_ids]
        is_long = (self.sizes > LONG_CHUNK)[chunk_ids]
        self._sample_side_by_side(
            nodes[~is_long], chunk_ends[~is_long], rng_states[~is_long], pieces_by_end
        )
        for i in np.flatnonzero(is_long):
            positions = np.arange(
                chunk_ends[i] - self.sizes[chunk_ids[i]], chunk_ends[i] + 1
            )
            self._sample_alone(
                int(nodes[i]),
                _draw_uniform(rng_states[i], positions),
                pieces_by_end[positions[0] : positions[-1] + 1],
            )

    def _longest_pieces(self, data: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        sampler = self.sampler
        prev_byte = np.zeros(len(self.is_inner), np.uint8)
        prev_byte[nodes] = data
        character_starts = np.flatnonzero(
            (data & 0xC0 != 0x80) | ~self.is_inner[nodes - 1]
        )
        character_sizes = np.diff(character_starts, append=len(data))
        character_end_nodes = nodes[character_starts + character_sizes - 1]

        longest = np.full(len(self.is_inner), NO_PIECE)
        min_piece_size = np.zeros(len(self.is_inner), np.int64)
        ends = character_end_nodes
        trie_nodes = np.zeros(len(character_end_nodes), np.int64)
        size = 0
        while len(ends):
            trie_nodes = (
                sampler.edges.get_indexer(trie_nodes << 8 | prev_byte[ends - size]) + 1
            )
            size += 1
            pieces = sampler.node_pieces[trie_nodes]
            matched = np.flatnonzero(pieces != NO_PIECE)
            matched_ends = ends[matched]
            min_piece_size[matched_ends[longest[matched_ends] == NO_PIECE]] = size
            longest[matched_ends] = pieces[matched]
            active = np.flatnonzero((trie_nodes > 0) & self.is_inner[ends - size])
            ends = ends[active]
            trie_nodes = trie_nodes[active]

        needs_fallback = min_piece_size[character_end_nodes] != character_sizes
        fallback_nodes = nodes[
            concat_ranges(
                character_starts[needs_fallback], character_sizes[needs_fallback]
            )
        ]
        longest[fallback_nodes] = sampler.byte_ids[prev_byte[fallback_nodes]]
        return longest

    def _weight(
        self, node: np.ndarray | int, piece: np.ndarray | int
    ) -> np.ndarray | float:
        """Return the log of the total weight of all paths that reach `node` via `piece`."""
        return (
            self.forward[node - self.sampler.lengths[piece]]
            + self.sampler.scores[piece]
        )

    def _filter_side_by_side(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        for offset in range(1, sizes.max(initial=0) + 1):
            active = np.flatnonzero(sizes >= offset)
            starts, sizes = starts[active], sizes[active]
            nodes = starts + offset
            nodes = nodes[self.longest[nodes] != NO_PIECE]
            pieces = self.longest[nodes]
            self.forward[nodes] = self._weight(nodes, pieces)
            while len(
                remaining := np.flatnonzero(
                    (pieces := self.sampler.shorter[pieces]) != NO_PIECE
                )
            ):
                nodes = nodes[remaining]
                pieces = pieces[remaining]
                self.forward[nodes] = np.logaddexp(
                    self.forward[nodes], self._weight(nodes, pieces)
                )

    def _sample_side_by_side(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        rng_states: np.ndarray,
        pieces_by_end: np.ndarray,
    ) -> None:
        while len(nodes):
            pieces = self.longest[nodes]
            draws = _draw_uniform(rng_states, positions)
            pending = np.arange(len(nodes))
            pending_nodes = nodes
            candidates = pieces
            while len(pending):
                draws = draws - np.exp(
                    self._weight(pending_nodes, candidates)
                    - self.forward[pending_nodes]
                )
                candidates = self.sampler.shorter[candidates]
                remaining = np.flatnonzero((draws >= 0) & (candidates != NO_PIECE))
                pending = pending[remaining]
                pending_nodes = pending_nodes[remaining]
                candidates = candidates[remaining]
                draws = draws[remaining]
                pieces[pending] = candidates
            pieces_by_end[positions] = pieces
            lengths = self.sampler.lengths[pieces]
            nodes = nodes - lengths
            positions = positions - lengths
            active = np.flatnonzero(self.is_inner[nodes])
            nodes = nodes[active]
            positions = positions[active]
            rng_states = rng_states[active]

    def _ways(self, node: int) -> list[tuple[int, float]]:
        incoming_edges, piece = [], self.longest[node]
        while piece != NO_PIECE:
            incoming_edges.append((piece, self._weight(node, piece)))
            piece = self.sampler.shorter[piece]
        return incoming_edges

    def _filter_alone(self, start: int, size: int) -> None:
        for node in range(start + 1, start + size + 1):
            if weights := [weight for _, weight in self._ways(node)]:
                max_weight = max(weights)
                self.forward[node] = max_weight + math.log(
                    sum(math.exp(weight - max_weight) for weight in weights)
                )

    def _sample_alone(
        self, last_node: int, draws: np.ndarray, pieces_by_end: np.ndarray
    ) -> None:
        position = len(pieces_by_end) - 1
        start = last_node - position
        while position:
            draw = draws[position]
            for piece, weight in self._ways(start + position):
                draw -= math.exp(weight - self.forward[start + position])
                if draw < 0:
                    break
            pieces_by_end[position] = piece
            position -= self.sampler.lengths[piece]


def _draw_uniform(rng_states: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return deterministic uniform samples in [0, 1) for the given RNG states and positions."""
    return (mix64(rng_states + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11).view(
        np.int64
    ) * 2.0**-53


pickle_module_by_value(__name__)
