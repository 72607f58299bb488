"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., VLDB 2015)."""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from reelmart.sources.task_io import pickle_module_by_value

# Half-width of the search window around a query's projection, as a multiple of the search radius.
HALF_WIDTH = 1.25

# Number of pages per sorted projection array. Search windows are aligned to page boundaries.
PAGES = 256

# Number of queries per collision-counting batch.
QUERY_BATCH_SIZE = 256

# Number of indexed vectors sampled to estimate the initial radius (their median k-NN distance).
PROBES = 16
MIN_RADIUS = 0.05

# Relative tolerance for floating-point error, which can push an inner product above the product of the norms.
ROUNDING_TOLERANCE = 1e-9

# The ids and inner products of a query's top-k vectors, in descending score order.
TopKResult = tuple[np.ndarray, np.ndarray]
EMPTY_RESULT: TopKResult = (np.zeros(0, np.int64), np.zeros(0))


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. Each of the `projections` hash functions is a single random projection.

    `growth` caps the factor by which a search window expands per round. `miss` is the false negative
    probability for a vector exactly at the final radius; it is lower for closer vectors.
    `index_vectors` caps the number of vectors per index, at about 8 kB each.
    """

    projections: int = 256
    growth: float = 1.2
    miss: float = 0.05
    index_vectors: int = 8_192
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum collision count for a vector to become a candidate for exact scoring."""
        collision_prob = math.erf(HALF_WIDTH / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            NormalDist(self.projections * collision_prob, stddev).inv_cdf(self.miss)
        )

    def lines(self, dimensions: int) -> np.ndarray:
        """Generate Gaussian projection vectors, orthogonalized in blocks to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        shape = (dimensions, min(dimensions, self.projections))
        blocks = [
            np.linalg.qr(rng.normal(size=shape))[0].T
            for _ in range(0, self.projections, dimensions)
        ]
        return np.vstack(blocks)[: self.projections] * np.sqrt(
            rng.chisquare(dimensions, (self.projections, 1))
        )


class CollisionIndex:
    """LSH index with one sorted array of `vectors` per projection.

    An extra coordinate maps all vectors onto the unit sphere, reducing maximum inner product search
    to nearest neighbour search (Neyshabur and Srebro, ICML 2015). Each page stores a bitset of the
    vectors in all preceding pages, so the vectors in a window are the difference of two bitsets.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self.ids = ids
        self.vectors = vectors
        self.hashing = hashing
        norms = _norms(vectors)
        self.longest = norms.max()
        augmented = np.column_stack(
            [vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )
        self.lines = hashing.lines(augmented.shape[1])

        n_vectors = len(vectors)
        page_size = math.ceil(n_vectors / PAGES)
        page_starts = np.arange(0, n_vectors, page_size)
        self.page_firsts, self.page_lasts = np.empty(
            (2, len(self.lines), len(page_starts))
        )
        self.before_page = np.zeros(
            (len(self.lines), len(page_starts) + 1, math.ceil(n_vectors / 64)), "<u8"
        )
        for projection_idx, projected in enumerate(self.lines @ augmented.T):
            order = np.argsort(projected)
            self.page_firsts[projection_idx] = projected[order[page_starts]]
            self.page_lasts[projection_idx] = projected[
                order[np.minimum(page_starts + page_size, n_vectors) - 1]
            ]
            bitsets = self.before_page[projection_idx]
            word_idx = (np.arange(n_vectors) // page_size + 1) * bitsets.shape[
                1
            ] + order // 64
            np.add.at(
                bitsets.reshape(-1),
                word_idx,
                np.uint64(1) << (order % 64).astype(np.uint64),
            )
            np.bitwise_or.accumulate(bitsets, out=bitsets)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        prior_results: list[TopKResult] | None = None,
    ) -> list[TopKResult]:
        """Return each query's top `k` vectors, excluding its own id, merged with `prior_results` from other indexes.

        Uses virtual rehashing: the same arrays are searched with wider windows until `k` verified
        vectors lie within a query's radius, or all vectors are verified. The k-th best prior score
        bounds the radius, and a query is skipped if no vector in this index can reach that score.
        """
        prior_results = prior_results or [EMPTY_RESULT] * len(queries)
        query_norms = _norms(queries)
        min_scores = (
            np.array(
                [
                    scores[-1] if len(scores) == k else -math.inf
                    for _, scores in prior_results
                ]
            )
            / query_norms
        )
        radii = np.clip(
            [self._distance(min_score) for min_score in min_scores],
            MIN_RADIUS,
            self._first_radius(k),
        )
        results = list(prior_results)
        pending = deque(
            np.flatnonzero(
                min_scores <= self.longest * (1 + ROUNDING_TOLERANCE)
            ).tolist()
        )
        while pending:
            batch = [
                pending.popleft() for _ in range(min(QUERY_BATCH_SIZE, len(pending)))
            ]
            centres = self.lines[:, :-1] @ (queries[batch] / query_norms[batch, None]).T
            candidate_masks = (
                self.collisions(centres, radii[batch]) >= self.hashing.threshold
            )
            for query_idx, is_candidate in zip(batch, candidate_masks):
                verified = self._verify(
                    queries[query_idx],
                    is_candidate & (self.ids != query_ids[query_idx]),
                    k,
                )
                _, scores = results[query_idx] = _top_k(
                    *map(np.concatenate, zip(prior_results[query_idx], verified)), k
                )
                kth_distance = (
                    self._distance(scores[-1] / query_norms[query_idx])
                    if len(scores) == k
                    else math.inf
                )
                if kth_distance > radii[query_idx] and not is_candidate.all():
                    radii[query_idx] = min(
                        radii[query_idx] * self.hashing.growth, kth_distance
                    )
                    pending.append(query_idx)
        return results

    def collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections where the vector falls in the query's window."""

        def iter_window_bitsets() -> Iterator[np.ndarray]:
            for centre, page_mins, page_maxes, bitsets in zip(
                centres, self.page_firsts, self.page_lasts, self.before_page
            ):
                low = np.searchsorted(page_maxes, centre - HALF_WIDTH * radii)
                high = np.searchsorted(page_mins, centre + HALF_WIDTH * radii, "right")
                yield bitsets[high] ^ bitsets[low]

        return _count_bits(iter_window_bitsets(), np.min_scalar_type(len(self.lines)))[
            :, : len(self.vectors)
        ]

    def _verify(
        self, query: np.ndarray, is_candidate: np.ndarray, k: int
    ) -> TopKResult:
        """Return the top `k` candidates by exact inner product. Avoids BLAS so that identical vectors tie exactly."""
        candidates = np.flatnonzero(is_candidate)
        products = self.vectors.take(candidates, axis=0)
        products *= query
        return _top_k(self.ids[candidates], products.sum(axis=1), k)

    def _first_radius(self, k: int) -> float:
        probes = self.vectors[:: math.ceil(len(self.vectors) / PROBES)]
        products = np.sort(probes / _norms(probes)[:, None] @ self.vectors.T)
        return max(
            self._distance(np.median(products[:, -min(k + 1, len(self.vectors))])),
            MIN_RADIUS,
        )

    def _distance(self, product_with_unit_query: float) -> float:
        return math.sqrt(max(2 - 2 * product_with_unit_query / self.longest, 0))


def search_by_norm_range(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    hashing: LshConfig,
) -> list[TopKResult]:
    """Return each query's top `k` vectors, partitioning the vectors by norm and indexing one partition at a time.

    Grouping similar norms minimizes distortion from the unit-sphere transform (Yan et al., NeurIPS 2018).
    The largest norms are searched first because their scores narrow the windows in all later indexes.
    """
    results = None
    by_norm_desc = np.argsort(-_norms(vectors), kind="stable")
    for partition in np.array_split(
        by_norm_desc, math.ceil(len(vectors) / hashing.index_vectors)
    ):
        results = CollisionIndex(ids[partition], vectors[partition], hashing).search(
            query_ids, queries, k, results
        )
    return results


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> TopKResult:
    if len(ids) > k:
        meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_idx = np.lexsort((ids, -scores))[:k]
    return ids[top_idx], scores[top_idx]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow on extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _count_bits(bitsets: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Count how many bitsets have each bit set. Carry-save adders sum 64 counters per machine word."""
    levels = [[] for _ in range(8 * dtype.itemsize)]
    for carry in bitsets:
        for operands in levels:
            if len(operands) < 2:
                operands.append(carry)
                break
            partial_sum = operands[0] ^ operands[1]
            carry, operands[:] = operands[0] & operands[1] | partial_sum & carry, [
                partial_sum ^ carry
            ]
    counts = dtype.type(0)
    for operands in reversed(levels):
        counts = counts * 2 + sum(
            np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little")
            for bits in operands
        )
    return counts


pickle_module_by_value(__name__)
