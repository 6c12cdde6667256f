"""Maximum inner product search over a block of vectors, scanning a few dimensions at a time.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
Beta(d/2, (D - d)/2). After each column block, a hypothesis test prunes candidates whose partial
distance makes them unlikely to reach the query's top k. Only the remaining candidates are scored
exactly, using their original vectors.

The test follows Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable
and Efficient Distance Comparison Operations" (SIGMOD 2023).
"""

from dataclasses import dataclass

import numpy as np

COLUMNS_PER_BLOCK = 16
# Prune when a partial distance exceeds its expected value by this many standard deviations.
CONFIDENCE = 3.0
ROUNDING_TOLERANCE = 1e-5
MAX_CELLS_PER_CHUNK = 1 << 18
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vectors:
    """Original vectors, plus their rotated unit vectors indexed by [column block, vector, column]."""

    ids: np.ndarray
    originals: np.ndarray
    column_blocks: np.ndarray

    @classmethod
    def rotate(
        cls, ids: np.ndarray, originals: np.ndarray, rotation: np.ndarray
    ) -> "Vectors":
        """Normalize, rotate and split vectors into column blocks, zero-padding the last block."""
        rotated = (normalize_vectors(originals) @ rotation).astype(np.float32)
        padded = np.pad(rotated, [(0, 0), (0, -len(rotation) % COLUMNS_PER_BLOCK)])
        blocks = padded.reshape(len(ids), -1, COLUMNS_PER_BLOCK).swapaxes(0, 1)
        return cls(ids, originals, np.ascontiguousarray(blocks))

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        return Vectors(
            self.ids[rows], self.originals[rows], self.column_blocks.take(rows, axis=1)
        )


class TopKCandidates:
    """Running top-k candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.full((num_queries, k), NO_ID)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k from parallel arrays of query indices, candidate ids and scores."""
        kth_scores = self.scores[query_idx, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_idx, -1]
        )
        updated_rows = np.unique(query_idx[is_better])
        k = self.ids.shape[1]
        query_idx = np.concatenate([updated_rows.repeat(k), query_idx[is_better]])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores[is_better]])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )

    def columns(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return the results as `query_id`, `vec_id` and `score` columns, omitting empty slots."""
        is_filled = self.scores > -np.inf
        result_query_ids = query_ids[is_filled.nonzero()[0]]
        return {
            "query_id": result_query_ids,
            "vec_id": self.ids[is_filled],
            "score": self.scores[is_filled],
        }


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    return vectors / l2_norms(vectors)[:, None]


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, rescaling first to avoid underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def find_candidate_pairs(
    queries: Vectors,
    min_scores: np.ndarray,
    block: Vectors,
    confidence: float = CONFIDENCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) indices whose inner product may reach the per-query `min_scores`."""
    min_cosine = min_scores[:, None] / np.outer(
        l2_norms(queries.originals), l2_norms(block.originals)
    )
    # Largest squared distance between the unit vectors that still reaches the minimum score.
    max_dist = (2 - 2 * min_cosine.clip(-1e6, 2)).astype(np.float32)
    bounds = partial_distance_bounds(queries.originals.shape[1], confidence)
    sq_norms = [
        np.square(vectors.column_blocks).sum(axis=2) for vectors in (queries, block)
    ]

    partial_dist = sq_norms[0][0][:, None] + sq_norms[1][0]
    partial_dist -= 2 * queries.column_blocks[0] @ block.column_blocks[0].T
    in_range = partial_dist <= bounds[0] * max_dist + ROUNDING_TOLERANCE
    (query_idx, candidate_idx), partial_dist, max_dist = (
        in_range.nonzero(),
        partial_dist[in_range],
        max_dist[in_range],
    )
    for step in range(1, len(bounds)):
        dots = paired_dot_products(
            queries.column_blocks[step],
            query_idx,
            block.column_blocks[step],
            candidate_idx,
        )
        partial_dist += (
            sq_norms[0][step][query_idx] + sq_norms[1][step][candidate_idx] - 2 * dots
        )
        in_range = np.flatnonzero(
            partial_dist <= bounds[step] * max_dist + ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx, partial_dist, max_dist = (
            a[in_range] for a in (query_idx, candidate_idx, partial_dist, max_dist)
        )
    return query_idx, candidate_idx


def partial_distance_bounds(dimensions: int, confidence: float) -> np.ndarray:
    """Return upper confidence bounds on the cumulative squared-distance fraction per column block."""
    scanned_dims = np.arange(
        COLUMNS_PER_BLOCK, dimensions + COLUMNS_PER_BLOCK, COLUMNS_PER_BLOCK
    )
    mean = np.minimum(scanned_dims / dimensions, 1)
    stddev = np.sqrt(2 * mean * (1 - mean) / (dimensions + 2))
    return np.minimum(mean + confidence * stddev, 1).astype(np.float32)


def paired_dot_products(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of paired rows. Results are bit-identical regardless of row position."""
    dots = np.empty(len(a_rows), a.dtype)
    chunk_size = MAX_CELLS_PER_CHUNK // a.shape[1] + 1
    for start in range(0, len(dots), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum(
            "ij,ij->i", a.take(a_rows[chunk], 0), b.take(b_rows[chunk], 0)
        )
    return dots
