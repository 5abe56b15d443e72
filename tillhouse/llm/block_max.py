"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011).

Examples are reordered so that similar ones are adjacent, then split into blocks. Alongside the
postings, the index stores the maximum weight per term and block, which gives an upper bound on the
score of any example in that block. Each query batch scans the blocks in descending order of these
bounds, and each query skips blocks that cannot improve its current top k.

Terms with fewer postings than there are blocks have no block maxima, because scanning all their
postings is cheaper. Index size therefore scales with postings rather than with terms times blocks.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    sums,
)

BLOCK_EXAMPLES = 32
# Quantize similarities before comparing so that floating-point summation order cannot break ties.
_QUANTIZATION_STEPS = 2**36
_CELLS_PER_BATCH = 2**23


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR layout, each with ascending `terms` and positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def normalised(self) -> "Vectors":
        """Return the vectors scaled to unit L2 norm."""
        norms = np.sqrt(sums(self.weights**2, self.offsets))
        return Vectors(
            self.terms, self.weights / norms[parent_indices(self.offsets)], self.offsets
        )

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return Vectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )


class BlockMaxIndex:
    """A block-max inverted index of unit vectors with term IDs in `[0, term_count)`."""

    def __init__(self, examples: Vectors, term_count: int):
        self._count = max(len(examples), 1)
        rows = np.flatnonzero(np.diff(examples.offsets))
        spans = zip(examples.offsets[rows], examples.offsets[rows + 1])
        max_weight_indices = np.fromiter(
            (a + examples.weights[a:b].argmax() for a, b in spans), np.int64
        )
        rows = rows[
            np.lexsort(
                (
                    -examples.weights[max_weight_indices],
                    examples.terms[max_weight_indices],
                )
            )
        ]
        self._blocks = max(-(-len(rows) // BLOCK_EXAMPLES), 1)
        self._rows = np.full((self._blocks, BLOCK_EXAMPLES), self._count - 1)
        self._rows.ravel()[: len(rows)] = rows

        doc_freqs = np.zeros(term_count, np.int64)
        np.add.at(doc_freqs, examples.terms, 1)
        is_common = doc_freqs >= self._blocks
        self._common = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        self._maxima = np.zeros((is_common.sum(), self._blocks))
        # Postings are grouped by block for common terms and by term for rare terms.
        self._by_block = []
        index_dtype = np.min_scalar_type(len(self._maxima) * BLOCK_EXAMPLES)
        for block in range(self._blocks):
            block_vectors = examples.take(
                rows[block * BLOCK_EXAMPLES : (block + 1) * BLOCK_EXAMPLES]
            )
            weights = self._common_weights(block_vectors)
            self._maxima[:, block] = weights.max(axis=0, initial=0)
            flat_indices = np.flatnonzero(weights)
            self._by_block.append(
                (flat_indices.astype(index_dtype), weights.ravel()[flat_indices])
            )

        self._starts = lengths_to_offsets(doc_freqs * ~is_common)
        self._places = np.empty(self._starts[-1], np.min_scalar_type(self._rows.size))
        self._weights = np.empty(self._starts[-1])
        write_offsets = self._starts[:-1].copy()
        for position, row in enumerate(rows):
            entries = np.arange(*examples.offsets[row : row + 2])
            entries = entries[~is_common[examples.terms[entries]]]
            postings = write_offsets[examples.terms[entries]]
            self._places[postings] = (
                position % BLOCK_EXAMPLES * self._blocks + position // BLOCK_EXAMPLES
            )
            self._weights[postings] = examples.weights[entries]
            write_offsets[examples.terms[entries]] += 1

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's `k` nearest examples.

        Queries must be unit vectors. Results are ordered nearest first, with ties broken by lowest
        row index. If fewer than `k` examples share a term with a query, the remaining slots have
        similarity 0.
        """
        top_k = np.zeros((len(queries), k), np.int64)
        non_empty_rows = np.flatnonzero(np.diff(queries.offsets))
        batch_size = max(_CELLS_PER_BATCH // (self._rows.size + len(self._maxima)), 1)
        for start in range(0, len(non_empty_rows), batch_size):
            batch = non_empty_rows[start : start + batch_size]
            top_k[batch] = self._search(queries.take(batch), k)
        quantized, tiebreakers = np.divmod(top_k, self._count)
        return self._count - 1 - tiebreakers, np.minimum(
            quantized / _QUANTIZATION_STEPS, 1
        )

    def _search(self, queries: Vectors, k: int) -> np.ndarray:
        common_weights = self._common_weights(queries)
        rare_scores = self._rare_cosines(queries)
        cosine_bounds = (common_weights @ self._maxima + rare_scores.max(axis=1)) * (
            1 + 1e-13
        )
        sort_key_bounds = self._merit(cosine_bounds, self._rows.min(axis=1))
        top_k = np.zeros((len(queries), k), np.int64)
        for block in np.argsort(-cosine_bounds.sum(axis=0)):
            active = np.flatnonzero(sort_key_bounds[:, block] > top_k[:, -1])
            if len(active):
                cosines = (
                    self._cosines(block, common_weights[active])
                    + rare_scores[active, :, block]
                )
                candidates = np.hstack(
                    [top_k[active], self._merit(cosines, self._rows[block])]
                )
                top_k[active] = np.sort(candidates, axis=1)[:, : -k - 1 : -1]
        return top_k

    def _common_weights(self, vectors: Vectors) -> np.ndarray:
        """Return a dense weight matrix with one row per vector and one column per common term."""
        columns = self._common[vectors.terms]
        is_common = columns >= 0
        matrix = np.zeros((len(vectors), len(self._maxima)))
        matrix[parent_indices(vectors.offsets)[is_common], columns[is_common]] = (
            vectors.weights[is_common]
        )
        return matrix

    def _rare_cosines(self, queries: Vectors) -> np.ndarray:
        """Return rare-term cosine contributions, indexed by (query, position in block, block)."""
        scores = np.empty((len(queries), self._rows.size))
        starts = self._starts[queries.terms]
        counts = self._starts[queries.terms + 1] - starts
        for row, span in enumerate(map(slice, queries.offsets, queries.offsets[1:])):
            postings = concat_ranges(starts[span], counts[span])
            products = np.repeat(
                queries.weights[span], counts[span]
            ) * self._weights.take(postings)
            scores[row] = np.bincount(
                self._places.take(postings), products, self._rows.size
            )
        return scores.reshape(len(queries), BLOCK_EXAMPLES, -1)

    def _cosines(self, block: int, common_weights: np.ndarray) -> np.ndarray:
        """Return the dot products of `_common_weights` rows with the examples in one block."""
        flat_indices, weights = self._by_block[block]
        examples = np.zeros((BLOCK_EXAMPLES, len(self._maxima)))
        examples.ravel()[flat_indices.astype(np.intp)] = weights
        return common_weights @ examples.T

    def _merit(self, cosines: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return an integer sort key that is larger for higher cosines, then lower row indices."""
        quantized = np.rint(cosines * _QUANTIZATION_STEPS).astype(np.int64)
        return np.where(
            quantized > 0, quantized * self._count + (self._count - 1 - rows), 0
        )
