"""Batched Smith-Waterman local alignment of word sequence pairs."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

_PAIRS_PER_BATCH = 512
# Each cell is packed as score * _SCORE_UNIT + the alignment's start position.
_SCORE_UNIT = 2**32


def align(queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return each pair's best alignment score with its start and end positions in the passage.

    Ties are broken by latest start, then earliest end.
    """
    results = np.zeros((len(queries), 3), np.int64)
    length_buckets = defaultdict(list)
    for pair_index, (query, passage) in enumerate(zip(queries, passages)):
        length_buckets[len(query).bit_length(), len(passage).bit_length()].append(
            pair_index
        )
    for bucket in length_buckets.values():
        for start in range(0, len(bucket), _PAIRS_PER_BATCH):
            batch = bucket[start : start + _PAIRS_PER_BATCH]
            results[batch] = _align_padded(
                _pad_sequences(queries, batch, -1), _pad_sequences(passages, batch, -2)
            )
    return results


def _pad_sequences(
    sequences: Sequence[np.ndarray], indices: list[int], pad_value: int
) -> np.ndarray:
    matrix = np.full(
        (len(indices), max(len(sequences[index]) for index in indices)), pad_value
    )
    for row, index in zip(matrix, indices):
        row[: len(sequences[index])] = sequences[index]
    return matrix


def _align_padded(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Compute the scoring matrices one query word at a time.

    Gaps along the passage make each cell depend on its left neighbour. Because the gap penalty is
    linear, a cumulative maximum resolves the whole row at once.
    """
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * GAP_SCORE * _SCORE_UNIT
    cells = np.tile(initial_row, (len(queries), 1))
    best = cells.copy()
    for word in queries.T:
        match_scores = np.where(
            passages == word[:, None],
            MATCH_SCORE * _SCORE_UNIT,
            MISMATCH_SCORE * _SCORE_UNIT,
        )
        cells[:, 1:] = np.maximum(
            cells[:, :-1] + match_scores, cells[:, 1:] + GAP_SCORE * _SCORE_UNIT
        )
        cells = (
            np.maximum.accumulate(
                np.maximum(cells, initial_row) - gap_penalties, axis=1
            )
            + gap_penalties
        )
        np.maximum(best, cells, out=best)
    return np.column_stack(
        [*np.divmod(best.max(axis=1), _SCORE_UNIT), best.argmax(axis=1)]
    )
