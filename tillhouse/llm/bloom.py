"""A size-bounded Bloom filter for pruning non-matching rows before a join's shuffle.

Saturating the filter only raises the false positive rate, so it never affects results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from tillhouse.llm.corpus import ROW_KEY
from tillhouse.llm.tasks import apply_arrow_udf

MAX_FILTER_BYTES = 32 * 1024 * 1024
# A hash's low bits select a 64-bit word; the 6-bit fields at these offsets select three bits in it.
_SHIFTS = (46, 52, 58)


class BloomFilter:
    """A broadcast Bloom filter built from a single-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes: DataFrame):
        word_count = min(1 << (4 * hashes.count()).bit_length(), MAX_FILTER_BYTES // 8)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _SHIFTS
        )
        hashes_by_word = hashes.toDF("hash").groupBy(pmod("hash", lit(word_count)))
        indices, bitmasks = (
            hashes_by_word.agg(bit_or(expr(bitmask_sql))).toArrow().columns
        )
        words = np.zeros(word_count, np.int64)
        words[indices.to_numpy()] = bitmasks.to_numpy()
        self._words = hashes.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        words = self._words.value[hashes & (len(self._words.value) - 1)]
        matches = words != 0
        candidates = np.flatnonzero(matches)
        for shift in _SHIFTS:
            matches[candidates] &= (
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            )
        return matches


def might_contain_row(df: DataFrame) -> Column:
    """Return a predicate for documents whose `ROW_KEY` is in `df`, allowing false positives."""
    key_hash = xxhash64(*ROW_KEY)
    bloom_filter = BloomFilter(df.select(key_hash))
    return apply_arrow_udf(
        lambda hashes: pa.array(bloom_filter.may_hold(hashes.to_numpy())),
        "boolean",
        key_hash,
    )
