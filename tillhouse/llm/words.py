"""Word splitting and n-gram hashing for batches of texts.

A word is a lowercased run of letters, combining marks and digits in any script. All word-based
processing is therefore insensitive to punctuation, whitespace and case.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    get_string_buffers,
    factorize,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    string_array,
)

# Major Unicode categories.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: each text is a list of `codes` indexing the batch's `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each code. Hashes are stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array, categories: str = LETTERS_AND_DIGITS) -> WordBatch:
    """Split each text into lowercased runs of characters in the given Unicode categories."""
    data, text_offsets = get_string_buffers(
        pc.utf8_lower(texts.cast(pa.large_string()))
    )
    mask = _category_mask(data, categories)
    starts, ends = runs(mask, text_offsets)
    words = string_array(
        data.compress(mask), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values. Runs never cross list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and their offsets. Texts with fewer than `n` words produce none."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngram_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[i : i + len(ngram_hashes)]
    return splitmix64(
        ngram_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `ngrams` of each text, padding texts of 1 to `n` - 1 words to a single shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0)
    return ngrams(padded, lengths_to_offsets(lengths + pad_lengths), n)


def _category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character is in one of the given categories."""
    mask = (data | 0x20) - ord("a") < 26
    if "N" in categories:
        mask |= data - ord("0") < 10
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    byte_indices = concat_ranges(lead_indices, widths)
    characters = string_array(data[byte_indices], lengths_to_offsets(widths))
    codes, distinct_indices = factorize(characters)
    distinct_chars = characters.take(distinct_indices).to_pylist()
    in_category = np.array(
        [unicodedata.category(char)[0] in categories for char in distinct_chars], bool
    )
    mask[byte_indices] = np.repeat(in_category[codes], widths)
    return mask
