"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

A model predicts each letter of a word, and then the end of the word, from the preceding letters in
that word. N-grams are stored reversed, predicted character first, with a space marking either word
boundary. An n-gram's prefixes are therefore its lower orders, and everything after its first
character is its context.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tillhouse.llm.arrays import (
    get_string_buffers,
    factorize,
    list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from tillhouse.llm.words import LETTERS, WordBatch, split_words

DISCOUNT = 0.75
_BOUNDARY_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class CharacterGrams:
    """Dictionary-encoded character n-grams for each distinct word in a batch of texts.

    `codes` indexes the rows of `distinct`, which hold code points, zero-padded past a word boundary.
    """

    words: WordBatch
    codes: np.ndarray
    offsets: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "CharacterGrams":
        """Extract character n-grams of the given order from `texts`."""
        words = split_words(texts, LETTERS)
        terminated_words = pc.binary_join_element_wise(
            words.vocabulary.cast(pa.string()), "", " "
        )
        padded_text = (
            " " * order + get_string_buffers(terminated_words)[0].tobytes().decode()
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        columns = [code_points[order:]]
        in_word = np.ones(len(columns[0]), bool)
        keys = columns[0].astype(np.uint64)
        for lag in range(1, order):
            columns.append(code_points[order - lag : -lag] * in_word)
            in_word &= columns[-1] != _BOUNDARY_CODE_POINT
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + columns[-1]
        codes, distinct_indices = factorize(keys)
        distinct = np.column_stack([column[distinct_indices] for column in columns])
        return cls(
            words,
            codes,
            lengths_to_offsets(pc.utf8_length(terminated_words).to_numpy()),
            distinct,
        )

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct n-grams as strings, with their frequencies."""
        word_frequencies = np.repeat(
            np.bincount(self.words.codes), np.diff(self.offsets)
        )
        return self._spelled(), np.bincount(self.codes, word_frequencies).astype(
            np.int64
        )

    def per_text(self) -> pa.Array:
        """Return the distinct n-grams of each text as strings."""
        codes, sizes = [], np.diff(self.offsets)
        for word_codes in map(
            np.unique, np.split(self.words.codes, self.words.offsets[1:-1])
        ):
            codes.append(
                np.unique(
                    self.codes[
                        concat_ranges(self.offsets[word_codes], sizes[word_codes])
                    ]
                )
            )
        offsets = lengths_to_offsets([*map(len, codes)])
        return list_array(self._spelled().take(np.concatenate(codes)), offsets)

    def _spelled(self) -> pa.Array:
        return pa.array(
            self.distinct.view(f"<U{self.distinct.shape[1]}").ravel(), pa.string()
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """Number of predicted characters in each text, with a minimum of 1."""
        return np.maximum(
            sums(np.diff(self.offsets)[self.words.codes], self.words.offsets), 1
        )

    def cross_entropies(self, models: Sequence["CharacterModel"]) -> np.ndarray:
        """Return the cross-entropy of each text under each model, in bits per character."""
        bits_per_word = (
            sums(model.bits(self.distinct)[self.codes], self.offsets)
            for model in models
        )
        bits_per_text = [
            sums(bits[self.words.codes], self.words.offsets) for bits in bits_per_word
        ]
        return np.column_stack(bits_per_text) / self.lengths[:, None]


def compute_discounted_probabilities(
    counts: DataFrame, model_cols: list[str]
) -> DataFrame:
    """Return `gram`, `frequency` and discounted conditional probability (`share`) for all orders.

    `counts` holds the `frequency` of each highest-order `gram` per model, keyed by `model_cols`.
    Lower orders use continuation counts (distinct preceding characters) instead of raw frequencies.
    """
    all_order_counts = (
        counts.withColumn("order", expr("explode(sequence(1, length(gram)))"))
        .withColumn("before", expr("nullif(substring(gram, `order` + 1, 1), '')"))
        .groupBy(*model_cols, expr("left(gram, `order`) AS gram"))
        .agg(
            F.sum("frequency").alias("frequency"),
            count_distinct("before").alias("histories"),
        )
        .withColumn("count", expr("if(histories > 0, histories, frequency)"))
    )
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_total = F.sum("count").over(
        Window.partitionBy(*model_cols, expr("substring(gram, 2)"))
    )
    probability = (col("count") - DISCOUNT) / context_total
    return all_order_counts.select(
        *model_cols, "gram", "frequency", probability.alias("share")
    )


@dataclass(frozen=True)
class HashArray:
    """Array-backed lookup table with sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table by summing `values` per key."""
        distinct_keys, key_indices = np.unique(keys, return_inverse=True)
        return cls(distinct_keys, np.bincount(key_indices, values))

    def __add__(self, other: "HashArray") -> "HashArray":
        return self.summing(
            np.append(self.keys, other.keys), np.append(self.values, other.values)
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Look up `keys`, returning 0 for any that are missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (`shares`) and their total per context (`spent`).

    The remaining probability mass, including that of pruned n-grams, goes to the next lower order.
    """

    shares: HashArray
    spent: HashArray

    @classmethod
    def of(cls, ngrams: list[str], probabilities: np.ndarray) -> "CharacterModel":
        """Build a model from the output of `compute_discounted_probabilities`."""
        if not ngrams:
            empty = HashArray(np.zeros(0, np.uint64), np.zeros(0))
            return cls(empty, empty)
        code_points = np.array(ngrams).view(np.uint32).reshape(len(ngrams), -1)
        full_order_index = (
            np.count_nonzero(code_points, axis=1) - 1,
            np.arange(len(ngrams)),
        )
        keys, contexts = (
            np.stack(hashes)[full_order_index]
            for hashes in zip(*_hashes_by_order(code_points))
        )
        return cls(
            HashArray.summing(keys, probabilities),
            HashArray.summing(contexts, probabilities),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's predicted (first) character."""
        probabilities = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for keys, contexts in _hashes_by_order(ngrams):
            probabilities = (
                self.shares[keys] + (1 - self.spent[contexts]) * probabilities
            )
        return -np.log2(np.maximum(probabilities, sys.float_info.min))


def _hashes_by_order(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram hashes and context hashes for each order, starting at 1."""
    contexts = [np.full(len(ngrams), 1 << 32, np.uint64)]
    for preceding_chars in ngrams.T[1:]:
        contexts.append(splitmix64(contexts[-1] + preceding_chars))
    return [(splitmix64(context ^ ngrams[:, 0]), context) for context in contexts]
