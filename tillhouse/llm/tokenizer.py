"""Text encoding with the `tokenizers` library, cached so each distinct word is encoded only once.

The library spends most of its time on normalisation and pre-tokenization, and words repeat heavily
in a corpus. Texts are therefore split into segments at the tokenizer's own boundaries, and each
segment's tokens are cached. The result is identical to encoding the text in one call. If the
tokenizer does not split at those boundaries, encoding falls back to whole texts.
"""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    string_array,
)

# Per-worker token cache limit. Above it, the most recently added half (the rarer words) is evicted.
MEMORY_TOKENS = 8_000_000
_ENCODE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer. Each worker builds one encoder, which is freed with the broadcast."""

    definition: str
    with_spans: bool

    @cached_property
    def encoder(self) -> "Encoder":
        """The encoder shared by all tasks on this worker."""
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition, self.with_spans)


def broadcast_tokenizer(
    spark: SparkSession, file: str, with_spans: bool = False
) -> Broadcast:
    """Broadcast a tokenizer's JSON file. A bare file name is resolved against TOKENIZER_DIR."""
    path = (
        Path(file)
        if os.sep in file
        else Path(os.environ.get("TOKENIZER_DIR", "."), file)
    )
    definition = path.read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(SharedTokenizer(definition, with_spans))


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts, as either token ids or [start, end) character spans."""

    values: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Encodes texts as token ids, or as token character spans if `with_spans` is set."""

    def __init__(self, definition: str, with_spans: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        self._may_cut = self._cut_table()
        self.cuts_words = self._splits_at_cuts()
        self._ends_word = (
            self._word_end_table() if self.cuts_words and not with_spans else None
        )
        self._pieces = pa.array([], pa.large_string())
        self._known = self._encode_each([])

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode each text in full, without adding special tokens."""
        if not self.cuts_words:
            return self._encode_each(texts.to_pylist())
        segments, segment_offsets = self._cut(texts)
        dict_array = segments.dictionary_encode()
        cache_indices = self._learn(dict_array.dictionary)
        codes = dict_array.indices.to_numpy()
        starts = self._known.offsets[cache_indices]
        counts = (self._known.offsets[cache_indices + 1] - starts)[codes]
        values = self._known.values.take(concat_ranges(starts[codes], counts), axis=0)
        if self._with_spans:
            char_offsets = lengths_to_offsets(
                pc.utf8_length(dict_array.dictionary).to_numpy()[codes]
            )
            shifts = (
                char_offsets[:-1]
                - char_offsets[segment_offsets][parent_indices(segment_offsets)]
            )
            values += np.repeat(shifts.astype(np.uint32), counts)[:, None]
        return TokenBatch(values, lengths_to_offsets(counts)[segment_offsets])

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        values = self._known.values
        offsets = self._known.offsets
        if len(values) > MEMORY_TOKENS:
            offsets = offsets[: np.searchsorted(offsets, MEMORY_TOKENS // 2, "right")]
            self._pieces, values = (
                self._pieces[: len(offsets) - 1],
                values[: offsets[-1]],
            )
        matches = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(segments.take(misses)))
        is_word = is_word.to_numpy(zero_copy_only=False)
        words, non_words = (segments.take(misses[mask]) for mask in (is_word, ~is_word))
        cache_indices[misses[np.argsort(~is_word, kind="stable")]] = np.arange(
            len(misses)
        ) + len(matches)
        new_batches = [
            *self._encode_words(words),
            self._encode_each(non_words.to_pylist()),
        ]
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        ends = np.cumsum(
            np.concatenate([np.diff(tokens.offsets) for tokens in new_batches])
        )
        values = np.concatenate([values, *(tokens.values for tokens in new_batches)])
        self._known = TokenBatch(values, np.append(offsets, offsets[-1] + ends))
        return cache_indices

    def _encode_words(self, words: pa.Array) -> Iterator[TokenBatch]:
        """Encode words in batches, joined into one text (twice as fast) if tokens mark word ends."""
        for start in range(0, len(words), _ENCODE_BATCH_SIZE):
            batch = (
                words[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ends = ()
            if self._ends_word is not None:
                ids = self._encode_each([" ".join(batch)]).values
                ends = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(ends) == len(batch)
            yield (
                TokenBatch(ids, np.append(0, ends))
                if is_aligned
                else self._encode_each(batch)
            )

    def _encode_each(self, texts: list[str]) -> TokenBatch:
        values, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            if self._with_spans:
                encodings = self._tokenizer.encode_batch(
                    batch, add_special_tokens=False
                )
                sequences = chain.from_iterable(
                    encoding.offsets for encoding in encodings
                )
            else:
                encodings = self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                sequences = (encoding.ids for encoding in encodings)
            values.append(np.fromiter(chain.from_iterable(sequences), np.uint32))
            counts += map(len, encodings)
        flat = np.concatenate(values)
        return TokenBatch(
            flat.reshape(-1, 2) if self._with_spans else flat,
            lengths_to_offsets(counts),
        )

    def _cut_table(self) -> np.ndarray:
        """Build a split-point lookup table, indexed by little-endian (previous, current) byte pair."""

        def byte_values(characters: str) -> list[int]:
            return list(characters.encode())

        alphanumeric = string.ascii_letters + string.digits
        table = np.zeros((256, 256), bool)
        table[
            np.ix_(byte_values(" \n"), byte_values(alphanumeric + string.punctuation))
        ] = True
        table[
            np.ix_(
                byte_values(string.punctuation.replace("'", "")),
                byte_values(alphanumeric),
            )
        ] = True
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            for prev_byte, byte in pairwise(added_token.content.encode()):
                table[byte, prev_byte] = False
        return table.ravel()

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self._may_cut[
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            ]
        # No character from U+00C0 to U+07FF is whitespace, so a space after one also ends a word.
        is_boundary[2:-1] |= (data[2:] == ord(" ")) & (data[:-2] - 0xC3 <= 0xDF - 0xC3)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return string_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _splits_at_cuts(self) -> bool:
        """Check that splitting at each type of boundary leaves the pre-tokenizer output unchanged."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        needs_context = any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
        trims_offsets = getattr(self._tokenizer.post_processor, "trim_offsets", False)
        if (
            not self._tokenizer.pre_tokenizer
            or needs_context
            or (trims_offsets and self._with_spans)
        ):
            return False
        separators = [" ", "\n", "  ", " \n", "\n\n", *string.punctuation]
        sample = "".join(map("".join, product("aZ7é.)", separators, "sB8é! ")))
        segments = self._cut(pa.array([sample]))[0].to_pylist()
        return self._words(sample) == [
            word for segment in segments for word in self._words(segment)
        ]

    def _word_end_table(self) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, if the tokenizer has them and drops whitespace."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix or self._words("a \n b") != ["a", "b"]:
            return None
        vocabulary = self._tokenizer.get_vocab()
        table = np.zeros(max(vocabulary.values()) + 1, bool)
        table[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return table

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            word
            for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
