"""Detect benchmark contamination in training documents, tolerating word-level edits.

1. Scan the corpus for the word n-grams of the benchmark items. A size-bounded Bloom filter drops
   other n-grams before the shuffle; saturating it only raises the false positive rate.
2. Use every item n-gram as a seed, regardless of its frequency. Joining on seeds maps document
   positions to item positions, and seeds that imply a similar item start form a candidate passage.
3. Score each passage against its item with Smith-Waterman alignment. Only candidate documents are
   shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from tillhouse.llm import arrays
from tillhouse.llm.alignment import MATCH_SCORE, align
from tillhouse.llm.bloom import BloomFilter, might_contain_row
from tillhouse.llm.corpus import ROW_KEY, documents, restore_input_rows
from tillhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    per_text,
    text_portions,
    workspace,
)
from tillhouse.llm.words import ngrams, split_words
from tillhouse.operators.joins import lookup_join, with_group_totals
from tillhouse.runtime.scratch import materialize

# Longer items are split into overlapping chunks to bound the size of each alignment.
CHUNK_WORDS = 256
CHUNK_STRIDE = 192
# Seeds are grouped when their implied item starts are within roughly this many words.
BAND_WORDS = 16

_CHUNKS_SCHEMA = "item_id string, words array<long>, grams array<long>"
_MATCHES_SCHEMA = (
    "array<struct<item_id string, score double, start_word int, end_word int>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for n-gram rarity and contamination matches.

    An n-gram of `seed_words` words is rare if it appears in at most `rare_items` items. Corpus
    frequency is ignored, because a leaked item makes its own n-grams frequent.

    Alignment scores +2 per matching word and -1 per mismatch or gap. A match must score the
    equivalent of a `coverage` fraction of the item's words, raised to at least `min_words` and
    capped at both `enough_words` and the item length.

    Non-rare text is treated as a template if it makes up less than `coverage` of an item. The
    `enough_words` cap does not apply to passages that are only found through template seeds.
    """

    seed_words: int = 3
    rare_items: int = 20
    coverage: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def points_needed(self, item_length: int, by_template: bool = False) -> float:
        """Return the minimum alignment score to match an item of `item_length` words."""
        required_words = max(self.coverage * item_length, self.min_words)
        return MATCH_SCORE * min(
            required_words if by_template else min(required_words, self.enough_words),
            item_length,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    screen: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `score` and `matches` for each row of `docs`.

    `benchmark` must have `item_id` and `text` columns. `matches` holds one entry per matched item,
    ordered by descending score: its `item_id`, its `score` (1 for a complete, exact copy), and the
    zero-based `start_word` and `end_word` of the passage. A document's score is its highest match
    score, or 0 if it is clean.

    Null and empty texts are clean, and items shorter than a seed never match. Neither documents nor
    items are truncated. Duplicate documents each produce a row; duplicate items count once. IDs may
    be null.
    """
    item_id_type = benchmark.select("item_id").schema[0].dataType
    matches = transform(
        "matches", lambda m: m.withField("item_id", m["item_id"].cast(item_id_type))
    )
    return _with_matches(docs, benchmark, screen).select(
        "doc_id",
        expr("size(matches) > 0 AS contaminated"),
        expr("coalesce(get(matches, 0).score, 0) AS score"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    screen: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag."""
    return restore_input_rows(
        _with_matches(docs, benchmark, screen).where("size(matches) = 0")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, screen: ContaminationConfig
) -> DataFrame:
    corpus = documents(docs)
    matches = per_text(
        partial(_align_passages, screen=screen), _MATCHES_SCHEMA, "text", "passages"
    )
    passages = _find_candidate_passages(corpus, benchmark, screen)
    is_candidate = might_contain_row(passages)
    candidate_docs = corpus.where(is_candidate).join(passages, ROW_KEY, "left")
    clean_docs = corpus.where(~is_candidate).withColumn(
        "matches", array().cast(_MATCHES_SCHEMA)
    )
    return clean_docs.unionByName(
        candidate_docs.withColumn("matches", matches).drop("passages")
    )


def _find_candidate_passages(
    corpus: DataFrame, benchmark: DataFrame, screen: ContaminationConfig
) -> DataFrame:
    """Return the `passages` of each candidate document: `item_id`, `words`, the approximate start
    (`begin`), and whether the passage was only found through template seeds (`by_template`).
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    ).distinct()
    with workspace(corpus.sparkSession) as persist_result:
        chunks = map_batches(
            items, partial(_chunk_benchmark_items, n=screen.seed_words), _CHUNKS_SCHEMA
        )
        chunks = materialize(chunks.withColumn("part", monotonically_increasing_id()))
        item_ngrams = chunks.selectExpr(
            "part", "posexplode(grams) AS (item_place, gram)"
        )
        scan_batch = partial(
            _find_matching_ngrams,
            n=screen.seed_words,
            wanted=BloomFilter(item_ngrams.select("gram")),
        )
        schema = "row_id long, text_crc long, gram long, place int"
        hits = materialize(
            map_batches(corpus.select(*ROW_KEY, "text"), scan_batch, schema)
        )
        seeds = materialize(_select_seed_ngrams(item_ngrams, hits, screen))
        band = floor(col("begin") / BAND_WORDS)
        passages = (
            lookup_join(hits, seeds, "gram", "inner")
            .withColumn("begin", expr("place - item_place"))
            .withColumn("band", explode(array(band, band + 1)))
            .groupBy(*ROW_KEY, "part", "band", "needed")
            .agg(
                count("*").alias("agreeing"),
                F.min("begin").alias("begin"),
                expr("count_if(NOT template) < needed AS by_template"),
            )
            .where("agreeing >= needed")
        )
        return persist_result(
            lookup_join(passages, chunks.drop("grams"), "part")
            .groupBy(*ROW_KEY)
            .agg(
                expr(
                    "collect_set(struct(item_id, words, begin, by_template)) AS passages"
                )
            )
        )


def _select_seed_ngrams(
    item_ngrams: DataFrame, hits: DataFrame, screen: ContaminationConfig
) -> DataFrame:
    """Return each chunk's n-grams found in the corpus, with the seed count `needed` per passage.

    N-grams shared by many items are flagged as `template`, unless they cover most of the chunk.
    """
    chunk_window = Window.partitionBy("part")
    n = screen.seed_words
    is_common = col("holders") > screen.rare_items
    preceding_window = chunk_window.orderBy("item_place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    words_since_common = col("item_place") - F.max(
        when(is_common, col("item_place"))
    ).over(preceding_window)
    common_fraction = F.sum("shared_words").over(chunk_window) / (
        F.max("item_place").over(chunk_window) + n
    )
    non_template_count = count_if(~col("template")).over(chunk_window)
    ngrams_with_counts = with_group_totals(item_ngrams, ["gram"], holders=count("*"))
    corpus_counts = hits.groupBy("gram").agg(count("*").alias("occurrences"))
    return (
        lookup_join(ngrams_with_counts, corpus_counts, "gram")
        .withColumn(
            "shared_words",
            when(is_common, least(words_since_common, lit(n))).otherwise(0),
        )
        .withColumn("template", is_common & (common_fraction < screen.coverage))
        .where("occurrences > 0")
        .withColumn("needed", when(non_template_count == 1, 1).otherwise(2))
        .select("gram", "part", "item_place", "template", "needed")
    )


def _chunk_benchmark_items(batch: pa.RecordBatch, n: int) -> Iterator[ColumnBatch]:
    for items in text_portions(batch):
        words = split_words(items["text"])
        lengths = np.diff(words.offsets)
        max_starts = np.maximum(lengths - CHUNK_WORDS, 0)
        chunk_counts = np.where(lengths >= n, 1 - (-max_starts // CHUNK_STRIDE), 0)
        rows = np.repeat(np.arange(len(items)), chunk_counts)
        starts = np.minimum(
            arrays.concat_ranges(0, chunk_counts) * CHUNK_STRIDE, max_starts[rows]
        )
        sizes = np.minimum(lengths[rows], CHUNK_WORDS)
        word_hashes = words.hashes()[
            arrays.concat_ranges(words.offsets[rows] + starts, sizes)
        ]
        ngram_hashes, ngram_offsets = ngrams(
            word_hashes, arrays.lengths_to_offsets(sizes), n
        )
        yield {
            "item_id": items["item_id"].take(rows),
            "words": arrays.list_array(
                word_hashes.view(np.int64), arrays.lengths_to_offsets(sizes)
            ),
            "grams": arrays.list_array(ngram_hashes.view(np.int64), ngram_offsets),
        }


def _find_matching_ngrams(
    batch: pa.RecordBatch, n: int, wanted: BloomFilter
) -> Iterator[ColumnBatch]:
    for sub_batch in text_portions(batch):
        words = split_words(sub_batch["text"])
        ngram_hashes, offsets = ngrams(words.hashes(), words.offsets, n)
        ngram_hashes = ngram_hashes.view(np.int64)
        hit_indices = np.flatnonzero(wanted.may_hold(ngram_hashes))
        rows = np.searchsorted(offsets, hit_indices, "right") - 1
        keys = {name: sub_batch[name].take(rows) for name in ROW_KEY}
        yield {
            **keys,
            "gram": ngram_hashes[hit_indices],
            "place": hit_indices - offsets[rows],
        }


def _align_passages(
    texts: pa.Array, passages: pa.Array, screen: ContaminationConfig
) -> pa.Array:
    words = split_words(texts)
    doc_words = np.split(words.hashes().view(np.int64), words.offsets[1:-1])
    rows = arrays.parent_indices(arrays.list_offsets(passages))
    item_ids, item_words, passage_starts, by_template = passages.flatten().flatten()
    values, offsets = arrays.get_list_buffers(item_words)
    items = np.split(values, offsets[1:])[:-1]
    # Pad the search window: insertions can shift either end of a match by up to the item length.
    padding = np.diff(offsets) + 2 * BAND_WORDS
    window_starts = np.maximum(passage_starts.to_numpy() - padding, 0)
    window_ends = passage_starts.to_numpy() + 2 * padding
    windows = [
        doc_words[row][lo:hi] for row, lo, hi in zip(rows, window_starts, window_ends)
    ]
    matches_by_row = defaultdict(list)
    for i, (raw_score, start, end) in enumerate(align(items, windows).tolist()):
        if raw_score >= screen.points_needed(len(items[i]), by_template[i].as_py()):
            score = raw_score / (MATCH_SCORE * len(items[i]))
            span = (window_starts[i] + start, window_starts[i] + end)
            matches_by_row[rows[i]].append((item_ids[i].as_py(), score, *span))
    fields = {"item_id": pa.string(), "score": pa.float64()}
    fields |= {"start_word": pa.int32(), "end_word": pa.int32()}
    matches = [
        _best_match_per_item(matches_by_row.get(row, [])) for row in range(len(texts))
    ]
    return pa.array(matches, pa.list_(pa.struct(fields)))


def _best_match_per_item(matches: list[tuple]) -> list[tuple]:
    best_by_item: dict[str | None, tuple] = {}
    for match in sorted(
        matches, key=lambda match: (-match[1], *match[2:], match[0] or "")
    ):
        best_by_item.setdefault(match[0], match)
    return list(best_by_item.values())
