"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Documents are TF-IDF vectors over the examples' full vocabulary. Terms are weighted by their
association with a label; otherwise the nearest neighbours would simply share a topic. A special
term holds the total word count, so an isolated word in a long text does not match a short abusive
one. Neighbour votes are distance-weighted and calibrated to a probability with Platt scaling. The
calibration is fitted on a holdout set, scored by a model trained without it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, crc32, explode, xxhash64

from tillhouse.llm import arrays
from tillhouse.llm.block_max import BlockMaxIndex, Vectors
from tillhouse.llm.corpus import documents
from tillhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    per_text,
    text_portions,
    workspace,
)
from tillhouse.llm.words import WordBatch, shingles, split_words
from tillhouse.runtime.scratch import materialize

HOLDOUT_ONE_IN = 4
# Number of LSH bands, each a pair of MinHash values. A match in any band marks a near-duplicate.
SKETCH_PAIRS = 4
# Odds ratio required for full weight, since in large samples even common words correlate with a label.
MIN_ODDS_RATIO = 3
# Weight multiplier for a term with no evidence of association with a label.
MIN_TERM_RELEVANCE = 0.01
# The empty string sorts before every word, so its term id is 0.
WORD_COUNT_TERM = ""

_MAX_ENTRIES_PER_CHUNK = 2**18
_NEIGHBOUR_SCHEMA = (
    "example_id long, examples long, toxic_share double, similarity double"
)
_SCORE_SCHEMA = f"score double, evidence array<struct<{_NEIGHBOUR_SCHEMA}>>"


@dataclass(frozen=True)
class ToxicityModel:
    """An index of example vectors and the logistic coefficients (`curve`) that calibrate their votes.

    Identical vectors are stored once, with a count (`examples`) and a representative id. Each
    `vocabulary` term has a relevance weight (`emphasis`) of at most 1 that scales its `idf`.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    emphasis: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    examples: np.ndarray
    toxic_shares: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def vote(self, counts: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each count vector's toxic vote share, neighbour indices and cosine similarities.

        Examples with identical vectors split the remaining votes. Each vote is weighted by cosine
        similarity over distance. A smoothing term, equal in weight to a fairly close neighbour,
        stops a few distant ones from deciding the result. If there are exact matches, only they vote.
        """
        vectors = tf_idf(counts, self.idf * self.emphasis)
        rows, cosines = self.index.nearest(vectors, self.neighbours)
        example_counts, toxic_shares = (
            np.append(x, 0)[rows] for x in (self.examples, self.toxic_shares)
        )
        votes = np.diff(
            np.minimum(np.cumsum(example_counts, axis=1), self.neighbours), prepend=0
        )
        votes[(cosines[:, :1] == 1) & (cosines < 1)] = 0
        weights = votes * cosines / (np.sqrt(2 - 2 * cosines) + 0.5)
        vote_shares = (weights * toxic_shares).sum(axis=1) / (weights.sum(axis=1) + 1)
        return vote_shares, rows, np.where(votes > 0, cosines, 0)


def tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Return unit-length TF-IDF vectors using sublinear term frequency, 1 + log(count)."""
    return replace(
        counts, weights=(1 + np.log(counts.weights)) * idf[counts.terms]
    ).normalised()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on the documents in `labels`, which has columns `doc_id` and `toxic` (0 or 1).

    At most `max_examples` are sampled by hash, and their full vocabulary is broadcast. Document
    frequencies are computed over all of `docs`. Invalid labels and unknown ids are ignored. Exact
    duplicates are merged into one example, toxic if any of them is, and near-duplicates with the
    same label are deduplicated.
    """
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS toxic")
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    corpus = documents(docs)
    with workspace(docs.sparkSession):
        examples = materialize(
            corpus.join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
            .withColumn("aside", crc32("text") % HOLDOUT_ONE_IN == 0)
            .withColumn("order", xxhash64("text"))
        )
        examples = examples.join(
            broadcast(_find_near_duplicates(examples)), "order", "left_anti"
        )
        terms = _build_vocabulary(examples)
        counts = per_text(
            partial(_term_count_lists, terms=terms),
            "array<struct<t int, n int>>",
            "text",
        )
        dataset = examples.select(
            "doc_id", "toxic", "aside", "order", counts.alias("counts")
        )
        dataset = dataset.toArrow().sort_by("order")
    build_model = partial(
        _build_indexed_model,
        terms=terms,
        idf=_compute_idf(corpus, terms),
        neighbours=neighbours,
    )
    holdout = dataset.filter(pc.field("aside"))
    vote_shares, _, _ = build_model(dataset.filter(~pc.field("aside"))).vote(
        _extract_count_vectors(holdout)
    )
    base_rate = (pc.sum(dataset["toxic"], min_count=0).as_py() + 0.5) / (
        len(dataset) + 2
    )
    coefficients = _fit_platt_scaling(
        vote_shares, holdout["toxic"].to_numpy(), base_rate
    )
    return replace(build_model(dataset), curve=coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `score`, `predicted` and `evidence`.

    `score` is the probability that the whole text is toxic, and `predicted` is 1 if it is at least
    0.5. `evidence` lists the voting neighbours, nearest first: a representative example id, the
    number of `examples` with that vector, their `toxic_share` and the cosine similarity. Remaining
    ties are broken by text hash.

    Texts without words, including null or empty ones, get no evidence and the score for zero toxic
    votes, as do all texts if the model has no examples. Each score depends only on the row's text.
    """
    score_fn = partial(
        _score_batch, shared=docs.sparkSession.sparkContext.broadcast(model)
    )
    scored = documents(docs).select(
        "doc_id", per_text(score_fn, _SCORE_SCHEMA, "text").alias("found")
    )
    return scored.selectExpr(
        "doc_id",
        "found.score",
        "int(found.score >= 0.5D) AS predicted",
        "found.evidence",
    )


def _score_batch(texts: pa.Array, shared: Broadcast) -> pa.Array:
    model: ToxicityModel = shared.value
    vote_shares, rows, cosines = model.vote(_term_counts(texts, model.vocabulary))
    has_vote = cosines > 0
    evidence = arrays.struct_array(
        example_id=model.example_ids[rows[has_vote]],
        examples=model.examples[rows[has_vote]],
        toxic_share=model.toxic_shares[rows[has_vote]],
        similarity=cosines[has_vote],
    )
    return arrays.struct_array(
        score=_sigmoid(model.curve[0] + model.curve[1] * vote_shares),
        evidence=arrays.list_array(
            evidence, arrays.lengths_to_offsets(has_vote.sum(axis=1))
        ),
    )


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> Vectors:
    """Return each text's term counts, with its total word count stored under `WORD_COUNT_TERM`."""
    words = split_words(texts)
    counts = _count_words(words, vocabulary)
    lengths = np.diff(words.offsets)
    row_starts = counts.offsets[:-1][lengths > 0]
    return Vectors(
        np.insert(counts.terms, row_starts, 0),
        np.insert(counts.weights, row_starts, lengths[lengths > 0]),
        counts.offsets + arrays.lengths_to_offsets(lengths > 0),
    )


def _count_words(words: WordBatch, vocabulary: pa.Array) -> Vectors:
    """Count the occurrences of each vocabulary word in each text."""
    terms = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    matched = np.flatnonzero(terms >= 0)
    pairs = np.sort(
        (np.searchsorted(words.offsets, matched, "right") - 1) << 32 | terms[matched]
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(pairs))
    offsets = np.searchsorted(pairs[run_starts] >> 32, np.arange(len(words.offsets)))
    return Vectors(
        pairs[run_starts] & 0xFFFFFFFF, np.diff(run_starts, append=len(pairs)), offsets
    )


def _term_count_lists(texts: pa.Array, terms: pa.Array) -> pa.Array:
    counts = _term_counts(texts, terms)
    return arrays.list_array(
        arrays.struct_array(t=counts.terms, n=counts.weights), counts.offsets
    )


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the `order` of each near-duplicate of an earlier example with the same label.

    Near-duplicates are not independent samples. Keeping them would make every word of a heavily
    duplicated text appear to be associated with its label.
    """

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles(texts, 5)
        bounds, inverse = np.unique(offsets, return_inverse=True)
        salts = range(2 * SKETCH_PAIRS)
        minhashes = np.array(
            [
                np.minimum.reduceat(arrays.splitmix64(hashes + n), bounds[:-1])
                for n in salts
            ]
        )
        keys = (arrays.splitmix64(minhashes[0::2]) + minhashes[1::2]).T.ravel()
        return arrays.list_array(keys.view(np.int64), inverse * SKETCH_PAIRS)

    keyed = examples.withColumn(
        "key", explode(per_text(compute_band_keys, "array<long>", "text"))
    )
    min_order = F.min("order").over(Window.partitionBy("key", "toxic"))
    return materialize(
        keyed.withColumn("first", min_order).where("order > first").select("order")
    )


def _build_vocabulary(examples: DataFrame) -> pa.Array:
    """Return the sorted vocabulary of the examples, including `WORD_COUNT_TERM`."""

    def extract_terms(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        return (
            {"term": split_words(chunk["text"]).vocabulary}
            for chunk in text_portions(batch)
        )

    distinct_terms = (
        map_batches(examples.select("text"), extract_terms, "term string")
        .distinct()
        .toArrow()
    )
    terms = distinct_terms["term"].cast(pa.large_string())
    return pa.concat_arrays(
        [pa.array([WORD_COUNT_TERM], terms.type), *terms.chunks]
    ).sort()


def _compute_term_relevance(
    counts: Vectors, is_toxic: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Score each term's association with a label, from `MIN_TERM_RELEVANCE` to 1, or 0 if unseen.

    A term scores 1 if it has a strong odds ratio and a likelihood ratio that only about one term in
    the vocabulary would reach by chance. A toxic example with no such term must owe its label to
    rarer ones, so its terms that appear in no clean example also score 1.
    """

    def log_likelihood(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
        total = np.maximum(negatives + positives, 1)
        return sum(n * np.log(np.maximum(n, 1) / total) for n in (negatives, positives))

    def count_doc_freqs(example_mask: np.ndarray) -> np.ndarray:
        term_ids = counts.terms[np.repeat(example_mask, np.diff(counts.offsets))]
        doc_freqs = np.zeros(vocab_size, np.int64)
        np.add.at(doc_freqs, term_ids, 1)
        return doc_freqs

    clean_freq = count_doc_freqs(~is_toxic)
    toxic_freq = count_doc_freqs(is_toxic)
    n_clean = (~is_toxic).sum()
    n_toxic = is_toxic.sum()
    seen = clean_freq + toxic_freq > 0
    alt_loglik = log_likelihood(clean_freq, toxic_freq) + log_likelihood(
        n_clean - clean_freq, n_toxic - toxic_freq
    )
    g_statistic = 2 * (alt_loglik - log_likelihood(n_clean, n_toxic))
    critical_value = NormalDist().inv_cdf(0.5 / max(seen.sum(), 2)) ** 2
    odds_if_absent = (n_toxic - toxic_freq + 0.5) / (n_clean - clean_freq + 0.5)
    effect_size = np.log(
        (toxic_freq + 0.5) / (clean_freq + 0.5) / odds_if_absent
    ) / math.log(MIN_ODDS_RATIO)
    relevance = np.minimum(g_statistic / critical_value, 1) * np.minimum(
        np.abs(effect_size), 1
    )
    is_toxic_term = (relevance == 1) & (effect_size > 0)
    is_toxic_term[0] = False
    toxic_term_offsets = np.searchsorted(
        np.flatnonzero(is_toxic_term[counts.terms]), counts.offsets
    )
    is_unexplained = is_toxic & (np.diff(toxic_term_offsets) == 0)
    relevance[(count_doc_freqs(is_unexplained) > 0) & (clean_freq == 0)] = 1
    return np.append(1, (np.maximum(relevance**2, MIN_TERM_RELEVANCE) * seen)[1:])


def _compute_idf(corpus: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the whole corpus."""

    def count_doc_freqs(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        doc_freqs = np.append(np.zeros(len(terms), np.int64), len(batch))
        for chunk in text_portions(batch):
            np.add.at(doc_freqs, _term_counts(chunk["text"], terms).terms, 1)
        yield {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        corpus.select("text"), count_doc_freqs, "term int, holders long"
    )
    term_ids, totals = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.bincount(term_ids.to_numpy(), totals.to_numpy(), len(terms) + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _extract_count_vectors(examples: pa.Table) -> Vectors:
    count_lists = examples["counts"]
    count_lists = (
        count_lists.chunk(0)
        if count_lists.num_chunks == 1
        else count_lists.combine_chunks()
    )
    term_ids, counts = (field.to_numpy() for field in count_lists.flatten().flatten())
    return Vectors(term_ids, counts, arrays.list_offsets(count_lists))


def _build_indexed_model(
    examples: pa.Table, terms: pa.Array, idf: np.ndarray, neighbours: int
) -> ToxicityModel:
    counts = _extract_count_vectors(examples)
    labels = examples["toxic"].to_numpy()
    pa.default_memory_pool().release_unused()
    relevance = _compute_term_relevance(counts, labels == 1, len(terms))
    codes, unique_rows = _factorize_vectors(counts)
    index = BlockMaxIndex(
        _chunked_tf_idf(counts, unique_rows, idf * relevance), len(terms)
    )
    example_counts = np.bincount(codes)
    toxic_shares = np.bincount(codes, labels) / example_counts
    ids = examples["doc_id"].to_numpy()[unique_rows]
    return ToxicityModel(
        terms, idf, relevance, index, ids, example_counts, toxic_shares, neighbours
    )


def _factorize_vectors(counts: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Apply `factorize` to whole vectors, comparing them by 128-bit hash."""
    spans = map(slice, counts.offsets, counts.offsets[1:])
    vector_bytes = (
        counts.terms[span].tobytes() + counts.weights[span].tobytes() for span in spans
    )
    return arrays.factorize(
        pa.array(map(xxhash.xxh3_128_digest, vector_bytes), pa.binary())
    )


def _chunked_tf_idf(counts: Vectors, rows: np.ndarray, idf: np.ndarray) -> Vectors:
    """Compute `tf_idf` for the given rows in chunks to limit peak memory."""
    offsets = arrays.lengths_to_offsets(np.diff(counts.offsets)[rows])
    terms = np.empty(offsets[-1], counts.terms.dtype)
    weights = np.empty(offsets[-1])
    for chunk in arrays.chunk_slices(offsets, _MAX_ENTRIES_PER_CHUNK):
        vectors = tf_idf(counts.take(rows[chunk]), idf)
        span = slice(offsets[chunk.start], offsets[chunk.stop])
        terms[span], weights[span] = vectors.terms, vectors.weights
    return Vectors(terms, weights, offsets)


def _fit_platt_scaling(
    vote_shares: np.ndarray, labels: np.ndarray, base_rate: float
) -> tuple:
    """Fit the Platt scaling intercept and slope using Newton's method.

    Two pseudo-observations keep the fit finite and increasing on small or perfectly separable
    data: a vote share of 0 with a target below the base rate, and a share of 1 with a target of 0.9.
    """
    features = np.column_stack(
        [np.ones(len(vote_shares) + 2), np.append(vote_shares, [0, 1])]
    )
    targets = np.append(labels, [base_rate / 4, 0.9])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
