"""Language identification using per-language character n-gram models and cross-entropy.

N-grams are counted over all labelled documents. The documents are also split into two halves by
text checksum, with separate models trained on each, so any text can be scored out of sample. The
held-out scores of all labelled texts calibrate the mapping from cross-entropy margin to confidence.
Held-out scores also decide whether a text is rejected as an outlier that matches no known language.
This prevents a mislabelled document from being accepted because of its own training data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tillhouse.llm.arrays import factorize, list_array, struct_array
from tillhouse.llm.corpus import ROW_KEY, documents, restore_input_rows
from tillhouse.llm.kneser_ney import (
    CharacterGrams,
    CharacterModel,
    compute_discounted_probabilities,
)
from tillhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    per_text,
    text_portions,
    workspace,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import group_ordered, row_number
from tillhouse.runtime.scratch import materialize

UNDETERMINED = "und"
# Outlier rejection is disabled for languages with fewer calibration texts than this.
MIN_CALIBRATION_TEXTS = 10

_HALF, _BOTH_HALVES = "int(text_crc % 2)", 2
# Replaces the predicted character to form a key for all n-grams with the same context.
_WILDCARD = "?"
_COUNTS_SCHEMA = "lang string, half int, gram string, frequency long"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_TEMPERATURES = np.geomspace(0.5, 50, 41)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models for the full data and both `halves`, plus their calibration.

    An unseen text's cross-entropy varies around its language's median, `usual`, with variance
    `spread[0] + spread[1] / length`. Texts with a z-score above `tolerance` are rejected.

    If the models are too large to broadcast, their rarer n-grams are in the `overflow` table.
    """

    order: int
    languages: list[str]
    models: list[CharacterModel]
    halves: list[list[CharacterModel]]
    usual: np.ndarray
    spread: tuple[float, float] = (1.0, 0.0)
    tolerance: float = math.inf
    temperature: float = 1.0
    overflow: DataFrame | None = None

    def as_new(self, ngrams: CharacterGrams, half: pa.Array) -> np.ndarray:
        """Return each text's held-out cross-entropies, using the models of the opposite half."""
        first_entropies, second_entropies = map(ngrams.cross_entropies, self.halves)
        return np.where(
            half.to_numpy()[:, None] == 0, second_entropies, first_entropies
        )

    def surprise(
        self, entropies: np.ndarray, language: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the z-score of each cross-entropy relative to its language's median."""
        return (entropies - self.usual[language]) / np.sqrt(
            self.spread[0] + self.spread[1] / lengths
        )


def fit_language_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 500_000,
) -> LanguageIdentifier:
    """Train a language identifier on the `text` of all documents with a non-null `lang`.

    `false_rejection_rate` is the approximate fraction of texts in the trained languages that will
    be rejected. For each model set, the top `max_ngrams` n-grams by relative frequency within their
    language are broadcast. The rest are joined to the texts that need them, so `max_ngrams` does
    not affect results. Calibration is fitted on every distinct labelled text.
    """
    corpus = (
        documents(labelled_docs, col("lang").cast("string").alias("lang"))
        .where("lang IS NOT NULL")
        .withColumn("half", expr(_HALF))
    )
    count_ngrams = partial(_count_ngrams, order=order)
    model_keys = ["half", "lang"]
    with workspace(labelled_docs.sparkSession) as persist:
        counts = materialize(
            map_batches(
                corpus.select("lang", "half", "text"), count_ngrams, _COUNTS_SCHEMA
            )
            .withColumn("half", explode(array("half", lit(_BOTH_HALVES))))
            .groupBy(*model_keys, "gram")
            .agg(F.sum("frequency").alias("frequency"))
        )
        totals = counts.groupBy(*model_keys).agg(F.sum("frequency").alias("size"))
        trained_keys = {(row.half, row.lang) for row in totals.collect()}
        languages = sorted({language for _, language in trained_keys})
        probs = lookup_join(
            compute_discounted_probabilities(counts, model_keys), totals, model_keys
        )
        probs = materialize(probs.withColumn("rarity", -col("frequency") / col("size")))
        model_sets, overflow_dfs = [], []
        for half in range(_BOTH_HALVES + 1):
            # A language missing from this half has too few documents to hold any out, so use all.
            is_missing = col("lang").isin(
                [lang for lang in languages if (half, lang) not in trained_keys]
            )
            half_probs = probs.where(
                col("half") == when(is_missing, _BOTH_HALVES).otherwise(half)
            )
            top_ngrams, rare_ngrams = _split_top_ngrams(
                half_probs.withColumn("half", lit(half)), max_ngrams
            )
            model_sets.append(_build_models(top_ngrams, languages))
            overflow_dfs += [] if rare_ngrams is None else [rare_ngrams]
        overflow = (
            persist(_build_ngram_table(reduce(DataFrame.union, overflow_dfs)))
            if overflow_dfs
            else None
        )
    *half_models, full_models = model_sets
    medians = np.full(len(languages), math.inf)
    identifier = LanguageIdentifier(
        order, languages, full_models, half_models, medians, overflow=overflow
    )
    if not languages:
        return identifier
    with workspace(labelled_docs.sparkSession):
        return _calibrate(
            identifier,
            materialize(_score_held_out(corpus, identifier)),
            false_rejection_rate,
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `cross_entropy` and `rejected` for each row of `docs`.

    `lang_pred` is the trained language with the lowest cross-entropy, in bits per character over
    the whole text, with ties broken by name. `score` is its posterior probability among the trained
    languages. A text is `rejected` if its cross-entropy is too high even for that language.

    A text that is null or has no letters is labelled `und` with score 0 and rejected. If no
    languages were trained, every text is `und`, but only null or letterless texts are rejected.
    Each prediction depends only on the row's text.
    """
    return _with_prediction(docs, identifier).select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows of `docs` that `identify_languages` does not reject."""
    return restore_input_rows(
        _with_prediction(docs, identifier).where("NOT verdict.rejected")
    )


def _with_prediction(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    return _apply_identifier(
        documents(docs), identifier, _predict_languages, "verdict", _PREDICTION_SCHEMA
    )


def _apply_identifier(
    corpus: DataFrame,
    identifier: LanguageIdentifier,
    func: Callable,
    output_col: str,
    return_type: str,
) -> DataFrame:
    """Add `output_col` as `func(texts, half, identifier)`, merging in required overflow n-grams."""
    broadcast_identifier = corpus.sparkSession.sparkContext.broadcast(
        replace(identifier, overflow=None)
    )

    def apply(texts: pa.Array, half: pa.Array, *overflow: pa.Array) -> pa.Array:
        return func(
            texts, half, reduce(_merge_overflow, overflow, broadcast_identifier.value)
        )

    if identifier.overflow is None:
        return corpus.withColumn(
            output_col, per_text(apply, return_type, "text", expr(_HALF))
        )
    joined = corpus.join(_lookup_overflow_ngrams(corpus, identifier), ROW_KEY, "left")
    result = per_text(apply, return_type, "text", expr(_HALF), "overflow")
    return joined.withColumn(output_col, result).drop("overflow")


def _lookup_overflow_ngrams(
    corpus: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Look up overflow entries for each text's n-grams, lower-order n-grams and contexts."""
    order = identifier.order
    full_ngrams = per_text(
        lambda t: CharacterGrams.of(t, order).per_text(), "array<string>", "text"
    )
    key_exprs = [
        f"left(gram, {n + 1}), '{_WILDCARD}' || substring(gram, 2, {n})"
        for n in range(order)
    ]
    lookup_keys = (
        corpus.select(*ROW_KEY, explode(full_ngrams).alias("gram"))
        .selectExpr(*ROW_KEY, f"explode(array({', '.join(key_exprs)})) AS gram")
        .distinct()
    )
    matches = lookup_join(lookup_keys, identifier.overflow, "gram", "inner").groupBy(
        *ROW_KEY
    )
    return matches.agg(
        expr("collect_list(struct(half, lang, gram, share)) AS overflow")
    )


def _merge_overflow(
    identifier: LanguageIdentifier, overflow: pa.Array
) -> LanguageIdentifier:
    """Return a copy of the identifier with these lists of overflow entries added to its models."""
    entries = pa.Table.from_struct_array(overflow.flatten())
    entries = entries.group_by(entries.column_names, use_threads=False).aggregate([])
    is_context = pc.starts_with(pc.field("gram"), _WILDCARD)
    model_sets = []
    for half, models in enumerate([*identifier.halves, identifier.models]):
        half_entries = entries.filter(pc.field("half") == half)
        ngram_models = _build_models(
            half_entries.filter(~is_context), identifier.languages
        )
        context_models = _build_models(
            half_entries.filter(is_context), identifier.languages
        )
        parts = zip(models, ngram_models, context_models)
        model_sets.append(
            [
                CharacterModel(m.shares + g.shares, m.spent + c.spent)
                for m, g, c in parts
            ]
        )
    return replace(
        identifier, halves=model_sets[:_BOTH_HALVES], models=model_sets[_BOTH_HALVES]
    )


def _predict_languages(
    texts: pa.Array, half: pa.Array, identifier: LanguageIdentifier
) -> pa.Array:
    has_no_letters = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    best_lang = np.zeros(len(texts), np.int64)
    score = np.zeros(len(texts))
    min_entropy = np.zeros(len(texts))
    rejected = has_no_letters
    if identifier.languages:
        ngrams = CharacterGrams.of(texts, identifier.order)
        entropies = ngrams.cross_entropies(identifier.models)
        best_lang = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        score = _compute_posteriors(
            entropies, ngrams.lengths, identifier.temperature
        ).max(axis=1)
        held_out = identifier.as_new(ngrams, half)[np.arange(len(texts)), best_lang]
        rejected = has_no_letters | (
            identifier.surprise(held_out, best_lang, ngrams.lengths)
            > identifier.tolerance
        )
    is_undetermined = has_no_letters | (not identifier.languages)
    labels = pa.array([UNDETERMINED, *identifier.languages])
    return struct_array(
        lang_pred=labels.take(np.where(is_undetermined, 0, best_lang + 1)),
        score=np.where(is_undetermined, 0, score),
        cross_entropy=pa.array(min_entropy, mask=is_undetermined),
        rejected=rejected,
    )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute posteriors, scaling margins by sqrt(length) since characters are not independent."""
    margins = (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(lengths)[
        :, None
    ]
    odds = np.exp2(-margins / temperature)
    return odds / odds.sum(axis=1, keepdims=True)


def _count_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[ColumnBatch]:
    model_ids = 2 * factorize(batch["lang"])[0] + batch["half"].to_numpy()
    for model_id in np.unique(model_ids):
        for chunk in text_portions(batch.filter(model_ids == model_id)):
            ngrams, counts = CharacterGrams.of(chunk["text"], order).counts()
            labels = {
                name: pa.repeat(chunk[name][0], len(ngrams))
                for name in ("lang", "half")
            }
            yield {**labels, "gram": ngrams, "frequency": counts}


def _split_top_ngrams(
    probs: DataFrame, limit: int
) -> tuple[pa.Table, DataFrame | None]:
    """Return the top `limit` n-grams by relative frequency, and the remainder (None if empty)."""
    order = ["rarity", "gram", "lang"]
    top_ngrams = (
        probs.orderBy(*order).limit(limit + 1).select(*order, "share").toArrow()
    )
    if len(top_ngrams) <= limit:
        return top_ngrams, None
    cutoff = struct(
        *(lit(top_ngrams[name][limit].as_py()).alias(name) for name in order)
    )
    return top_ngrams[:limit], probs.where(struct(*order) >= cutoff)


def _build_ngram_table(probs: DataFrame) -> DataFrame:
    """Build a lookup table of each n-gram's `share`, with context totals keyed by `_WILDCARD`."""
    lookup_keys = expr(f"explode(array(gram, '{_WILDCARD}' || substring(gram, 2)))")
    grouped = probs.withColumn("gram", lookup_keys).groupBy("half", "lang", "gram")
    return grouped.agg(F.sum("share").alias("share"))


def _build_models(probs: pa.Table, languages: list[str]) -> list[CharacterModel]:
    tables = (probs.filter(pc.field("lang") == language) for language in languages)
    return [
        CharacterModel.of(table["gram"].to_pylist(), table["share"].to_numpy())
        for table in tables
    ]


def _score_held_out(corpus: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each distinct text's `label`, `length` and held-out cross-entropies (`bits`)."""

    def score_batch(
        texts: pa.Array, half: pa.Array, batch_identifier: LanguageIdentifier
    ) -> pa.Array:
        ngrams = CharacterGrams.of(texts, batch_identifier.order)
        entropies = batch_identifier.as_new(ngrams, half)
        offsets = np.arange(len(entropies) + 1) * entropies.shape[1]
        return struct_array(
            bits=list_array(entropies.ravel(), offsets), length=ngrams.lengths
        )

    label = array_position(lit(identifier.languages), col("lang")) - 1
    return (
        _apply_identifier(
            corpus,
            identifier,
            score_batch,
            "measured",
            "bits array<double>, length long",
        )
        .select(label.cast("int").alias("label"), "text_crc", inline(array("measured")))
        .where("label >= 0 AND length > 1")
        .distinct()
        .drop("text_crc")
    )


def _calibrate(
    identifier: LanguageIdentifier, texts: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    # Texts whose prediction disagrees with their label would inflate the rejection threshold.
    is_correct = expr("array_position(bits, array_min(bits)) - 1 = label")
    counts = texts.groupBy("label").agg(F.count("*"), count_if(is_correct)).collect()
    total = sum(count for _, count, _ in counts)
    if total < MIN_CALIBRATION_TEXTS:
        return identifier
    identifier = replace(identifier, temperature=_fit_temperature(texts, total))

    sizes = {
        label: n_correct
        for label, _, n_correct in sorted(counts)
        if n_correct >= MIN_CALIBRATION_TEXTS
    }
    if not sizes:
        return identifier
    samples = texts.where(is_correct & col("label").isin(*sizes))
    count = sum(sizes.values())
    entropy = expr("bits[label]")
    medians = identifier.usual.copy()
    for label, median in _compute_group_medians(
        _rank_within_group(samples, entropy, col("label")), sizes
    ).items():
        medians[label] = median
    residual = entropy - lit(medians.tolist())[col("label")]
    (median_abs_deviation,) = _compute_group_medians(
        _rank_within_group(samples, F.abs(residual)), {0: count}
    ).values()
    # The standard deviation of bits per character is roughly its mean. Between-text variance adds to it.
    char_variance = (
        float(np.average(medians[list(sizes)], weights=list(sizes.values()))) ** 2
    )
    between_text_variance = (median_abs_deviation / NormalDist().inv_cdf(0.75)) ** 2
    variances = (max(between_text_variance, char_variance / 100), char_variance)
    z_scores = _rank_within_group(
        samples, residual / sqrt(variances[0] + variances[1] / col("length"))
    )
    threshold = _fit_rejection_threshold(z_scores, count, false_rejection_rate)
    return replace(identifier, usual=medians, spread=variances, tolerance=threshold)


def _fit_temperature(texts: DataFrame, n_texts: int) -> float:
    """Grid-search the temperature that minimizes the negative log-likelihood of the labels."""

    def compute_losses(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        entropies = pc.list_flatten(batch["bits"]).to_numpy().reshape(len(batch), -1)
        lengths = batch["length"].to_numpy()
        label_index = (np.arange(len(batch)), batch["label"].to_numpy())
        label_probs = np.array(
            [
                _compute_posteriors(entropies, lengths, t)[label_index]
                for t in _TEMPERATURES
            ]
        )
        loss = -np.log(np.maximum(label_probs, 1 / n_texts**2)).sum(axis=1)
        yield {"temperature": _TEMPERATURES, "loss": loss}

    batch_losses = map_batches(texts, compute_losses, "temperature double, loss double")
    totals = batch_losses.groupBy("temperature").agg(F.sum("loss")).collect()
    return min((loss, temperature) for temperature, loss in totals)[1]


def _rank_within_group(
    texts: DataFrame, value: Column, group: Column | int = 0
) -> DataFrame:
    """Return each text's `value` and its 1-based row number (`place`) within its `group`."""
    values = texts.select(lit(group).alias("group"), value.alias("value"))
    return group_ordered(values, ["group"], ["value"]).add(place=row_number()).rows()


def _compute_group_medians(
    ranked: DataFrame, sizes: dict[int, int]
) -> dict[int, float]:
    """Compute exact group medians from `_rank_within_group` output and the group `sizes`."""
    size = lit([sizes.get(group, 0) for group in range(max(sizes) + 1)])[col("group")]
    middle_rows = ranked.where(col("place").between(size / 2, size / 2 + 1))
    return dict(middle_rows.groupBy("group").agg(avg("value")).collect())


def _fit_rejection_threshold(z_scores: DataFrame, n_texts: int, rate: float) -> float:
    """Estimate the z-score that a text in a known language exceeds with probability `rate`.

    The labelled texts with the highest z-scores are the very outliers that should be rejected, so
    the quantile is measured at least 1% from the top and extrapolated with an exponential tail.
    """
    tail_size = max(math.ceil(n_texts * max(rate, 0.01)), 2)
    ((quantile,),) = (
        z_scores.where(col("place") == n_texts - tail_size).select("value").collect()
    )
    extrapolated = quantile * math.log(rate, (tail_size + 1) / (n_texts + 1))
    return max(extrapolated, NormalDist().inv_cdf(1 - rate))
