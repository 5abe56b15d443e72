import math
import sys
import zlib
from collections import Counter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage, words_of
from tillhouse.llm import queries
from tillhouse.llm.kneser_ney import CharacterGrams
from tillhouse.llm.language_id import (
    drop_rejected,
    fit_language_identifier,
    identify_languages,
)

EXTRA_COLUMNS_DDL = "lang string"
SYLLABLES = {
    "north": "ka lo mi ne su ta ri vo en ash",
    "south": "ka la mo ni sé te ra vu on esh",
    "east": "ка ло ми не су та ри во",
}
UNKNOWN_LANGUAGE_SYLLABLES = "ik ol am ut sho nkt hv aa mle"


def reference_kneser_ney(training_text: str, text: str, order: int = 4) -> float:
    """Compute cross-entropy in bits per character directly from the Kneser-Ney definition."""

    def extract_ngrams(sample):
        padded = [f" {word} " for word in words_of(sample, "LM")]
        return [
            w[max(end - order, 0) : end] for w in padded for end in range(2, len(w) + 1)
        ]

    counts = Counter(extract_ngrams(training_text))
    for length in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == length])

    def compute_probability(ngram):
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        backoff_prob = compute_probability(ngram[1:])
        if not context_counts:
            return backoff_prob
        return (
            max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    return np.mean(
        [-math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropies_match_reference(documents):
    training = {
        name: SyntheticLanguage(syllables).text(300)
        for name, syllables in SYLLABLES.items()
    }
    identifier = fit_language_identifier(
        documents([(1, t, n) for n, t in training.items()], EXTRA_COLUMNS_DDL)
    )
    texts = [
        "Kalo, mine 42 SUTA!",
        "a",
        "кало 中文",
        SyntheticLanguage(UNKNOWN_LANGUAGE_SYLLABLES).text(20),
    ]
    entropies = CharacterGrams.of(pa.array(texts), order=4).cross_entropies(
        identifier.models
    )
    expected = [
        [reference_kneser_ney(training[n], t) for n in identifier.languages]
        for t in texts
    ]
    assert entropies == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_ngrams", [1_000_000, 900])
def test_classifies_unseen_texts_and_rejects_unknown_language(documents, max_ngrams):
    languages = {
        name: SyntheticLanguage(syllables) for name, syllables in SYLLABLES.items()
    }
    labelled = [
        (n, lang.text(20 + n), name)
        for name, lang in languages.items()
        for n in range(200)
    ]
    identifier = fit_language_identifier(
        documents(labelled, EXTRA_COLUMNS_DDL), max_ngrams=max_ngrams
    )
    assert sum(len(model.shares.keys) for model in identifier.models) <= max_ngrams
    unseen = [
        (name, lang.text(n))
        for name, lang in languages.items()
        for n in (*range(8, 60), 200_000)
    ]
    unseen += [
        (None, SyntheticLanguage(UNKNOWN_LANGUAGE_SYLLABLES, seed).text(40))
        for seed in range(10)
    ]
    for row in identify_languages(
        documents(enumerate(t for _, t in unseen)), identifier
    ).collect():
        name = unseen[row.doc_id][0]
        assert row.rejected == (name is None)
        assert name is None or (row.lang_pred == name and 0.9 < row.score <= 1)


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    documents,
):
    rows = [(None, text, None) for text in (*EDGE_CASE_TEXTS, "́")]
    docs = documents(
        [*rows, (1, "same", "b"), (1, "same", "a"), (2, "42", "c")], EXTRA_COLUMNS_DDL
    )
    identifier = fit_language_identifier(docs)
    result = identify_languages(docs, identifier).select(
        "lang_pred", "score", "rejected"
    )
    assert_rows_equal(result, [("und", 0.0, True)] * 9 + [("a", 0.5, False)] * 4)
    accepted_docs = drop_rejected(docs, identifier)
    assert (accepted_docs.dtypes, accepted_docs.count()) == (docs.dtypes, 4)


def test_no_labels_predicts_undetermined_and_keeps_texts_with_letters(documents):
    identifier = fit_language_identifier(documents([], EXTRA_COLUMNS_DDL))
    result = identify_languages(documents([(1, "words"), (2, None)]), identifier)
    assert_rows_equal(
        result, [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)]
    )
    assert identify_languages(documents([]), identifier).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, samples):
    folder = str(samples / "sf0.01")
    docs = queries.read_table(spark, folder, "documents")
    held_out = queries.language_id(spark, folder).where("held_out").join(docs, "doc_id")
    metrics = (
        avg(expr(f"int({condition})")) for condition in ("lang = lang_pred", "rejected")
    )
    accuracy, rejection_rate = held_out.agg(*metrics).first()
    assert accuracy > 0.98 and rejection_rate < 0.02


def test_predictions_are_independent_of_ngram_broadcast_limit(documents):
    languages = {
        name: SyntheticLanguage(syllables) for name, syllables in SYLLABLES.items()
    }
    rows = [
        (lang.text(20 + n), name) for name, lang in languages.items() for n in range(30)
    ]
    rows += [
        ("中文 文字", "small"),
        *(
            (text, None)
            for text in (
                *EDGE_CASE_TEXTS,
                UNKNOWN_LANGUAGE_SYLLABLES,
                UNKNOWN_LANGUAGE_SYLLABLES,
            )
        ),
    ]
    docs = documents([(n, *row) for n, row in enumerate(rows)], EXTRA_COLUMNS_DDL)
    full_model = fit_language_identifier(docs)
    capped_model = fit_language_identifier(docs, max_ngrams=20)
    expected, actual = (
        sorted(identify_languages(docs, model).collect())
        for model in (full_model, capped_model)
    )
    assert [*map(tuple, actual)] == [pytest.approx(tuple(row)) for row in expected]


def test_thresholds_are_calibrated_on_all_labelled_texts(documents):
    north = SyntheticLanguage(SYLLABLES["north"])
    east = SyntheticLanguage(SYLLABLES["east"])
    rare, common = {east.text(9) for _ in range(10)}, {
        north.text(6) for _ in range(30_000)
    }
    common |= {f"{north.text(6)} {chr(0x4E00 + n) * 4}" for n in range(500)}
    rows = [
        *((0, text, "east") for text in rare),
        *((1, text, "north") for text in common),
    ]
    identifier = fit_language_identifier(documents(rows, EXTRA_COLUMNS_DDL))

    labels, texts, _ = map(np.array, zip(*rows))
    ngrams = CharacterGrams.of(pa.array(texts.tolist()), identifier.order)
    folds = pa.array([zlib.crc32(text.encode()) % 2 for text in texts])
    entropies = identifier.as_new(ngrams, folds)[np.arange(len(rows)), labels]
    medians = np.array(
        [np.median(entropies[labels == language]) for language in (0, 1)]
    )
    assert identifier.usual == pytest.approx(medians, rel=1e-9)
    char_variance = np.mean(medians[labels]) ** 2
    text_variance = (
        np.median(abs(entropies - medians[labels])) / NormalDist().inv_cdf(0.75)
    ) ** 2
    variances = (max(text_variance, char_variance / 100), char_variance)
    assert identifier.spread == pytest.approx(variances, rel=1e-9)
    tail_count = math.ceil(len(rows) * 0.01) + 1
    tail_cutoff = np.sort(identifier.surprise(entropies, labels, ngrams.lengths))[
        -tail_count
    ]
    assert identifier.tolerance == pytest.approx(
        tail_cutoff * math.log(0.001, tail_count / (len(rows) + 1))
    )
