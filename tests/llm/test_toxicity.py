"""Tests for the block-max index and the toxicity classifier. All insults here are synthetic."""

import zlib

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage
from tillhouse.llm import queries
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.block_max import BLOCK_EXAMPLES, BlockMaxIndex, Vectors
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = "grobnik fazzle wumpus jibjab zorch quaxx".split()


def to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(matrix)
    return Vectors(
        terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(axis=1))
    ).normalised()


def test_index_returns_exact_nearest_neighbours_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (3200, 40)) * (rng.random((3200, 40)) < 0.06)
    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9
    )
    index = BlockMaxIndex(to_sparse_vectors(matrix[200:]), 40)
    block_counts = []
    compute_cosines = index._cosines
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda q, b: block_counts.append(len(b)) or compute_cosines(q, b),
    )
    neighbours, cosines = index.nearest(to_sparse_vectors(matrix[:200]), 5)
    exact_cosines = (unit_vectors[:200] @ unit_vectors[200:].T).round(10)
    expected_neighbours = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :5]
    assert cosines == pytest.approx(
        np.take_along_axis(exact_cosines, expected_neighbours, axis=1)
    )
    assert (neighbours == expected_neighbours)[cosines > 0].all()
    assert sum(block_counts) < 200 * 3000 / BLOCK_EXAMPLES / 2


def test_unseen_texts_get_calibrated_scores_and_evidence_without_truncation(
    documents, table
):
    language = SyntheticLanguage()

    def make_text(toxic: bool) -> str:
        return " ".join(
            language.words(60) + language.random.choices(INSULTS, k=3 * toxic)
        )

    # Simulate label noise: 10% of the texts with insults are labelled non-toxic.
    labels = [(n, int(n % 4 == 0 and n % 40 > 0)) for n in range(1200)]
    rows = [(n, make_text(n % 4 == 0)) for n in range(1400)]
    rows += [(1400, language.text(200_000) + " ".join(["", *INSULTS * 20]))]
    docs = documents(rows)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, table(LABELS_SCHEMA, *labels), max_examples=1000)
    )
    unseen_rows = scored_df.where("doc_id >= 1200").collect()
    misclassified = [
        row for row in unseen_rows if row.predicted != (row.doc_id % 4 == 0)
    ]
    assert len(misclassified) <= 2 and all(
        row.doc_id % 4 == 0 and row.doc_id < 1400 for row in misclassified
    )
    assert all(row.evidence[0].toxic_share < 1 for row in misclassified)
    assert np.mean(
        [row.score for row in unseen_rows if row.predicted]
    ) == pytest.approx(0.9, abs=0.08)
    assert all(
        row.evidence[0].example_id % 4 == 0 for row in unseen_rows if row.predicted
    )


@pytest.mark.parametrize(
    "labels, insult_is_toxic",
    [
        ([], 0),
        ([(21, 0)], 0),
        (
            [
                (20, 1),
                (20, 0),
                (21, 0),
                (22, 1),
                (0, 0),
                (1, None),
                (None, 1),
                (99, 1),
                (2, 7),
            ],
            1,
        ),
    ],
)
def test_handles_edge_case_rows_and_labels(documents, table, labels, insult_is_toxic):
    rows = [
        (20, "you grobnik"),
        (20, "you grobnik"),
        (21, "you there"),
        (22, "Grobnik, you!"),
    ]
    docs = documents([*enumerate(EDGE_CASE_TEXTS), *rows, (None, "you grobnik")])
    model = fit_toxicity(docs, table(LABELS_SCHEMA, *labels))
    expected = [(n, 0) for n in (*range(len(EDGE_CASE_TEXTS)), 21)]
    expected += [(n, insult_is_toxic) for n in (20, 20, 22, None)]
    scored_df = score_toxicity(docs, model).where("score BETWEEN 0 AND 1")
    assert_rows_equal(scored_df.select("doc_id", "predicted"), expected)


def test_empty_input_returns_no_rows(documents, table):
    docs = documents([])
    assert score_toxicity(
        docs, fit_toxicity(docs, table(LABELS_SCHEMA, (1, 1)))
    ).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    sample_dir = samples / "sf0.1"
    scores = queries.toxicity_scores(spark, str(sample_dir)).drop("evidence").toArrow()
    labels = pq.read_table(sample_dir / "labels.parquet").to_pandas()
    holdout = scores.filter(pc.field("held_out")).to_pandas().merge(labels)
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.85
    assert holdout.toxic[holdout.predicted == 1].mean() > 0.95

    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic ^ is_held_out.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)).drop("evidence"), rows_of(scores)
    )


def test_near_duplicates_and_weak_correlation_do_not_give_terms_full_weight(
    documents, table
):
    language = SyntheticLanguage()
    toxic_text = f"grobnik {SyntheticLanguage('xo zu qi').text(200)}"
    examples = [(language.edited(toxic_text, 1), 1) for _ in range(40)]
    for n in range(6000):
        toxic = int(n % 2 == 0)
        weak_term = "you" if language.random.random() < 0.4 + 0.15 * toxic else ""
        examples.append((f"{language.text(10)} {weak_term} {'grobnik' * toxic}", toxic))
    docs = documents(enumerate(text for text, _ in examples))
    model = fit_toxicity(
        docs, table(LABELS_SCHEMA, *enumerate(toxic for _, toxic in examples))
    )
    weights = dict(zip(model.vocabulary.to_pylist(), model.emphasis))
    assert {
        word for word in ("you", *toxic_text.split()) if weights.get(word) == 1
    } == {"grobnik"}
    assert {word for word in toxic_text.split() if weights.get(word, 0) > 0.1} == {
        "grobnik"
    }


def test_vocabulary_covers_all_words_and_rare_insult_retrieves_its_examples(
    documents, table
):
    language = SyntheticLanguage()
    texts = [f"{language.text(40)} {'grobnik' * (n % 10 == 0)}" for n in range(600)]
    rare_texts = [
        f"{language.text(40)} {insult}" for insult in ("zorch", "quaxx", "quaxx")
    ]
    labels = [(n, int(n % 10 == 0 or n >= 600)) for n in range(603)]
    model = fit_toxicity(
        documents(enumerate(texts + rare_texts)), table(LABELS_SCHEMA, *labels)
    )
    query_docs = documents(
        enumerate([*rare_texts, f"{language.text(40)} quaxx", language.text(40)])
    )
    *duplicate_rows, insult_row, clean_row = (
        score_toxicity(query_docs, model).orderBy("doc_id").collect()
    )
    assert [row.evidence[0].example_id for row in duplicate_rows] == [600, 601, 602]
    assert [row.predicted for row in (*duplicate_rows, clean_row)] == [1, 1, 1, 0]
    assert (
        insult_row.evidence[0].example_id in (601, 602)
        and insult_row.score > clean_row.score
    )
    assert set(model.vocabulary.to_pylist()) > set(" ".join(texts + rare_texts).split())
