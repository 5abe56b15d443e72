import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage, words_of
from tillhouse.llm import bloom
from tillhouse.llm.alignment import align
from tillhouse.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_smith_waterman(query, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for query_word in query:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if query_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_score_and_span_agree_with_reference():
    rng = np.random.default_rng(0)
    queries = [rng.integers(0, 5, rng.integers(1, 20)) for _ in range(300)]
    passages = [rng.integers(0, 5, rng.integers(0, 40)) for _ in range(300)]
    for query, passage, (score, start, end) in zip(
        queries, passages, align(queries, passages)
    ):
        assert score == reference_smith_waterman(query, passage)
        assert score == reference_smith_waterman(query, passage[start:end])


@pytest.mark.parametrize(
    "size", [bloom.MAX_FILTER_BYTES, 8], ids=["roomy filter", "full filter"]
)
def test_seeded_search_matches_brute_force_alignment(
    documents, table, monkeypatch, size
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", size)
    language = SyntheticLanguage()
    items = [language.words(n) for n in (15, 24, 40, 60)]

    def generate_variants(words):
        yield words
        yield [word.upper() + "," for word in words]
        yield ["changed" if n % 5 == 4 else word for n, word in enumerate(words)]
        yield [word for n, word in enumerate(words) if n % 6 != 5]
        yield [
            f"{word} and more" if n % 5 == 4 else word for n, word in enumerate(words)
        ]
        yield words[len(words) // 2 :] + words[: len(words) // 2]
        yield words[2:8]
        yield sorted(words)

    texts = [
        f"{language.text(20)} {' '.join(variant)} {language.text(20)}"
        for item in items
        for variant in generate_variants(item)
    ]
    texts += [language.text(80) for _ in range(40)] + [
        f"{n} {texts[2]}" for n in range(40)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            raw_score = reference_smith_waterman(item, words_of(text))
            if raw_score >= ContaminationConfig().points_needed(len(item)):
                expected.append((doc_id, item_id, raw_score / (2 * len(item))))
    assert len(expected) == 4 * 6 + 40
    benchmark = table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    result = find_contamination(documents(enumerate(texts)), benchmark)
    matches = result.selectExpr("doc_id", "inline(matches)")
    assert_rows_equal(matches.select("doc_id", "item_id", "score"), expected)


def test_handles_edge_cases_and_long_texts_in_documents_and_benchmark(documents, table):
    language = SyntheticLanguage()
    item = language.text(30)
    long_item = language.words(5000)
    template = language.text(14)
    questions = [(100 + n, f"{template} {language.text(20)}") for n in range(30)]
    edge_case_items = [
        (None, text) for text in EDGE_CASE_TEXTS if len(words_of(text)) < 3
    ]
    benchmark = table(
        BENCHMARK_SCHEMA,
        (1, item),
        (1, item),
        (None, " ".join(long_item)),
        *questions,
        *edge_case_items,
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, f"{template} of no question"),
        (51, "clean"),
    ]
    contaminated_rows = [(51, item), (51, item), (None, f"{'filler ' * 200_000}{item}")]
    docs = documents([*clean_rows, *contaminated_rows, (52, " ".join(long_item[-64:]))])
    result = find_contamination(docs, benchmark)
    assert_rows_equal(
        result.where("NOT contaminated"), [(n, False, 0.0, []) for n, _ in clean_rows]
    )
    expected = [(51, 1, 1.0, 0, 30)] * 2
    expected += [(None, 1, 1.0, 200_000, 200_030), (52, None, 0.25, 0, 64)]
    assert_rows_equal(result.selectExpr("doc_id", "inline(matches)"), expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert_rows_equal(clean_docs.select("doc_id", "text"), clean_rows)


def test_handles_empty_documents_or_benchmark(documents, table):
    assert find_contamination(
        documents([]), table(BENCHMARK_SCHEMA, (1, "a b c"))
    ).isEmpty()
    assert_rows_equal(
        find_contamination(documents([(1, "a b c")]), table(BENCHMARK_SCHEMA)),
        [(1, False, 0.0, [])],
    )


def test_detects_edited_copies_among_many_exact_copies(documents, table):
    # Each synthetic item has one copy with every fifth word replaced, at a different offset.
    items = [[f"item{offset}word{n}" for n in range(40)] for offset in range(5)]
    copies = [
        (
            offset,
            ["changed" if n % 5 == offset else word for n, word in enumerate(item)],
        )
        for offset, item in enumerate(items)
    ]
    copies += [*enumerate(items)] * 100
    docs = documents(enumerate(" ".join(words) for _, words in copies))
    result = find_contamination(
        docs, table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    )
    expected = [
        (doc_id, item_id, reference_smith_waterman(items[item_id], words) / 80)
        for doc_id, (item_id, words) in enumerate(copies)
    ]
    matches = result.selectExpr("doc_id", "inline(matches)")
    assert_rows_equal(matches.select("doc_id", "item_id", "score"), expected)


def test_shared_text_matches_all_items_unless_only_a_template(documents, table):
    # Synthetic items: numeric variants of one problem, and questions sharing a template prefix.
    problem = [f"problem{n}" for n in range(39)]
    template = [f"template{n}" for n in range(16)]
    variant_ids = range(ContaminationConfig().rare_items + 1)
    items = [[*problem[:20], str(i), *problem[20:]] for i in variant_ids]
    items += [
        [*template, *(f"question{i}word{n}" for n in range(24))] for i in variant_ids
    ]
    reworded = [
        "changed" if n > 15 and n % 3 == 1 else word for n, word in enumerate(items[-1])
    ]
    texts = [[*problem[:20], "999", *problem[20:]], problem, reworded, template]
    pairs = [(doc_id, item_id) for doc_id in (0, 1) for item_id in variant_ids] + [
        (2, len(items) - 1)
    ]
    docs = documents(enumerate(map(" ".join, texts)))
    result = find_contamination(
        docs, table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    )
    matches = result.selectExpr("doc_id", "inline(matches)")
    expected = [
        (d, i, reference_smith_waterman(items[i], texts[d]) / 80) for d, i in pairs
    ]
    assert_rows_equal(matches.select("doc_id", "item_id", "score"), expected)
