import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    compute_expected_clusters,
    words_of,
)
from tillhouse.llm import jaccard_join as join
from tillhouse.llm.words import split_words

RESULT_COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def brute_force_jaccard_join(rows):
    ids, texts = zip(*rows)
    words = list(map(words_of, texts))
    shingles = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words]

    def is_near_duplicate(i, j):
        if not words[i] or not words[j]:
            return bool(texts[i]) and texts[i] == texts[j]
        return 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j])

    return compute_expected_clusters(ids, is_near_duplicate)


@pytest.fixture
def depths(monkeypatch):
    """Capture the prefix lengths probed by the LSH forest search."""
    probed, original = [], join._members
    monkeypatch.setattr(
        join, "_members", lambda *args: probed.append(args[2]) or original(*args)
    )
    return probed


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ9 .\n_éÉß中😀́ @[`{"), min_size=1))
def test_split_words_matches_python_reference(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    bounds = zip(words.offsets, words.offsets[1:])
    assert [decoded[start:stop] for start, stop in bounds] == list(map(words_of, texts))


def test_links_match_brute_force_near_threshold_and_in_large_clusters(
    documents, depths, small_batches
):
    language = SyntheticLanguage()
    originals = [language.text(language.random.randint(40, 150)) for _ in range(40)]
    texts = originals + [
        language.edited(text, n) for text in originals for n in (1, 2, 3)
    ]
    frequent_text = language.text(120)
    shared_prefix = language.text(60)
    texts += [language.edited(frequent_text, 1) for _ in range(60)] + [
        frequent_text.upper()
    ] * 30
    texts += [f"{shared_prefix} {language.text(n)}" for n in range(40)]
    pair_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *pair_at_threshold,
        "Too short.",
        "too SHORT",
    ]
    language.random.shuffle(texts)
    rows = list(enumerate(texts))
    result = join.jaccard_join(documents(rows), join.LSHForestConfig(block_texts=16))
    assert_rows_equal(result.select(*RESULT_COLUMNS), brute_force_jaccard_join(rows))
    assert depths[0] == join.MAX_DEPTH > depths[-1]


def test_finds_close_duplicates_at_max_depth_without_truncating_long_texts(
    documents, depths
):
    language = SyntheticLanguage()
    originals = [language.text(300) for _ in range(40)] + [language.text(200_000)]
    shared_prefix_text = originals[-1][:600_000] + language.text(100_000)
    texts = [
        *originals,
        *(language.edited(text, 1) for text in originals),
        shared_prefix_text,
    ]
    expected = [(n, 1, n % 41, n < 41) for n in range(82)] + [(82, 0, 82, True)]
    assert_rows_equal(
        join.jaccard_join(documents(enumerate(texts))).select(*RESULT_COLUMNS), expected
    )
    assert depths == [join.MAX_DEPTH]


def test_keeps_one_row_per_cluster_and_preserves_columns(documents):
    rows = [
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (2, "same"),
        (2, "other"),
        (None, "alone"),
    ]
    docs = documents([*rows, (3, None)])
    deduped = join.drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [(1, "same"), (2, "other"), (None, "alone"), (3, None)]
    assert_rows_equal(
        deduped.select("doc_id", "text", "kept"), [(*row, "kept") for row in expected]
    )


def test_empty_input_returns_no_rows(documents):
    assert join.jaccard_join(documents([])).isEmpty()


def test_config_rejects_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="2 trees"):
        join.LSHForestConfig(trees=2)
