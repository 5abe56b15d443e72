import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage
from tillhouse.llm import mixing
from tillhouse.llm.queries import TRAINING_MIX

EXTRA_COLUMNS_DDL = "source string"


def count_words(text) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


@pytest.fixture
def rows():
    language = SyntheticLanguage()
    sources = ["hot"] * 12 + [None, "", "Z", "é", "😀", "￿", *"abcdefghijklm"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\x0bb\x1cc",
        *(language.text(n % 90) for n in range(900)),
    ]
    base_rows = [
        (n, text, language.random.choice(sources)) for n, text in enumerate(texts)
    ]
    edge_cases = [
        (None, "no id", "hot"),
        (-1, "", "wordless"),
        (-2, "many words " * 30_000, "long"),
    ]
    return base_rows + base_rows[20:30] + edge_cases


def test_plan_meets_each_source_target(documents, rows, slicing, monkeypatch):
    monkeypatch.setattr(mixing, "RANGES_PER_TASK", 1)
    plan = mixing.plan_mix(documents(rows, EXTRA_COLUMNS_DDL), TRAINING_MIX).collect()
    assert_rows_equal(
        [(r.doc_id, r.size) for r in plan],
        [(n, count_words(text)) for n, text, _ in rows],
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    for source, target in reference_source_targets(sizes).items():
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (r.offset, r.size)
        )
        assert {(r.source_size, r.target) for r in source_rows} == {
            (sizes[source], source_rows[0].target)
        }
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in source_rows) - target) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in source_rows)
        assert sum(r.taken % r.size > 0 for r in source_rows if r.size) <= 1
        assert [r.offset for r in source_rows] == [
            0,
            *(r.offset + r.size for r in source_rows[:-1]),
        ]


def test_mixed_documents_match_plan_regardless_of_partitioning(documents, rows):
    docs = documents(rows, EXTRA_COLUMNS_DDL)
    plan_df = (
        mixing.plan_mix(docs, TRAINING_MIX)
        .where("taken > 0")
        .groupBy("doc_id")
        .sum("taken")
    )
    input_df = docs.repartition(5).selectExpr("*", "length(text) AS n_chars")
    mixed_df = mixing.mix_documents(input_df, TRAINING_MIX)
    assert mixed_df.dtypes == input_df.dtypes
    texts = {n: text for n, text, _ in rows}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.doc_id] += count_words(row.text)
    assert_rows_equal(word_counts.items(), rows_of(plan_df))


def test_more_partitions_split_skewed_source_without_changing_plan(
    documents, rows, configure, slicing
):
    docs = documents(rows, EXTRA_COLUMNS_DDL)
    plans = []
    max_range_sizes = []
    for num_partitions in ("2", "128"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        plans.append(rows_of(mixing.plan_mix(docs, TRAINING_MIX)))
        range_sizes_df = (
            mixing._with_sizes_and_ranges(docs, TRAINING_MIX).groupBy("stretch").count()
        )
        max_range_sizes.append(range_sizes_df.groupBy().max().first()[0])
    assert_rows_equal(*plans)
    assert max_range_sizes[1] < max_range_sizes[0]


def test_named_weights_with_excess_budget_are_capped_at_max_epochs(documents):
    docs = documents(
        [(1, "a b", "x"), (2, "a b c", None), (3, "a", "unlisted")], EXTRA_COLUMNS_DDL
    )
    config = mixing.MixConfig(
        mixing.weights_by_name({"x": 1, None: 3}), budget=10, max_epochs=3
    )
    assert_rows_equal(
        mixing.plan_mix(docs, config).select("doc_id", "taken"),
        [(1, 6), (2, 9), (3, 0)],
    )


def test_input_without_words_returns_empty_mix(documents):
    assert mixing.plan_mix(documents([], EXTRA_COLUMNS_DDL), TRAINING_MIX).isEmpty()
    assert mixing.mix_documents(
        documents([(1, None, None)], EXTRA_COLUMNS_DDL), TRAINING_MIX
    ).isEmpty()
