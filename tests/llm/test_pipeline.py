import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.texts import SyntheticLanguage
from tillhouse.llm.queries import TRAINING_TOKENIZER
from tillhouse.llm.tasks import SHUFFLE_CLEANUP_SETTING

EXTRA_COLUMNS_DDL = "lang string, source string, n_chars long"


@pytest.fixture
def corpus(documents, table, tmp_path):
    """Return a function that writes documents and benchmark items as Parquet to a directory."""

    def write_corpus(rows, benchmark_items) -> str:
        documents(rows, EXTRA_COLUMNS_DDL).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table("item_id long, text string", *benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, corpus, tokenizer):
    language = SyntheticLanguage()
    benchmark_text = language.text(30)
    clean_texts = {n: language.text(100) for n in range(150)} | {
        None: language.text(30_000)
    }
    dropped_by_stage = [
        {
            200: None,
            201: "",
            202: "12 345",
            203: SyntheticLanguage("ик ол ам ут шо").text(100),
        },
        {210: clean_texts[0], 211: language.edited(clean_texts[1], 1)},
        {220: f"{language.text(50)} {benchmark_text}"},
    ]
    texts = clean_texts | {
        n: text for dropped in dropped_by_stage for n, text in dropped.items()
    }
    rows = [
        (n, text, "north", "ab"[(n or 0) % 2], len(text or ""))
        for n, text in texts.items()
    ]
    corpus_dir = corpus(
        [*rows, rows[5], (150, language.text(100), None, None, None)],
        [(1, benchmark_text)],
    )

    docs, expected_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {
        *texts,
        150,
    }
    for stage_index, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        if stage_index < len(dropped_by_stage):
            expected_ids -= dropped_by_stage[stage_index].keys()
            assert {
                row.doc_id for row in docs.select("doc_id").collect()
            } == expected_ids

    mixed_rows = [(row.doc_id, row.text) for row in docs.collect()]
    assert sum(len(text.split()) for _, text in mixed_rows) == 1.5 * (
        151 * 100 + 30_000
    )
    hf_tokenizer = tokenizer(TRAINING_TOKENIZER)
    expected_rows = []
    for doc_id, text in mixed_rows:
        token_ids = np.array(
            [*hf_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected_rows.append((doc_id, len(token_ids), zlib.crc32(token_ids)))
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).drop("start"), expected_rows
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_empty_tables_pass_through_all_stages(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).isEmpty()
