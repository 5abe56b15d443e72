"""Tests for the cached encoder, token counts, and token shards."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import Metaspace

from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage
from tillhouse.llm import queries, tasks, token_counts
from tillhouse.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tillhouse.llm.token_counts import BoundaryRule, count_tokens
from tillhouse.llm.token_shards import Shard, write_token_shards
from tillhouse.llm.tokenizer import Encoder
from tillhouse.llm.wavelet import WaveletMatrix

FRAGMENTS = [*"aZ9 \n\t.,'<=|éΣßİ中😀\0\x1c\x85 ̸́ ", "'s", "<|endoftext|>", "  "]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
@pytest.mark.parametrize("with_spans", [False, True])
def test_encoder_matches_hf_tokenizer(tokenizer, name, with_spans, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokenizer.MEMORY_TOKENS", 500)
    hf_tokenizer = tokenizer(name)
    encoder = Encoder(hf_tokenizer.to_str(), with_spans)
    assert encoder.cuts_words

    @settings(deadline=None, database=None, derandomize=True, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        tokens = encoder.encode(pa.array(texts))
        for text, actual in zip(
            texts, np.split(tokens.values, tokens.offsets[1:-1]), strict=True
        ):
            expected = encode_text(hf_tokenizer, text)
            assert actual.tolist() == (
                list(map(list, expected.offsets)) if with_spans else expected.ids
            )

    assert_encodings_match()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tokenizer):
    hf_tokenizer = tokenizer(COUNTING_TOKENIZER)
    hf_tokenizer.pre_tokenizer = Metaspace()
    encoder = Encoder(hf_tokenizer.to_str())
    text = "one, two.\nthree"
    assert not encoder.cuts_words
    assert (
        encoder.encode(pa.array([text])).values.tolist()
        == encode_text(hf_tokenizer, text).ids
    )


@pytest.mark.parametrize("rule", BoundaryRule)
def test_section_attribution_matches_per_character_reference(
    documents, tokenizer, rule
):
    language = SyntheticLanguage()
    hf_tokenizer = tokenizer(COUNTING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "internationalization " * 3, language.text(40_000)]
    texts += [language.text(12) + " 😀é" for _ in range(40)]
    rows, expected = [], []
    for doc_index, text in enumerate(texts):
        lengths = language.random.choices(
            [None, -1, 0, 1, 2, 3, 7, 30], k=doc_index % 14
        )
        rows.append(
            (doc_index // 2 or None, text, [("part", n) for n in lengths] or None)
        )
        char_sections = [
            section for section, n in enumerate(lengths) for _ in range(n or 0)
        ]
        char_sections += [len(lengths)] * len(text or "")
        token_sections = [
            char_sections[start:end]
            for start, end in encode_text(hf_tokenizer, text).offsets
        ]
        assign_section = {BoundaryRule.FIRST: min, BoundaryRule.LAST: max}.get(
            rule, lambda ids: max(ids, key=ids.count)
        )
        counts, n_crossing = Counter(map(assign_section, token_sections)), sum(
            len(set(ids)) > 1 for ids in token_sections
        )
        section_counts = [counts[section] for section in range(len(lengths))]
        expected.append(
            (
                rows[-1][0],
                len(token_sections),
                n_crossing,
                counts[len(lengths)],
                section_counts,
            )
        )
    docs = documents(rows + rows[-1:], "parts array<struct<name string, length int>>")
    result_df = count_tokens(docs, COUNTING_TOKENIZER, "parts", rule)
    assert_rows_equal(
        result_df.withColumn("sections", result_df.sections.n_tokens),
        expected + expected[-1:],
    )


def test_counts_tokens_by_field_and_paragraph(documents):
    docs = documents(
        [(1, "one two\nthree", "hello world", None)], "title string, note string"
    )
    concatenated_df = token_counts.concat_text_fields(
        docs, ["title", "note", "text"], separator=" "
    )
    by_field_df = count_tokens(concatenated_df, COUNTING_TOKENIZER, "sections")
    expected = [(1, "title", 0, 12, 2), (1, "note", 12, 12, 0), (1, "text", 12, 25, 4)]
    assert_rows_equal(
        by_field_df.selectExpr("n_crossing", "inline(sections)"), expected
    )
    by_paragraph_df = count_tokens(
        docs, COUNTING_TOKENIZER, token_counts.paragraph_sections()
    )
    assert_rows_equal(
        by_paragraph_df.selectExpr("inline(sections)"),
        [("lead", 0, 8, 3), ("body", 8, 13, 1)],
    )
    assert count_tokens(
        documents([]), COUNTING_TOKENIZER, token_counts.paragraph_sections()
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 5, 256, 70_000])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    values = rng.integers(0, alphabet, 20)[rng.integers(0, 20, length)]
    original = WaveletMatrix.of(values)
    matrix = WaveletMatrix(length, original.planes, original.ranks)
    assert (matrix.decode() == values).all() and (
        matrix.access(np.arange(length)) == values
    ).all()
    for value in (*values[:3].tolist(), 0, 3, 2**20, -1):
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value) == (values == value).sum()
        assert matrix.count(value, 7, 600) == (values[7:600] == value).sum()
    with pytest.raises(IndexError):
        matrix.access([length])


def test_shards_round_trip_and_support_token_search(
    documents, tokenizer, tmp_path, small_batches
):
    language = SyntheticLanguage()
    hf_tokenizer = tokenizer(TRAINING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        language.text(50_000),
        *(language.text(n) for n in range(200)),
    ]
    rows = [
        (None, "first"),
        *enumerate(texts),
        (300, "again"),
        (300, "again"),
        (300, "other"),
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        )
    )
    stream, doc_offsets, expected = [], [], []
    for doc_id, text in rows:
        token_ids = [*encode_text(hf_tokenizer, text).ids, 1]
        expected.append(
            (doc_id, len(stream), len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        stream += token_ids
        doc_offsets += [(doc_id, offset) for offset in range(len(token_ids))]
    language.random.shuffle(rows)
    shards = write_token_shards(
        documents(rows), str(tmp_path), TRAINING_TOKENIZER, 1, 3000
    )
    assert_rows_equal(shards.documents(), expected)
    assert_rows_equal(
        queries.summarize_shards(shards), [(*r[:3], zlib.crc32(r[3])) for r in expected]
    )

    query_token = stream[-40]
    assert_rows_equal(
        shards.count([1, query_token]),
        [(1, len(rows)), (query_token, stream.count(query_token))],
    )
    occurrences = [
        (n, *doc_offsets[n]) for n, token in enumerate(stream) if token == query_token
    ]
    assert_rows_equal(shards.occurrences(query_token), occurrences)
    for entry in shards.manifest().collect():
        shard = Shard.open(Path(tmp_path, "shards", entry.file))
        assert entry.n_tokens <= 3000 or len(shard.doc_ids) == 1
        assert shard.tokens.decode().tolist() == stream[entry.start :][: entry.n_tokens]


def test_shards_are_filled_across_batches(
    documents, tmp_path, small_batches, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    docs = documents((n, "one two three") for n in range(260))
    shards = write_token_shards(
        docs, str(tmp_path), TRAINING_TOKENIZER, 1, shard_tokens=400
    )
    assert_rows_equal(
        shards.manifest().select("start", "n_tokens"),
        [(0, 400), (400, 400), (800, 240)],
    )


def test_arrow_batch_byte_limit_applies_only_inside_context_manager(spark):
    texts_df = spark.range(1000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    sizes_df = tasks.map_batches(
        texts_df, lambda batch: [{"n": np.array([batch.nbytes])}], "n long"
    )
    with tasks.limit_arrow_batch_bytes(spark):
        assert sizes_df.groupBy().max().first()[0] <= tasks.MAX_BATCH_BYTES
    assert sizes_df.groupBy().max().first()[0] > tasks.MAX_BATCH_BYTES


def test_empty_input_writes_no_shards(documents):
    shards = queries.write_training_shards(documents([]))
    assert shards.manifest().isEmpty() and shards.documents().isEmpty()
