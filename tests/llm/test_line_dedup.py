from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage
from tillhouse.llm import line_dedup, queries
from tillhouse.llm.plain_sql import LINE_DEDUP_SQL

FOOTER = "All rights reserved by us"


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(0, 20) | st.integers(0, 20_000)))
def test_bitmaps_round_trip(dropped):
    flags = islice(
        line_dedup.iter_keep_flags(line_dedup.encode_bitmap(sorted(dropped))), 20_002
    )
    assert {position for position, keep in enumerate(flags) if not keep} == dropped


def test_matches_reference_sql_on_sample_data(spark, samples):
    folder = str(samples / "sf0.01")
    assert_matches_sql(queries.line_dedup(spark, folder), folder, LINE_DEDUP_SQL)


def test_matches_reference_sql_when_lines_span_batches(spark, tmp_path, small_batches):
    language = SyntheticLanguage()
    variants = [FOOTER, f" \t{FOOTER.upper()}\x0b\r", f" {FOOTER}", f"{FOOTER}\x1c", ""]
    lines = [language.text(5) for _ in range(400)] + ["é" * 19, "é" * 20, "É" * 20] * 3
    lines += variants * 40
    texts = ["\n".join(language.random.choices(lines, k=n % 12)) for n in range(300)]
    texts += [*EDGE_CASE_TEXTS, "short\n" * 300_000 + FOOTER, FOOTER]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_matches_sql(
        queries.line_dedup(spark, str(tmp_path)), tmp_path, LINE_DEDUP_SQL
    )


def test_rows_with_same_id_count_as_one_document_and_null_id_sorts_first(documents):
    shared_line = "only in documents one and two"
    duplicate_row = (1, f"{shared_line}\n{FOOTER}")
    docs = documents(
        [
            duplicate_row,
            duplicate_row,
            (1, "own"),
            (2, f"{FOOTER}\n{shared_line}"),
            (None, FOOTER),
        ]
    )
    bitmaps = line_dedup.build_keep_bitmaps(docs, keep_largest_id=False)
    expected = [(1, 2, 1, shared_line)] * 2 + [
        (1, 1, 0, "own"),
        (2, 2, 1, shared_line),
        (None, 1, 0, FOOTER),
    ]
    assert_rows_equal(line_dedup.apply_keep_bitmaps(docs, bitmaps), expected)
    changed_text_result = line_dedup.apply_keep_bitmaps(
        documents([(2, "new\ntext")]), bitmaps
    )
    assert_rows_equal(changed_text_result, [(2, None, None, "new\ntext")])


def test_empty_input_returns_no_rows(documents):
    docs = documents([])
    assert line_dedup.apply_keep_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    ).isEmpty()
