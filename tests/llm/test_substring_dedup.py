import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, SyntheticLanguage
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffix_sort import pack_words, deep_shallow_sort


def brute_force_substring_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = True
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@pytest.mark.parametrize("count", [1, 2, 50, 3000])
def test_deep_shallow_sort_matches_builtin_sort(count):
    rng = np.random.default_rng(count)
    strings = rng.integers(0, 256, (8, 96), np.uint8)[rng.integers(0, 8, count)]
    for _ in range(2):
        mutated_rows = rng.integers(0, count, count // 2)
        strings[mutated_rows, rng.integers(0, 96, count // 2)] = rng.choice(
            [0, 1, 128, 255]
        )
    order, lcp_lengths = deep_shallow_sort(pack_words(strings))
    expected = sorted(row.tobytes() for row in strings)
    assert sorted(order) == list(range(count))
    assert [row.tobytes() for row in strings[order]] == expected
    assert list(lcp_lengths[1:]) == [
        len(os.path.commonprefix(p)) for p in zip(expected, expected[1:])
    ]


@pytest.mark.parametrize("slice_pieces", [1024, 4])
def test_dedup_matches_brute_force(documents, slice_pieces):
    language = SyntheticLanguage("ka lo mé ne 中 ta ri vo")
    passage = "".join(language.random.choices("abcdefgh ", k=700))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "d" * 150,
        "d" * 150,
        "\0" * 300,
    ]
    texts += [f"<{n}>{language.text(60).encode().hex()[:n]}" for n in (199, 200, 201)]
    texts += [f"[{text[5:]}]" for text in texts[-3:]]
    texts += [
        language.text(5) + pattern * 90 + language.text(5)
        for pattern in ("abc", "-" * 20 + "+")
    ]
    texts += [language.text(45) * 2, language.text(12_000)]
    texts += [texts[-1][30_000:34_000]]
    for _ in range(50):
        start = language.random.choice([0, language.random.randrange(500)])
        shared_text = passage[
            start : start + language.random.choice([70, 199, 200, 230, 700])
        ]
        texts.append(
            language.text(language.random.randrange(40))
            + shared_text
            + language.text(30)
        )
    duplicate_text = language.text(80)
    rows = [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, language.text(80)),
        (None, passage),
    ]
    result_df = remove_repeated_substrings(documents(rows), slice_pieces=slice_pieces)
    assert_rows_equal(result_df, brute_force_substring_dedup(rows, 200))


def test_dedup_matches_brute_force_with_short_windows_and_binary_alphabet(documents):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(300)))) for n in range(60)
    ]
    result_df = remove_repeated_substrings(
        documents(rows), min_bytes=25, slice_pieces=40
    )
    assert_rows_equal(result_df, brute_force_substring_dedup(rows, 25))


def test_long_texts_are_scanned_without_truncation(documents):
    noise = random.Random(2).randbytes(1_200_000).hex()
    rows = [(1, f"{noise}<{noise[1_048_500:1_048_700]}>"), (2, "z" * 1_500_000 + "end")]
    result_df = remove_repeated_substrings(documents(rows))
    sizes_df = result_df.selectExpr("doc_id", "n_bytes - length(kept)", "size(spans)")
    assert_rows_equal(sizes_df, [(1, 400, 2), (2, 1_500_000, 1)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(documents, rows):
    assert_rows_equal(
        remove_repeated_substrings(documents(rows)),
        brute_force_substring_dedup(rows, 200),
    )
