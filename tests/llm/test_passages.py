"""Test suffix sorting and passage deduplication against brute-force implementations."""

from __future__ import annotations

import tracemalloc
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.passages import PAGES, drop_repeated_passages
from tallyhouse.llm.suffix_sorting import sorted_suffixes
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)


def deduplicate_passages_brute_force(rows, min_bytes):
    """Return each document's ID, remaining bytes and number of removed spans."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_bytes] = True
        seen.update(windows)
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                kept_bytes,
                sum(removed for removed, _ in groupby(duplicate_mask.tolist())),
            )
        )
    return results


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("\x00abcÿ", max_size=25), st.integers(1, 8)), max_size=6
    ),
    st.sampled_from([1, 7, 50]),
    st.sampled_from([16, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, max_prefix, block_size):
    data = b"".join(part.encode("latin-1") * repeats for part, repeats in parts)
    blocks = list(
        sorted_suffixes(np.frombuffer(data, np.uint8), max_prefix, block_size)
    )
    expected_order = sorted(
        range(len(data)), key=lambda start: data[start:], reverse=True
    )
    prefixes = [data[start : start + max_prefix] for start in expected_order]
    assert [start for starts, _ in blocks for start in starts] == expected_order
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, [b"", *prefixes])]
    assert [length for _, lengths in blocks for length in lengths] == expected_lcp


def test_sorting_uses_less_memory_than_full_suffix_array():
    text = np.frombuffer(generate_text(0, 180_000).encode() * 2, np.uint8)
    tracemalloc.start()
    duplicate_count = sum(
        (lcp == 50).sum() for _, lcp in sorted_suffixes(text, 50, 1 << 14)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert duplicate_count == len(text) // 2 - 49
    assert peak_bytes < 8 * len(text) / 3


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "min_bytes": 9,
            "block_bytes": 3000,
            "sort_block": 512,
            "documents_per_part": 2,
        },
    ],
)
def test_deduplication_matches_brute_force(frame, as_if_large, options):
    shared = generate_text(500, 60, "aéb😀cd")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(generate_text(501, 80), n % 4, n) for n in range(12)),
    ]
    texts += [
        f"{generate_text(n, 9)} {shared[n:]} {generate_text(n % 7, 3)}{generate_text(n + 99, 9)}"
        for n in range(60)
    ]
    texts += [
        "q" * 49,
        "q" * 50,
        "q" * 49,
        "q" * 51,
        "r" * 30,
        "r" * 30,
        "r" * 30,
        "r" * 60,
    ]
    Random(0).shuffle(texts)
    rows = list(enumerate(texts, -3))
    result = drop_repeated_passages(frame(DOCS_SCHEMA, rows), **options)
    expected = deduplicate_passages_brute_force(rows, options.get("min_bytes", 50))
    assert_rows_equal(
        result.selectExpr("doc_id", "kept_bytes", "size(removed)"), expected
    )


def test_handles_extreme_ids_and_block_exceeding_page_limit(frame, configure):
    configure("spark.sql.shuffle.partitions", 1)
    rows = [(n, generate_text(n % (PAGES + 100), 4)) for n in range(PAGES + 300)]
    rows += [
        (-(2**63), generate_text(PAGES + 7, 4)),
        (2**63 - 1, generate_text(PAGES + 8, 4)),
    ]
    result = drop_repeated_passages(frame(DOCS_SCHEMA, rows), min_bytes=11)
    assert_rows_equal(
        result.selectExpr("doc_id", "kept_bytes", "size(removed)"),
        deduplicate_passages_brute_force(rows, 11),
    )


def test_handles_split_utf8_characters_and_null_or_duplicate_ids(frame):
    passage = "0123456789" * 5
    rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"x{passage}èy"),
        (None, passage),
    ]
    assert_rows_equal(
        drop_repeated_passages(frame(DOCS_SCHEMA, rows)).drop("kept_bytes"),
        [
            (1, f"{passage}é", [], 52, 0),
            (1, f"{passage}é", [], 52, 0),
            (2, "xy", [{"start": 1, "length": 51}], 54, 51),
            (None, passage, [], 50, 0),
        ],
    )


def test_heavily_duplicated_row_is_processed_once_and_all_copies_are_returned(frame):
    passage = generate_text(1, 40)
    distinct_rows = [(1, passage), (2, f"{generate_text(2, 9)} {passage}"), (3, None)]
    first, second, empty = deduplicate_passages_brute_force(distinct_rows, 50)
    rows = [*distinct_rows, *[distinct_rows[1]] * 300, *[(None, passage)] * 300]
    docs = frame(DOCS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS key", "'stale' AS n_bytes"
    )
    result = drop_repeated_passages(docs, block_bytes=3000)
    assert "InArrow" not in get_physical_plan(result)
    assert result.dtypes == drop_repeated_passages(docs).dtypes
    expected = [first, empty, *[second] * 301, *[(None, passage.encode(), 0)] * 300]
    assert_rows_equal(
        result.selectExpr("doc_id", "kept_bytes", "size(removed)", "key"),
        [(*row, "mine") for row in expected],
    )
