"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import minhash
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.minhash import SimilarityConfig, group_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    tokenize_lowercase,
    generate_text,
    reference_connected_components,
)


def brute_force_near_duplicates(rows, shingle_size, min_jaccard_percent):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= min_jaccard_percent * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_match_brute_force(frame, as_if_large, monkeypatch, width, percent):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one\nTWO",
        *(generate_text(n, 60) for n in range(30)),
    ]
    texts += [
        replace_random_words(generate_text(100, 120), n % 6, n) for n in range(90)
    ]
    texts += [
        generate_text(101, 20_000),
        replace_random_words(generate_text(101, 20_000), 300, 0),
    ]
    edited_text = generate_text(102, 150)
    for step in range(40):
        texts.append(edited_text := replace_random_words(edited_text, 3, step))
    Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    grouped = group_near_duplicates(
        frame(DOCS_SCHEMA, rows), SimilarityConfig(width, percent)
    )
    assert_rows_equal(
        grouped.drop("text"), brute_force_near_duplicates(rows, width, percent)
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(frame):
    words = generate_text(1, 100).split()
    other_words = generate_text(2, 100).split()
    rows = [(1, " ".join(words[:22])), (2, " ".join(words[:19]))]
    rows += [(3, " ".join(other_words[:21])), (4, " ".join(other_words[:18]))]
    rows += [rows[0], (None, rows[0][1])]
    assert_rows_equal(
        group_near_duplicates(frame(DOCS_SCHEMA, rows), SimilarityConfig(3, 85)).drop(
            "text"
        ),
        [(1, 20, 1, True), (2, 17, 1, False), (3, 19, 3, True), (4, 16, 4, True)]
        + [(1, 20, 1, True), (None, None, None, True)],
    )


def test_min_collisions_is_derived_from_miss_rate():
    assert SimilarityConfig(min_percent=100).min_collisions == 64
    assert (
        SimilarityConfig(min_percent=50, coordinates=4, miss_rate=5 / 16).min_collisions
        == 2
    )


def test_finds_connected_components_of_long_chains(frame):
    ids = list(range(300))
    Random(1).shuffle(ids)
    edges = [
        (max(pair), min(pair)) for n, pair in enumerate(zip(ids, ids[1:])) if n != 200
    ]
    expected = [
        pair
        for pair in reference_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows_equal(
        find_component_roots(frame("child bigint, parent bigint", edges)), expected
    )
