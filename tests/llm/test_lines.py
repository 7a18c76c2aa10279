"""Tests for line deduplication and document quality rules."""

from __future__ import annotations

import re

from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.quality_rules import QualityRules, apply_quality_rules
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import DOCS_SCHEMA, generate_text

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_keeps_duplicate_line_only_in_first_document(frame, as_if_large):
    rows = [
        (2, "own line of two\n  SHARED line one\r\nshort"),
        (1, "shared line one\nshort\nshared line one"),
        (3, "Shared Line One\nshared line one"),
        (4, "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé"),
        (5, "éééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n"),
        (6, None),
        (None, "shared line one"),
        (7, "only in seven"),
        (7, "shared line one\nonly in seven"),
    ]
    assert_rows_equal(
        drop_repeated_lines(frame(DOCS_SCHEMA, rows)),
        [
            (2, "own line of two\nshort", 3, 1),
            (1, "shared line one\nshort\nshared line one", 3, 0),
            (3, "", 2, 2),
            (4, "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé", 2, 0),
            (5, "éééééééééé\nééééééééé\n", 4, 1),
            (6, "", 1, 0),
            (None, "shared line one", 1, 0),
            (7, "only in seven", 1, 0),
            (7, "only in seven", 2, 1),
        ],
    )


def test_drops_all_copies_above_threshold_when_keep_first_is_false(frame):
    docs = frame(
        DOCS_SCHEMA, [(1, "thrice\ntwice"), (2, "thrice\ntwice"), (3, "thrice")]
    )
    cleaned = drop_repeated_lines(docs, max_documents=2, min_chars=1, keep_first=False)
    assert_rows_equal(
        cleaned.select("doc_id", "text"), [(1, "twice"), (2, "twice"), (3, "")]
    )


def test_computes_text_quality_metrics(frame):
    ngram = "a b c d e f g h"
    rows = [
        (1, f"{ngram} x y\n{ngram} x y\n \n \n# é<>", "h"),
        (2, "w " * 9, "h"),
        (3, "w " * 8, "h"),
        (4, None, None),
        (
            5,
            f"{generate_text(0, 15)} {generate_text(1, 70)} {generate_text(0, 15)}",
            "h",
        ),
        (
            6,
            f"{generate_text(0, 15)} {generate_text(1, 69)} {generate_text(0, 15)}",
            "h",
        ),
    ]
    result = apply_quality_rules(frame(DOCS_WITH_SOURCE_SCHEMA, rows))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ]
    assert_rows_equal(
        result.where("doc_id < 5").select("doc_id", *metric_columns),
        [
            (1, 22, 24, 3, 1, 20, False),
            (2, 9, 9, 0, 0, 9, False),
            (3, 8, 8, 0, 0, 0, False),
            (4, 0, 0, 0, 0, 0, False),
        ],
    )
    boundary_cases = result.where("doc_id > 4").select(
        "n_words", "n_repeat_words", "base_failed"
    )
    assert_rows_equal(boundary_cases, [(100, 30, False), (99, 30, True)])


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(
    frame, as_if_large
):
    banner = generate_text(99, 30)
    doc_specs = [
        (1, 30, "a"),
        (2, 29, "a"),
        (3, 50, "a"),
        (4, 5, "b"),
        (5, 5, "b"),
        (5, 5, "b"),
    ]
    doc_specs += [(6, 40, None), (7, 40, None), (8, 1, None), (None, 1, "a")]
    rows = [
        (doc_id, f"{banner}\n{generate_text(doc_id or 0, num_words)}", host)
        for doc_id, num_words, host in doc_specs
    ]
    result = apply_quality_rules(
        frame(DOCS_WITH_SOURCE_SCHEMA, rows), rules=QualityRules(max_line_documents=2)
    )
    assert_rows_equal(
        result.select("doc_id", "n_words_left", "kept"),
        [
            (1, 30, True),
            (2, 29, False),
            (3, 50, True),
            (4, 35, True),
            (5, 35, True),
            (5, 35, True),
        ]
        + [(6, 40, True), (7, 40, True), (8, 1, False), (None, 31, True)],
    )
    assert result.where("doc_id = 1").first().text == generate_text(1, 30)


def test_detects_boilerplate_regardless_of_host_size(spark, frame):
    template = generate_text(1, 30)
    copied_text = generate_text(2, 30)
    duplicate_rows = (
        [(template, "small")] * 101
        + [(template, "hot")] * 101
        + [(copied_text, "hot")] * 100
    )
    filler_docs = spark.range(1000, 67_500).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 1500, 'small', 'hot') AS source"
    )
    docs = frame(
        DOCS_WITH_SOURCE_SCHEMA, [(n, *row) for n, row in enumerate(duplicate_rows)]
    ).unionByName(filler_docs)
    result = apply_quality_rules(docs).where("doc_id < 1000")
    assert_rows_equal(
        result.groupBy("source", "n_words_left", "kept").count(),
        [("small", 0, False, 101), ("hot", 0, False, 101), ("hot", 30, True, 100)],
    )


def test_operators_use_no_python_udfs(frame):
    docs = frame(DOCS_WITH_SOURCE_SCHEMA, [(1, "text", "host")])
    for result in (drop_repeated_lines(docs), apply_quality_rules(docs)):
        assert not re.search("Python|InArrow|InPandas", get_physical_plan(result))
