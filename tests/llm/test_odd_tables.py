"""Contract tests for all document operators and pipeline stages on edge-case input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import ByteBpe
from tallyhouse.llm.hmm import HmmLanguageModel
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.minhash import group_near_duplicates
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.quality_rules import apply_quality_rules
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def classify(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    return QualityClassifier.fit(docs, labels, min_steps=9).score(docs)


OPERATORS = {
    "minhash": group_near_duplicates,
    "rules": apply_quality_rules,
    "classifier": classify,
    "bpe": ByteBpe.of_ranks({bytes([byte]): byte for byte in range(256)}).encode,
    "passages": drop_repeated_passages,
    "language": lambda docs: LanguageIdentifier.fit(docs, steps=2).identify(docs),
    "hmm": lambda docs: HmmLanguageModel.fit(docs, iterations=1).score(docs),
    "lines": drop_repeated_lines,
}
INTERNAL_COLUMN_NAMES = [
    "version",
    "block",
    "position",
    "word",
    "others",
    "_found",
    "_doc_id",
    "a.b",
]
OUTPUT_COLUMN_NAMES = ["kept", "score", "ids", "n_lines", "removed", "n_words"]


@pytest.fixture
def odd_docs(frame):
    rows = [
        (n, text, "ab"[n % 2], "host")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)])
    ]
    rows += [
        rows[6],
        (6, "another text", None, None),
        (None, "no id", "a", None),
        (None,) * 4,
    ]
    docs = frame("doc_id int, text string, lang string, source string", rows)
    sentinel_timestamp = F.timestamp_seconds(F.lit(9))
    return docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, sentinel_timestamp)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    assert result.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert len(set(result.columns)) == len(result.columns)
    passthrough_cols = ["doc_id", "lang", "source", *INTERNAL_COLUMN_NAMES]
    assert_rows_equal(
        result.toArrow().select(passthrough_cols),
        odd_docs.select([f"`{c}`" for c in passthrough_cols]),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(odd_docs, name):
    assert OPERATORS[name](odd_docs.limit(0)).collect() == []
