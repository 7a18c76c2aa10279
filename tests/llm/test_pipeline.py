"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOCS_SCHEMA, replace_random_words, generate_text
from tests.llm.test_tokens import get_validated_sequence_lengths, make_word_encoder

CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(20)] + [
    (20, generate_text(20, 30_000))
]
EDGE_CASE_DOCS = [
    (30, None),
    (31, ""),
    (None, generate_text(32, 40)),
    (33, generate_text(33, 40)),
    (33, generate_text(33, 40)),
]
# Simulate low-quality documents with uppercase text and excessive punctuation.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(40, 50)
]
DUPLICATE_LINE_DOCS = [
    (50, generate_text(0, 150)),
    (51, f"{generate_text(51, 90)}\n{generate_text(1, 150)}"),
]
NEAR_DUPLICATE_DOCS = [(60, replace_random_words(generate_text(2, 150), 2, 0))]
DUPLICATE_PASSAGE_DOCS = [
    (70, f"{generate_text(70, 90)}.{generate_text(3, 150)[:400]}.")
]


@pytest.fixture
def folder(frame, tmp_path):
    docs = frame(
        DOCS_SCHEMA,
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_LINE_DOCS
        + NEAR_DUPLICATE_DOCS
        + DUPLICATE_PASSAGE_DOCS,
    )
    extra_cols = {
        "n_chars": F.length("text").cast("bigint"),
        "kept": F.lit("x"),
        "score": F.lit(7),
    }
    docs.withColumns(extra_cols).write.parquet(str(tmp_path / "documents.parquet"))
    labels = (
        [(n, 1) for n in range(10)] + [(n, 0) for n in range(40, 45)] + [(46, None)]
    )
    frame("doc_id bigint, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, folder):
    line_deduped = [(51, generate_text(51, 90))]
    passage_deduped = [(70, f"{generate_text(70, 90)}..")]
    remaining_by_stage = [
        DUPLICATE_LINE_DOCS + NEAR_DUPLICATE_DOCS + DUPLICATE_PASSAGE_DOCS,
        line_deduped + NEAR_DUPLICATE_DOCS + DUPLICATE_PASSAGE_DOCS,
        line_deduped + DUPLICATE_PASSAGE_DOCS,
        line_deduped + passage_deduped,
    ]
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), remaining in zip(STAGES, remaining_by_stage):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_df.dtypes
        expected = CLEAN_DOCS + EDGE_CASE_DOCS + remaining
        assert_rows_equal(
            docs, [(n, t, None if t is None else len(t), "x", 7) for n, t in expected]
        )


def test_full_pipeline_packs_remaining_documents(spark, folder):
    encode = make_word_encoder()
    texts = [text for _, text in CLEAN_DOCS + EDGE_CASE_DOCS] + [
        generate_text(51, 90),
        f"{generate_text(70, 90)}..",
    ]
    sequence_lengths = get_validated_sequence_lengths(
        run(spark, folder).collect(), 2048
    )
    assert sum(sequence_lengths) == sum(len(encode(text)) for text in texts)


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, empty_df, folder).collect() == [] for _, stage in STAGES)
