"""Test built-in reports on the sample tables against SQL, reference libraries or held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import reports
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.byte_bpe import ByteBpe
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    open_tables,
    collect_rows,
)
from tests.llm import test_passages
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.llm.test_tokens import (
    make_reference_encoder,
    get_validated_sequence_lengths,
    make_word_encoder,
)

REPORT_SQL_PAIRS = [
    (reports.near_duplicate_groups, reports.NEAR_DUPLICATE_GROUPS_SQL),
    (reports.quality_rule_verdicts, reports.QUALITY_RULE_VERDICTS_SQL),
    (reports.repeated_lines, reports.REPEATED_LINES_SQL),
]


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "odd"])
def either_folder(request, folder, frame, tmp_path) -> str:
    if request.param == "sample":
        return folder
    rows = [
        (n, text, None if n % 2 else "host")
        for n, text in enumerate(EDGE_CASE_TEXTS * 13)
    ]
    frame(f"{DOCS_SCHEMA}, source string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


@pytest.fixture
def texts(spark, folder) -> list[tuple[int, str]]:
    return collect_rows(
        reports.read_table(spark, folder, "documents").select("doc_id", "text")
    )


@pytest.mark.parametrize(
    "report, sql",
    REPORT_SQL_PAIRS,
    ids=[report.__name__ for report, _ in REPORT_SQL_PAIRS],
)
def test_report_matches_reference_sql(spark, either_folder, report, sql):
    assert assert_matches_sql(report(spark, either_folder), sql, either_folder) > 0


def test_unigram_scores_match_reference_sql(spark, either_folder):
    with open_tables(either_folder) as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = collect_rows(
            connection.sql(reports.UNIGRAM_SCORES_SQL).to_arrow_table()
        )
    scores = reports.language_model_scores(spark, either_folder).toArrow()
    assert_rows_equal(scores.drop_columns("score"), expected)
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0


def test_quality_classifier_recall_on_held_out_documents(spark, folder):
    scores_df = reports.quality_scores(spark, folder).where("held_out")
    scores_by_label = scores_df.join(
        reports.read_quality_labels(spark, folder), "doc_id"
    ).groupBy("label")
    recall_expr = F.avg((F.col("predicted") == F.col("label")).cast("int"))
    assert all(
        recall >= 0.9 for _, recall in scores_by_label.agg(recall_expr).collect()
    )


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    predictions_df = reports.document_languages(spark, folder).where("held_out")
    labeled_df = predictions_df.join(
        reports.read_table(spark, folder, "documents"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97


def test_token_digests_match_tiktoken(spark, folder, texts):
    encode = make_reference_encoder(
        ByteBpe.load(reports.resolve_tokenizer_path(reports.BYTE_VOCABULARY))
    )
    expected = []
    for doc_id, text in texts:
        token_ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(reports.bpe_round_trip(spark, folder), expected)


def test_passage_digests_match_brute_force(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            span_count,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, span_count in test_passages.deduplicate_passages_brute_force(
            texts, 50
        )
    ]
    assert_rows_equal(reports.repeated_passages(spark, folder), expected)


def test_piece_checksums_match_reference_tokenizer(spark, folder, texts):
    encode = make_word_encoder()
    tokens_by_doc = {doc_id: np.array(encode(text), "<u4") for doc_id, text in texts}
    pieces = reports.packed_pieces(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_validated_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths) == sum(map(len, tokens_by_doc.values()))
        and np.mean(lengths) > 0.98 * 2048
    )


def test_report_runs_from_cli(spark, folder, tmp_path):
    main(["embedding-groups", folder, str(tmp_path / "groups")], spark)
    groups_df = spark.read.parquet(str(tmp_path / "groups"))
    assert groups_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert groups_df.count() == reports.read_table(spark, folder, "embeddings").count()
