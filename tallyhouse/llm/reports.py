"""Predefined reports that run each corpus operator on a folder of tables.

Each report returns one row per document, vector or chunk, with long outputs replaced by digests so
runs are cheap to compare. Where possible, the equivalent DuckDB SQL follows the report.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import ByteBpe
from tallyhouse.llm.columns import in_fold
from tallyhouse.llm.hmm import HmmLanguageModel
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.minhash import SimilarityConfig, group_near_duplicates
from tallyhouse.llm.multi_index import group_similar_vectors
from tallyhouse.llm.packing import cut_documents, place_pieces
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.sources.inputs import Inputs

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` Parquet table from a folder."""
    return Inputs(spark, folder).read_unchecked(name)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `labels` table with `quality` renamed to `label`, as the classifier expects."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    similarity = SimilarityConfig(shingle_words=3, min_percent=85)
    grouped = group_near_duplicates(read_table(spark, folder, "documents"), similarity)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


_LOWERCASE_ARGS_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_ARGS_SQL}), {_WORD_PATTERN_SQL}) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i + 1:i + 3], ' ') FOR i IN range(greatest(len(w) - 2, 1))]) AS s
    FROM worded WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
"""


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the quality rules, before and after boilerplate removal."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_words_left",
    )


_LINES_CTE = rf"""
lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        {_LOWERCASE_ARGS_SQL}) AS key
    FROM lines
)"""

QUALITY_RULE_VERDICTS_SQL = f"""
WITH {_LINES_CTE}, counted AS (
    SELECT *, len(regexp_extract_all(line, {_WORD_PATTERN_SQL})) AS words,
        count(DISTINCT doc_id) OVER (PARTITION BY source, key)
            > least(100, greatest(5, 0.002 * count(DISTINCT doc_id) OVER (PARTITION BY source)))
            AS boilerplate
    FROM keyed
), by_lines AS (
    SELECT doc_id, sum(if(boilerplate, 0, words))::BIGINT AS n_words_left,
        count(line) FILTER (words > 0) - count(DISTINCT line) FILTER (words > 0) AS n_dup_lines
    FROM counted GROUP BY doc_id
), worded AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD_PATTERN_SQL}) AS w FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(w) - 7)) AS start,
        unnest([array_to_string(w[i + 1:i + 8], ' ') FOR i IN range(len(w) - 7)]) AS words
    FROM worded
), repeated AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 8)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)
), counts AS (
    SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
        len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
        (SELECT count(*) FROM repeated r WHERE r.doc_id = worded.doc_id) AS n_repeat_words,
        n_words_left
    FROM worded JOIN by_lines USING (doc_id)
)
SELECT * EXCLUDE (n_words_left), n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND n_words_left >= 20 AND 2 * n_words_left >= n_words AS kept, n_words_left
FROM counts
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier with one of five folds held out, then score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    classifier = QualityClassifier.fit(
        docs, read_quality_labels(spark, folder).filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text, then hash the token ids and the decoded bytes."""
    bpe = ByteBpe.load(resolve_tokenizer_path(BYTE_VOCABULARY))
    return bpe.round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document and hash the remaining bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language using a model trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a hidden Markov model with one of seven folds held out, then score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 7)
    model = HmmLanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


# Covers every column of `language_model_scores` except the HMM's `score`.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append(
        regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_ARGS_SQL}), {_WORD_PATTERN_SQL}), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components linked by cosine similarity of at least 0.9."""
    grouped = group_similar_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.9
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each chunk's token ids."""
    docs = read_table(spark, folder, "documents")
    chunks = cut_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return place_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines of ten or more characters found in an earlier document and hash the result."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


REPEATED_LINES_SQL = f"""
WITH {_LINES_CTE}, judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
