"""Preprocess raw documents into packed training sequences.

Filters out low-quality documents, removes duplicate lines, near-duplicate documents and duplicate
passages, then packs the remaining text. Each stage is written as Parquet to the shared scratch
directory and read back by the next one.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT OUTPUT

INPUT contains `documents.parquet` and `labels.parquet`. OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.minhash import group_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.reports import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER,
    read_quality_labels,
    read_table,
    resolve_tokenizer_path,
)
from tallyhouse.runtime import build_session, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by predicted quality. Keeps empty texts, and all documents if there are no labels."""
    classifier = QualityClassifier.fit(docs, read_quality_labels(spark, sf_dir))
    return _restore_passthrough_columns(
        classifier.score(_nest_passthrough_columns(docs)).filter("predicted = 1")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in its first document. Drop documents that lose all their words."""
    return _restore_passthrough_columns(
        drop_repeated_lines(_nest_passthrough_columns(docs)),
        edited=F.col("n_dropped") > 0,
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return _restore_passthrough_columns(
        group_near_duplicates(_nest_passthrough_columns(docs)).filter("kept")
    )


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each 50-byte span only in its first document. Drop documents that lose all words."""
    return _restore_passthrough_columns(
        drop_repeated_passages(_nest_passthrough_columns(docs)),
        edited=F.col("n_removed") > 0,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Documents that a stage neither rejects nor edits pass through unchanged, including duplicate
    rows and those with a null text or id. Extra columns are preserved until the packing stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct so that operator outputs cannot overwrite them."""
    document = F.struct("*").withField("text", F.lit("")).alias("document")
    return docs.select("doc_id", "text", F.isnull("text").alias("no_text"), document)


def _restore_passthrough_columns(
    df: DataFrame, edited: Column | None = None
) -> DataFrame:
    """Restore the original columns. Where `edited`, update `n_chars` and drop wordless rows."""
    columns = {
        name: F.col("document")[name] for name in df.schema["document"].dataType.names
    }
    columns["text"] = F.when(~F.col("no_text"), F.col("text"))
    if edited is not None:
        df = df.filter(~edited | F.col("text").rlike(WORD_PATTERN))
        if "n_chars" in columns:
            columns["n_chars"] = F.when(edited, F.length("text")).otherwise(
                columns["n_chars"]
            )
    return df.select(*(value.alias(name) for name, value in columns.items()))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "input", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
