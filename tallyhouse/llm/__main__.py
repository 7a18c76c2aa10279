"""Run one corpus report from the command line: `python -m tallyhouse.llm REPORT INPUT OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import reports
from tallyhouse.runtime import build_session

COMMANDS = {
    "near-duplicates": reports.near_duplicate_groups,
    "quality-rules": reports.quality_rule_verdicts,
    "quality-scores": reports.quality_scores,
    "bpe-round-trip": reports.bpe_round_trip,
    "repeated-passages": reports.repeated_passages,
    "languages": reports.document_languages,
    "model-scores": reports.language_model_scores,
    "embedding-groups": reports.embedding_groups,
    "packed-pieces": reports.packed_pieces,
    "repeated-lines": reports.repeated_lines,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected report and write it as Parquet."""
    parser = argparse.ArgumentParser(
        "tallyhouse.llm", description="Run a corpus report."
    )
    parser.add_argument("report", choices=COMMANDS)
    parser.add_argument(
        "input", help="the folder of the documents, labels and embeddings tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    report = COMMANDS[args.report](spark or build_session(args.report), args.input)
    report.write.parquet(args.output)


if __name__ == "__main__":
    main()
