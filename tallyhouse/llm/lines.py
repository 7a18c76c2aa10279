"""Line-level deduplication across documents, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    select_keyed_texts,
    let,
    line_key,
    split_lines,
    row_key,
    text_or_empty,
    join_results,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import settle


def drop_repeated_lines(
    docs: DataFrame,
    max_documents: int = 1,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines that occur in more than `max_documents` documents.

    Lines are compared by `line_key`, and keys shorter than `min_chars` code points are always kept.
    With `keep_first`, the smallest `doc_id` containing a line keeps all its occurrences. `text` is
    replaced by the remaining lines in order; `n_lines` and `n_dropped` are added.

    A null or empty text counts as one empty line. Its output is an empty string, as is that of a
    text whose lines are all removed. Rows that share an id count as one document. Rows with a null
    id are not counted and keep all their lines.
    """
    lines = hash_lines(select_keyed_texts(docs), min_chars)
    frequent_hashes = count_documents_per_line(lines).filter(
        F.col("documents") > max_documents
    )
    duplicates = lookup_join(lines, frequent_hashes, ["line_hash"])
    if keep_first:
        duplicates = duplicates.filter(F.col("doc_id") != F.col("first_doc"))
    return join_results(
        docs,
        collect_line_positions(duplicates),
        row_key(),
        lambda result: {
            "text": remove_lines_at(text_or_empty(), result["positions"]),
            "n_lines": F.size(split_lines(text_or_empty())).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(result["positions"]), F.lit(0)).cast(
                "bigint"
            ),
        },
    )


def hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Materialize one row per line, replacing `text` with `position` and a 128-bit `line_hash`."""
    other_columns = texts.drop("text").columns
    lines = texts.filter(F.col("doc_id").isNotNull()).select(
        *other_columns,
        F.posexplode(F.transform(split_lines(F.col("text")), line_key)).alias(
            "position", "key"
        ),
    )
    eligible = lines.filter(F.length("key") >= min_chars)
    return settle(
        eligible.select(
            *other_columns, "position", F.unhex(F.md5("key")).alias("line_hash")
        )
    )


def count_documents_per_line(
    lines: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct `documents` containing each line, with the smallest id as `first_doc`.

    Spark first shuffles by line and document and then merges partial counts, so a line that occurs
    in every document does not cause skew.
    """
    return lines.groupBy(*group_columns, "line_hash").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("first_doc"),
    )


def collect_line_positions(lines: DataFrame) -> DataFrame:
    """Collect the distinct line `positions` for each `row_key`."""
    return settle(
        lines.groupBy(*row_key()).agg(F.collect_set("position").alias("positions"))
    )


def remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at `positions` from `text`. Null `positions` leave the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    return F.when(positions.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
