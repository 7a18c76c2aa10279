"""Rule-based document quality filtering, using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    select_keyed_texts,
    let,
    split_lines,
    row_key,
    text_or_empty,
    with_struct_fields,
    join_results,
    extract_words,
)
from tallyhouse.llm.lines import (
    count_documents_per_line,
    hash_lines,
    collect_line_positions,
    remove_lines_at,
)
from tallyhouse.operators.skew import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks and boilerplate detection."""

    min_words: int = 20
    """Minimum word count, checked both before and after boilerplate removal."""

    max_repeat_percent: int = 30
    """Maximum percentage of words covered by repeated n-grams."""

    max_line_documents: int = 5
    """A line is boilerplate if its per-host document count exceeds this and `max_line_share`."""

    max_line_share: float = 0.002
    """Threshold as a fraction of the host's documents, which allows large hosts a few copies."""

    min_left_percent: int = 50
    """Minimum percentage of words that must remain after boilerplate removal."""

    line_documents_ceiling: int = 100
    """Per-host document count above which a line is always boilerplate, regardless of host size."""


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove per-host boilerplate lines and check document quality before and after removal.

    Adds the `text_statistics` of the original text, plus:

    - `base_failed`: the original text is too short or too repetitive;
    - `n_boilerplate_lines`, `n_words_left`: lines removed from `text`, and words remaining;
    - `kept`: the document passed the base checks and has enough words remaining.

    Null or empty text has no words and fails. Null hosts are grouped as one host. Rows that share
    an id count as one document, and rows with a null id are evaluated only on their own text.
    """
    texts = select_keyed_texts(docs, host=F.xxhash64(host))
    lines = hash_lines(texts, min_chars=1)
    host_sizes = texts.groupBy("host").agg(
        F.count_distinct("doc_id").alias("host_documents")
    )
    doc_count = F.col("documents")
    ceiling = rules.line_documents_ceiling
    min_threshold = min(rules.max_line_documents, ceiling)
    line_counts = count_documents_per_line(lines, ["host"]).filter(
        doc_count > min_threshold
    )
    boilerplate = lookup_join(
        line_counts, host_sizes, ["host"], hot_as_in=lines
    ).filter(
        (doc_count > rules.max_line_share * F.col("host_documents"))
        | (doc_count > ceiling)
    )
    boilerplate_positions = collect_line_positions(
        lookup_join(lines, boilerplate, ["host", "line_hash"], "left_semi")
    )

    cleaned = join_results(
        with_struct_fields(docs, text_statistics(text_or_empty())),
        boilerplate_positions,
        row_key(),
        lambda result: {
            "text": remove_lines_at(text_or_empty(), result["positions"]),
            "n_boilerplate_lines": F.coalesce(
                F.array_size(result["positions"]), F.lit(0)
            ),
        },
    )
    n_words = F.col("n_words")
    n_words_left = F.col("n_words_left")
    is_unchanged = F.col("n_boilerplate_lines") == 0
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_few_words_left = (n_words_left < rules.min_words) | (
        100 * n_words_left < rules.min_left_percent * n_words
    )
    quality_columns = {
        "n_words_left": F.when(is_unchanged, n_words).otherwise(
            F.size(extract_words(F.col("text")))
        ),
        "base_failed": (n_words < rules.min_words) | is_repetitive,
    }
    return cleaned.withColumns(quality_columns).withColumn(
        "kept", ~F.col("base_failed") & ~too_few_words_left
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed from the text alone.

    - `n_words`, `word_chars`: the word count and total word length in code points;
    - `n_symbols`: characters matching `SYMBOL_PATTERN`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a `REPEAT_WINDOW`-word n-gram that occurs more than once.
    """
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_statistics(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
                let(_word_ngrams(words), _count_words_in_repeated_ngrams)
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    return let(extract_words(text), build_statistics)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _word_ngrams(words: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Most texts have none and skip the sort."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(start - F.get(starts, index - 1), window_size),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    window_size = F.lit(REPEAT_WINDOW)
    indexed_ngrams = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    starts = let(F.sort_array(indexed_ngrams), find_repeated_starts)
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(starts, count_covered_words)
    )
