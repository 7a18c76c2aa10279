"""Tests for deduplicating, merging, ranking and aggregating rows."""

from __future__ import annotations

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.day_arrays import (
    arrays_to_daily,
    audit_array_lengths,
    sum_array_slots,
)
from tallyhouse.operators.merging import keep_old, merge_snapshots, take_new, upsert
from tallyhouse.operators.rollups import aggregate_levels, aggregate_labelled_levels
from tallyhouse.operators.rows import dedupe_by_key, repeat_rows, split_copies, top_k
from tallyhouse.operators.trends import add_rolling_sums
from tests.compare import assert_rows_equal, collect_rows

MARCH, APRIL = date(2023, 3, 1), date(2023, 4, 1)


def test_dedupe_keeps_same_row_regardless_of_input_order(frame):
    duplicates = [(None, 1, "z"), (None, 2, None), (None, 2, "a")]
    for rows in permutations(duplicates):
        assert_rows_equal(
            dedupe_by_key(frame("k int, a int, b string", rows), ["k"]),
            [(None, 2, "a")],
        )
    deduped_df = dedupe_by_key(
        frame("k int, a int, b string", duplicates), ["k"], order_by=["b"]
    )
    assert_rows_equal(dedupe_by_key(deduped_df, ["k"]), [(None, 1, "z")])


def test_merge_rules_treat_missing_side_as_null(frame):
    old_df = frame(
        "k int, a string, b string",
        [(1, "old", "old"), (2, None, "old"), (3, "x", "x")],
    )
    new_df = frame(
        "k int, a string, b string",
        [(1, "new", "new"), (2, "new", None), (4, "y", "y")],
    )
    merged_df = merge_snapshots(old_df, new_df, ["k"], {"a": keep_old, "b": take_new})
    assert_rows_equal(
        merged_df, [(1, "old", "new"), (2, "new", "old"), (3, "x", "x"), (4, "y", "y")]
    )


def test_merge_preserves_duplicate_keys(frame):
    old_df = frame("k int, a string", [(1, "x"), (1, "x"), (2, "x")])
    new_df = frame("k int, a string", [(2, "y"), (3, "y"), (3, "y")])
    merged_df = merge_snapshots(old_df, new_df, ["k"], {"a": take_new})
    assert_rows_equal(merged_df, [(1, "x"), (1, "x"), (2, "y"), (3, "y"), (3, "y")])


def test_upsert_supports_null_values_and_partial_updates(frame):
    target_df = frame("k int, a int, b int", [(1, 1, 1), (2, 2, 2)])
    updates_df = frame("k int, a int, b int", [(2, None, 20), (3, 30, 30)])
    assert_rows_equal(
        upsert(target_df, updates_df, ["k"]), [(1, 1, 1), (2, None, 20), (3, 30, 30)]
    )
    assert_rows_equal(
        upsert(target_df, updates_df, ["k"], ["a"]),
        [(1, 1, 1), (2, None, 2), (3, 30, 30)],
    )


def test_top_k_ranks_rows_within_each_group(frame):
    scores_df = frame(
        "board string, score int", [("a", 1), ("a", 3), ("a", 2), ("b", None)]
    )
    ranked_df = top_k(scores_df, ["board"], [F.desc("score")], k=2)
    assert_rows_equal(ranked_df, [("a", 3, 1), ("a", 2, 2), ("b", None, 1)])


def test_split_counts_expand_to_full_row_count(frame):
    chunks_df = split_copies(
        frame("k string, n bigint", [("a", 7), ("b", 3), ("c", 0)]), "n", most=3
    )
    assert max(count for _, count in collect_rows(chunks_df)) == 3
    assert_rows_equal(repeat_rows(chunks_df, "n"), [("a",)] * 7 + [("b",)] * 3)


def test_rollup_labels_distinguish_nulls_from_subtotals(frame):
    df = frame("os string, browser string", [("x", None), ("x", "b")])
    levels = {"both": ["os", "browser"], "os": ["os"]}
    assert_rows_equal(
        aggregate_labelled_levels(df, levels, [F.count("*").alias("hits")]),
        [
            ("both", "x", "unknown", 1),
            ("both", "x", "b", 1),
            ("os", "x", "(overall)", 2),
        ],
    )
    with pytest.raises(ValueError, match="same columns"):
        aggregate_levels(df, {"one": ["os"], "two": ["os"]}, [F.count("*")])


def test_rolling_sums_support_row_and_day_frames(frame):
    days = [date(2023, 3, n) for n in (1, 2, 9)]
    daily_df = frame(
        "k int, day date, n bigint", [(0, day, 10**i) for i, day in enumerate(days)]
    )

    def compute_rolling_sums(unit):
        window_frames = {"before": (-2, -1)}
        return add_rolling_sums(
            daily_df, ["k"], "day", "n", window_frames, unit
        ).select("day", "before")

    assert_rows_equal(compute_rolling_sums("rows"), zip(days, (None, 1, 11)))
    assert_rows_equal(compute_rolling_sums("days"), zip(days, (0, 1, 0)))


def test_sum_array_slots_fills_missing_slots(frame):
    rows = [(MARCH, [2, None, 4]), (MARCH, [5, 1]), (APRIL, [])]
    arrays_df = frame("month date, hits array<bigint>", rows)
    slots = {"first": 1, "second": 2, "third": 3}
    totals_df = sum_array_slots(arrays_df, ["month"], "hits", slots)
    assert_rows_equal(totals_df, [(MARCH, 7, 1, 4), (APRIL, 0, 0, 0)])
    unfilled_df = sum_array_slots(arrays_df, ["month"], "hits", slots, fill=None)
    assert_rows_equal(unfilled_df, [(MARCH, 7, 1, 4), (APRIL, None, None, None)])
    daily_df = arrays_to_daily(arrays_df, [], "month", "hits", days=2)
    assert_rows_equal(daily_df, [(MARCH, 7), (date(2023, 3, 2), 1)])


def test_audit_flags_short_long_and_null_arrays(frame):
    day = date(2023, 3, 2)
    rows = [(day, hits) for hits in ([1, 1], [None, 2], [1], [1, 1, 1], None)]
    assert_rows_equal(
        audit_array_lengths(frame("day date, hits array<int>", rows), "hits", "day"),
        [
            (day, 2, 2, True),
            (day, 1, 1, False),
            (day, 3, 1, False),
            (day, None, 1, False),
        ],
    )
