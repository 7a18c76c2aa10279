"""Data skew tests: operators must stay exact and balanced when one key holds a third of the rows."""

from __future__ import annotations

import statistics
from collections import defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    find_max_rolling_sum,
    compute_exact_medians,
    longest_streak,
    add_running_totals,
)
from tallyhouse.operators.rows import collect_paginated
from tallyhouse.operators.skew import (
    LOOKUP_JOIN_TYPES,
    HotKeys,
    fits_broadcast,
    lookup_join,
    materialize_lookup,
)
from tallyhouse.sources.layout import cluster_rows
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def hot_facts(spark):
    """Return 30,000 rows, a third of which are exact duplicates with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(30_000, numPartitions=32).select(key.alias("k"))


@pytest.fixture
def series():
    """Return (key, position, value) rows that are skewed to one key and include null keys."""
    rng = Random(3)
    keys = [*["hot"] * 6, None, "a", "b"]
    return [
        (rng.choice(keys), n, rng.choice((None, 0, 1, 2, 5, 9))) for n in range(600)
    ]


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, position, value in rows:
        groups[key].append((position, value))
    return groups


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_skew_join_matches_plain_join(frame, as_if_large, how):
    facts_df = frame(
        "k int, v int", [(key, n) for n, key in enumerate([1] * 40 + [None, 2, 3] * 9)]
    )
    lookup_df = frame(
        "k bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")]
    )
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, ["k"], how), facts_df.join(lookup_df, "k", how)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, hot_facts, configure):
    lookup_df = spark.range(30_000).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(hot_facts, lookup_df, ["k"])
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(hot_facts, lookup_df, ["k"])
    )
    small_lookup_df = lookup_df.filter("k < 5")
    assert not fits_broadcast(small_lookup_df)
    assert fits_broadcast(materialize_lookup(small_lookup_df))
    assert fits_broadcast(small_lookup_df, max_rows=5)


def test_hot_key_is_spread_across_partitions(spark, hot_facts, as_if_large):
    lookup_df = spark.range(30_000).withColumnRenamed("id", "k")
    assert len(HotKeys.find(hot_facts, ["k"]).parts_by_hash) == 1
    assert get_largest_partition_share(hot_facts.join(lookup_df, "k")) > 1 / 3
    assert get_largest_partition_share(lookup_join(hot_facts, lookup_df, ["k"])) < 1 / 4


def test_clustering_spreads_duplicates_across_partitions(hot_facts):
    assert get_largest_partition_share(cluster_rows(hot_facts, ["k"])) < 1 / 5


def test_running_totals_span_slices_and_include_tied_rows(frame, as_if_large, series):
    tied_rows = [(key, position // 4, value or 0) for key, position, value in series]
    expected = [
        (
            key,
            position,
            value,
            sum(v for k, p, v in tied_rows if k == key and p <= position),
        )
        for key, position, value in tied_rows
    ]
    df = frame("k string, place int, v int", tied_rows)
    assert_rows_equal(
        add_running_totals(df, ["k"], ["place"], total=F.col("v")), expected
    )


def test_longest_streak_matches_brute_force(frame, as_if_large, series):
    expected = [("never", 1, 0, None, None)]
    for key, entries in group_by_key(series).items():
        streaks = [
            list(run)
            for is_positive, run in groupby(entries, lambda entry: bool(entry[1]))
            if is_positive
        ]
        longest = [{"place": position} for position, _ in max(streaks, key=len)]
        expected.append((key, len(entries), len(longest), longest[0], longest[-1]))
    df = frame("k string, place int, v int", [*series, ("never", 0, None)])
    assert_rows_equal(longest_streak(df, ["k"], ["place"], F.col("v") > 0), expected)


def test_max_rolling_sum_matches_brute_force(frame, as_if_large, series):
    keyed_rows = [row for row in series if row[0]]
    expected = []
    for key, entries in group_by_key(keyed_rows).items():
        values = [value or 0 for _, value in entries]
        rolling_sums = [
            sum(values[max(end - 89, 0) : end + 1]) for end in range(len(values))
        ]
        end_position = entries[rolling_sums.index(max(rolling_sums))][0]
        expected.append((key, len(entries), max(rolling_sums), {"place": end_position}))
    df = frame("k string, place int, v int", keyed_rows)
    assert_rows_equal(
        find_max_rolling_sum(df, ["k"], ["place"], F.col("v"), 90), expected
    )


def test_medians_are_exact(frame, as_if_large, series):
    rows = [(key, value and float(value * position)) for key, position, value in series]
    rows += [("pair", 1.0), ("pair", 2.0), ("one", 4.0), ("same", 3.0), ("same", 3.0)]
    expected = [
        (
            key,
            float(statistics.median(v for k, v in rows if k == key and v is not None)),
        )
        for key in {key for key, _ in rows}
    ]
    assert_rows_equal(
        compute_exact_medians(frame("k string, v double", rows), ["k"], "v"), expected
    )


def test_pagination_preserves_all_items_in_order(frame, as_if_large):
    df = frame("k int, item int", [(1, n) for n in range(250)] + [(2, 5)])
    expected = [(1, n + 1, list(range(250))[100 * n : 100 * n + 100]) for n in range(3)]
    assert_rows_equal(
        collect_paginated(df, ["k"], "item", "items", 100), [*expected, (2, 1, [5])]
    )
