"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.bitmaps import datelist_bitmap
from tallyhouse.jobs.activity import USERS_CUMULATED, site_hits
from tallyhouse.jobs.players import PLAYERS, deduplicate_player_seasons
from tallyhouse.operators.cumulative import compute_latest_to_first_ratio
from tallyhouse.operators.datelists import decode_activity_bitmap
from tallyhouse.operators.history import backfill_scd2
from tallyhouse.operators.merging import merge_snapshots, take_new
from tallyhouse.operators.quality import check_constraints
from tallyhouse.plans import games, growth, matches, traffic
from tallyhouse.plans.defaults import RUN_DATE
from tallyhouse.runtime import cached
from tallyhouse.sources.inputs import Inputs
from tests.compare import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_single_day_read_pushes_down_range_and_prunes_columns(spark, awkward_dir):
    hits_df = site_hits(Inputs(spark, awkward_dir), RUN_DATE, RUN_DATE)
    plan = get_physical_plan(hits_df.select("user_id", "event_date"))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan


def test_season_filter_is_pushed_down(spark, awkward_dir):
    season_df = deduplicate_player_seasons(Inputs(spark, awkward_dir)).filter(
        F.col("season") == 2022
    )
    assert "EqualTo(season,2022)" in get_physical_plan(season_df)


def test_stored_arrays_are_read_without_shuffle(warehouse):
    datelists_df = warehouse.read(USERS_CUMULATED.table, date=RUN_DATE)
    bitmaps_df = datelists_df.withColumn(
        "bits", datelist_bitmap("dates_active", "date")
    )
    assert count_shuffles(decode_activity_bitmap(bitmaps_df, ["user_id"], "bits")) == 0
    players_df = warehouse.read(PLAYERS)
    assert (
        count_shuffles(
            compute_latest_to_first_ratio(players_df, ["player_name"], "seasons", "pts")
        )
        == 0
    )


def test_scd2_backfill_uses_one_shuffle(warehouse):
    history_df = backfill_scd2(
        warehouse.read(PLAYERS), ["player_name"], "current_season", ["is_active"]
    )
    assert count_shuffles(history_df) == 1


def test_key_check_reuses_merge_partitioning(spark, as_if_large):
    old_df, new_df = (
        spark.range(n, n + 99).selectExpr("id * 2 AS k", "array(id) AS a")
        for n in (0, 50)
    )
    merged_df = merge_snapshots(old_df, new_df, ["k"], {"a": take_new}).withColumn(
        "day", F.lit(RUN_DATE)
    )
    with cached(merged_df) as cached_df:
        report_df = check_constraints(cached_df, ["k", "day"])
        report_df.collect()
        final_plan = get_physical_plan(report_df).split("InMemoryRelation")[0]
    assert final_plan.count("Exchange") == 1


def test_running_total_windows_share_one_shuffle(spark, awkward_dir):
    assert count_shuffles(traffic.page_running_totals(spark, awkward_dir)) == 2


def test_leaderboards_apply_partial_limit_before_final_shuffle(spark, awkward_dir):
    plan = get_physical_plan(matches.match_leaderboards_unweighted(spark, awkward_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "run",
    [
        growth.retention_curve,
        growth.engagement_report,
        traffic.signup_funnel,
        traffic.page_follow_pairs,
        games.player_scoring_streaks,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, awkward_dir, as_if_large, run
):
    plan = get_physical_plan(run(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)
