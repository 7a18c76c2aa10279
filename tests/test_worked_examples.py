"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from tallyhouse.jobs import clickstream, engagement, experiments, games, matches, profit
from tallyhouse.operators.quality import ReconciliationError
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import event_time, make_hit

CONTROL_USER_IDS = [
    n for n in range(20) if md5(f"button_color_v3:{n}".encode()).hexdigest() < "8"
]
TREATMENT_USER_IDS = [n for n in range(20) if n not in CONTROL_USER_IDS]


def march(day: int) -> date:
    return date(2023, 3, day)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture
def lists(frame):
    def build_datelists(days_by_user):
        rows = [
            (user_id, list(map(march, days))) for user_id, days in days_by_user.items()
        ]
        return frame("user_id bigint, dates_active array<date>", rows)

    return build_datelists


@pytest.fixture
def arena(raw):
    return raw(
        arena_matches=table(
            "match_id mapid playlist_id is_team_game",
            ("m1", "x", "p", True),
            ("m2", "y", "p", None),
        ),
        match_details=table(
            "match_id player_gamertag player_total_kills",
            ("m1", "ann", 4),
            ("m1", "bo", 3),
            ("m1", "bo", 1),
            ("m2", "ann", 1),
            ("stray", "cy", 99),
        ),
        match_medals=table(
            "match_id player_gamertag medal_id medal_count",
            ("m1", "ann", 1, 5),
            ("m1", "bo", 2, 2),
            ("m2", "ann", 1, None),
        ),
        maps_medals=table(
            "mapid medal_id display_name classification",
            ("x", None, "Xanadu", None),
            ("y", None, "Yard", None),
            (None, 1, "Spree", "KillingSpree"),
            (None, 2, "Assist", "Other"),
        ),
    )


def test_leaderboards_weight_matches_by_detail_rows_times_medal_rows(arena, warehouse):
    assert_rows_equal(
        matches.run_leaderboards(arena, warehouse),
        [
            ("avg_kills", 1, "ann", 3.0),
            ("avg_kills", 2, "bo", 2.0),
            ("playlists", 1, "p", 7.0),
            ("maps", 1, "Xanadu", 6.0),
            ("maps", 2, "Yard", 1.0),
            ("killing_sprees", 1, "Xanadu", 3.0),
            ("killing_sprees", 2, "Yard", 1.0),
        ],
    )


def test_unweighted_leaderboards_avoid_double_counting_and_break_ties_by_label(arena):
    assert_rows_equal(
        matches.unweighted_leaderboards(arena),
        [
            ("avg_kills", 1, "bo", 3.0),
            ("avg_kills", 2, "ann", 2.5),
            ("playlists", 1, "p", 2.0),
            ("maps", 1, "x", 1.0),
            ("maps", 2, "y", 1.0),
            ("killing_sprees", 1, "x", 5.0),
            ("killing_sprees", 2, "y", 1.0),
        ],
    )


def test_dashboard_counts_keep_null_as_category(arena):
    assert_rows_equal(
        matches.dashboard_counts(arena),
        [
            ("team_vs_solo", "true", None, 1),
            ("team_vs_solo", None, None, 1),
            ("completion", None, None, 2),
            ("playlists", "p", None, 2),
            ("maps", "x", "Xanadu", 1),
            ("maps", "y", "Yard", 1),
            ("maps_filtered", "x", "Xanadu", 1),
        ],
    )


def test_match_explorer_counts_distinct_players_per_filter_combination(
    arena, warehouse
):
    totals_df = matches.build_match_explorer(arena, warehouse)
    assert totals_df.select("filters").distinct().count() == 16
    assert_rows_equal(
        totals_df.filter("filters IN ('(overall)', 'mapid')").drop(
            "month", "playlist_id"
        ),
        [
            ("(overall)", None, None, 2, 2, 8, 0, 8),
            ("mapid", "x", None, 1, 2, 7, 0, 7),
            ("mapid", "y", None, 1, 1, 1, 0, 1),
        ],
    )


def test_scoring_rollups_count_wins_once_and_flag_all_tied_leaders(raw):
    inputs = raw(
        games=table(
            "game_id season home_team_id visitor_team_id home_team_wins",
            (1, 20, 7, 8, 0),
        ),
        game_details=table(
            "game_id team_id player_id pts",
            (1, 7, 1, 9.0),
            (1, 8, 2, 4.0),
            (1, 8, 2, 6.0),
            (1, 8, 3, math.nan),
            (2, 8, 2, 3.0),
        ),
    )
    assert_rows_equal(
        games.scoring_rollups(inputs),
        [
            ("player_team", 1, 7, None, 9.0, None, True),
            ("player_team", 2, 8, None, 9.0, None, True),
            ("player_team", 3, 8, None, 0.0, None, False),
            ("player_season", 1, None, 20, 9.0, None, True),
            ("player_season", 2, None, 20, 6.0, None, False),
            ("player_season", 2, None, None, 3.0, None, False),
            ("player_season", 3, None, 20, 0.0, None, False),
            ("team", None, 7, None, 9.0, 0, False),
            ("team", None, 8, None, 9.0, 1, True),
        ],
    )


def test_day_n_retention_counts_only_users_observed_for_n_days(lists):
    users_df = lists(
        {
            CONTROL_USER_IDS[0]: [1, 3],
            CONTROL_USER_IDS[1]: [2, 3],
            TREATMENT_USER_IDS[0]: [3],
        }
    )
    overall_df = engagement.daily_retention(users_df, march(3))
    assert_rows_equal(overall_df, [(0, 1.0, 3), (1, 0.5, 2), (2, 1.0, 1)])
    assert_rows_equal(
        experiments.variant_retention(users_df, march(3)),
        [("control", 0, 1.0, 2), ("control", 1, 0.5, 2), ("control", 2, 1.0, 1)]
        + [("test", 0, 1.0, 1)],
    )


def test_cohort_week_ends_on_sunday(lists):
    users_df = lists({1: [5, 6], 2: [5], 3: [6, 12]})
    first_week = date(2023, 2, 27)
    second_week = march(6)
    assert_rows_equal(
        engagement.weekly_cohort_retention(users_df, march(13)),
        [
            (first_week, 0, 2, 2, 1.0),
            (first_week, 1, 2, 1, 0.5),
            (first_week, 2, 2, 0, 0.0),
        ]
        + [(second_week, 0, 1, 1, 1.0), (second_week, 1, 1, 0, 0.0)],
    )


def test_user_is_retained_after_seven_day_gap_but_not_eight(lists):
    report_df = engagement.weekly_growth_report(
        lists({1: [1, 8], 2: [1, 9], 3: [1]}), march(10)
    )
    assert_rows_equal(
        report_df,
        [
            (march(1), 3, 0, 0, 0, 0),
            (march(9), 0, 1, 1, 1, 0),
            (march(10), 0, 2, 0, 0, 1),
        ]
        + [(march(day), 0, 3, 0, 0, 0) for day in range(2, 9)],
    )


def test_daily_growth_starts_on_first_active_day_per_variant(lists):
    users_df = lists(
        {
            CONTROL_USER_IDS[0]: [1, 2],
            CONTROL_USER_IDS[1]: [1, 3],
            CONTROL_USER_IDS[2]: [1],
            TREATMENT_USER_IDS[0]: [3],
        }
    )
    assert_rows_equal(
        experiments.variant_daily_growth(users_df, march(3)),
        [
            ("control", march(1), 3, 0, 0, 0, 0, 3),
            ("control", march(2), 0, 1, 0, 2, 0, -2),
            ("control", march(3), 0, 0, 1, 1, 1, 0),
            ("test", march(3), 1, 0, 0, 0, 0, 1),
        ],
    )


def test_variant_metrics_at_24_and_168_hour_boundaries(raw):
    user_a, user_b = CONTROL_USER_IDS[:2]
    hits = [
        make_hit(user_id, "2023-03-01", url="/tasks")
        for user_id in (user_a, user_b, TREATMENT_USER_IDS[0])
    ]
    hits += [
        make_hit(user_a, "2023-03-01", url="/signup"),
        make_hit(user_a, "2023-03-02"),
        make_hit(user_a, "2023-03-08"),
    ]
    hits += [
        make_hit(user_b, f"2023-03-0{day} 23:59:59.999999", url="/signup")
        for day in (1, 7)
    ]
    assert_rows_equal(
        experiments.variant_metrics(raw(web_events=hits)),
        [("control", 2, 1, 0.5, 0.5, 0.5), ("test", 1, 0, 0.0, 0.0, 0.0)],
    )


def test_lag_is_measured_against_strictly_earlier_arrivals(raw):
    noon = datetime(2023, 3, 30, 12)

    def make_message(arrival_offset, event_offset):
        payload = json.dumps(
            {"event_time": event_time(noon + timedelta(seconds=event_offset))}
        )
        return {
            "arrived_at": noon + timedelta(seconds=arrival_offset),
            "payload": payload,
        }

    offset_pairs = [
        (400, 315),
        (400, 0),
        (401, 310),
        (401, 300),
        (401, 299.999),
        (3600, 3600),
    ]
    audit_df = clickstream.lateness_audit(
        raw(web_messages=[make_message(*offsets) for offsets in offset_pairs])
    )
    assert_rows_equal(
        audit_df, [(noon, 5, 2, 1, 15_001, 1), (noon.replace(hour=13), 1, 0, 0, 0, 0)]
    )


def test_profit_is_published_only_when_line_counts_reconcile(raw, warehouse):
    line_items = table(
        "l_orderkey l_partkey l_quantity l_extendedprice l_discount",
        (1, 1, 2.0, 100.0, 0.5),
        (2, 1, 1.0, 40.0, 0.0),
        (2, 1, math.nan, 40.0, 0.0),
        (9, 1, 1.0, 40.0, 0.0),
    )
    order_rows = [(1, 5, datetime(1995, 2, 3)), (2, 5, datetime(1996, 3, 3))]
    lookup_tables = {
        "orders": table("o_orderkey o_custkey o_orderdate", *order_rows),
        "part": table("p_partkey p_retailprice", (1, 10.0)),
        "customer": table("c_custkey", (6,)),
    }
    inputs = raw(lineitem=line_items, **lookup_tables)
    customers_df = profit.load_unit_profit(inputs, warehouse).drop("variant")
    assert_rows_equal(
        customers_df, [(5, 2, 1, 90.0, 30.0, 60.0), (6, 0, 0, 0.0, 0.0, 0.0)]
    )
    unpriced_df = warehouse.read(profit.UNPRICED_LINES).select("order_id", "reason")
    assert_rows_equal(unpriced_df, [(2, "bad_quantity"), (9, "unknown_order")])

    published_rows = collect_rows(profit.publish_investor_report(inputs, warehouse))
    assert ("total", None, 2, 2, 1, 90.0, 30.0, 60.0, 2 / 3, None) in published_rows
    assert (
        "quarter",
        date(1996, 1, 1),
        1,
        1,
        1,
        40.0,
        10.0,
        30.0,
        0.75,
        30.0,
    ) in published_rows
    assert (
        "month",
        date(1996, 3, 1),
        1,
        1,
        1,
        40.0,
        10.0,
        30.0,
        0.75,
        None,
    ) in published_rows
    with pytest.raises(ReconciliationError, match="4 lines are stored"):
        profit.publish_investor_report(
            raw(lineitem=line_items * 2, **lookup_tables), warehouse
        )
    assert_rows_equal(warehouse.read(profit.INVESTOR_REPORT), published_rows)
