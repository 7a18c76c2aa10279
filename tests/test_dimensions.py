"""Tests that incremental loads, backfills and reloads of cumulative and SCD2 dimensions match."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import actors, players
from tallyhouse.jobs.snapshots import MissingPeriodError, list_loaded_periods
from tallyhouse.operators.history import backfill_scd2, lookup_scd2, merge_scd2
from tallyhouse.runtime import truncate_lineage
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, collect_rows

SNAPSHOT_SCHEMA = "name string, year int, class string"
SCD_SCHEMA = "name string, class string, start_period int, end_period int"


@pytest.fixture
def seasons(raw):
    columns = ("player_name", "season", "pts", "college")
    rows = [
        ("returns", 2020, 21.0, None),
        ("returns", 2022, 10.0, "Late"),
        ("stays", 2020, 16.0, "First"),
        ("stays", 2021, 2.0, "Second"),
        ("stays", 2021, 17.0, None),
        ("joins", 2022, None, None),
    ]
    return raw(player_seasons=[dict(zip(columns, row)) for row in rows])


@pytest.fixture
def films(raw):
    columns = ("actorid", "actor", "film_year", "rating", "filmid")
    rows = [
        ("a", "Ann", 2019, 6.9, "f2"),
        ("a", "Ann", 2019, 7.1, "f1"),
        ("a", "Anne", 2021, 9.0, "f0"),
        ("b", "Bo", 2020, 7.5, "f3"),
        ("b", None, 2021, 7.5, "f4"),
        ("c", "Cy", 2019, 8.5, "f5"),
        ("d", None, 2021, None, "f6"),
    ]
    return raw(actor_films=[dict(zip(columns, row)) for row in rows])


def test_scd2_backfill_starts_new_version_on_class_change(frame):
    classes = {"a": ["good", "good", "bad", "good"], "b": [None, None, "bad", None]}
    rows = [
        (name, year, label)
        for name in classes
        for year, label in enumerate(classes[name], 1)
    ]
    assert_rows_equal(
        backfill_scd2(frame(SNAPSHOT_SCHEMA, rows), ["name"], "year", ["class"]),
        [
            ("a", "good", 1, 2, False),
            ("a", "bad", 3, 3, False),
            ("a", "good", 4, 4, True),
            ("b", None, 1, 2, False),
            ("b", "bad", 3, 3, False),
            ("b", None, 4, 4, True),
        ],
    )


def test_missing_period_closes_version_only_with_break_on_gap(frame):
    snapshots = frame(SNAPSHOT_SCHEMA, [("a", 1, "x"), ("a", 3, "x")])
    assert backfill_scd2(snapshots, ["name"], "year", ["class"]).count() == 1
    assert (
        backfill_scd2(snapshots, ["name"], "year", ["class"], break_on_gap=True).count()
        == 2
    )


def test_scd2_merge_reports_action_for_each_version(frame):
    history = [
        ("same", "x", 1, 1),
        ("same", None, 2, 3),
        ("moves", "x", 1, 3),
        ("gone", "x", 2, 3),
    ]
    snapshot = [("same", 4, None), ("moves", 4, None), ("fresh", 4, None)]
    assert_rows_equal(
        merge_scd2(
            frame(SCD_SCHEMA, history),
            frame(SNAPSHOT_SCHEMA, snapshot),
            ["name"],
            4,
            ["class"],
        ),
        [
            ("same", "x", 1, 1, "kept"),
            ("same", None, 2, 4, "extended"),
            ("moves", "x", 1, 3, "closed"),
            ("moves", None, 4, 4, "changed"),
            ("gone", "x", 2, 3, "closed"),
            ("fresh", None, 4, 4, "new"),
        ],
    )


def test_incremental_scd2_merge_matches_backfill(frame):
    rng = Random(1)
    rows = [
        (str(n), year, rng.choice(("x", "x", None)))
        for n in range(30)
        for year in range(5)
    ]
    snapshots = frame(SNAPSHOT_SCHEMA, rng.sample(rows, 120))
    history = frame(SCD_SCHEMA, [])
    for year in range(5):
        merged = merge_scd2(
            history, snapshots.filter(F.col("year") == year), ["name"], year, ["class"]
        )
        history = truncate_lineage(merged.drop("merge_action"))
    backfilled = backfill_scd2(
        snapshots, ["name"], "year", ["class"], break_on_gap=True
    )
    assert_rows_equal(history, backfilled.drop("is_current"))


def test_scd2_lookup_returns_point_in_time_version(frame):
    history = frame(SCD_SCHEMA, [("a", "x", 2, 3), ("a", "y", 4, 4)])
    expected = [
        ("a", 1, None),
        ("a", 3, "x"),
        ("a", 4, "y"),
        ("a", 5, None),
        (None, 3, None),
    ]
    facts = frame("name string, year int", expected)
    assert_rows_equal(
        lookup_scd2(facts, history, ["name"], "year", ["class"]), expected
    )


def test_incremental_player_load_matches_rebuild(seasons, warehouse):
    for season in (2020, 2021, 2022, 2022):
        latest = players.load_players(seasons, warehouse, season)
        history = players.merge_players_history(warehouse, season)
    assert list_loaded_periods(warehouse, players.PLAYERS) == [2020, 2021, 2022]
    assert_rows_equal(
        latest, players.PLAYERS.conform(players.build_players_snapshot(seasons, 2022))
    )
    assert_rows_equal(
        latest.select(
            "player_name", "college", "seasons.pts", "scoring_class", "is_active"
        ),
        [
            ("returns", "Late", [21.0, 10.0], "bad", True),
            ("stays", "First", [16.0, 17.0], "good", False),
            ("joins", None, [None], "bad", True),
        ],
    )
    rebuilt = players.seed_players_history(
        seasons, Warehouse.scratch(warehouse.spark), 2022
    )
    assert_rows_equal(history, rebuilt)


def test_player_load_raises_on_skipped_season(seasons, warehouse):
    players.load_players(seasons, warehouse, 2020)
    with pytest.raises(MissingPeriodError, match="2021"):
        players.load_players(seasons, warehouse, 2022)


def test_backfill_overwrites_all_existing_snapshots(seasons, warehouse):
    players.backfill_players(seasons, warehouse, 2022)
    assert players.backfill_players(seasons, warehouse, 2021).count() == 4
    assert players.load_players(seasons, warehouse, 2022).count() == 3


def test_incremental_actor_load_matches_backfill(films, warehouse):
    for year in (2019, 2020, 2021, 2021):
        latest = actors.load_actors(films, warehouse, year)
        actors.merge_actors_history(warehouse, year)
    actors.merge_actors_history(warehouse, 2020)
    assert_rows_equal(
        latest.select("actorid", "actor", "films.filmid", "quality_class"),
        [
            ("a", "Anne", ["f1", "f2", "f0"], "star"),
            ("b", "Bo", ["f3", "f4"], "good"),
            ("c", "Cy", ["f5"], "bad"),
            ("d", None, ["f6"], "bad"),
        ],
    )
    rebuilt = actors.backfill_actors_history(
        films, Warehouse.scratch(warehouse.spark), 2021
    )
    assert_rows_equal(warehouse.read(actors.ACTORS_HISTORY), rebuilt)


def test_actor_merge_recovers_from_failure_between_writes(
    films, warehouse, monkeypatch
):
    expected = collect_rows(actors.backfill_actors_history(films, warehouse, 2021))
    actors.backfill_actors_history(films, warehouse, 2020)
    actors.seed_actors(films, warehouse, 2021)
    original_publish = warehouse.publish

    def fail_before_closing_versions(table, rows, end_date):
        if end_date == 2020:
            raise InterruptedError
        original_publish(table, rows, end_date=end_date)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warehouse, "publish", fail_before_closing_versions)
        actors.merge_actors_history(warehouse, 2021)
    actors.merge_actors_history(warehouse, 2021)
    assert_rows_equal(warehouse.read(actors.ACTORS_HISTORY), expected)


def test_reloading_seeded_season_is_idempotent(seasons, warehouse):
    seeded = collect_rows(players.seed_players(seasons, warehouse, 2022))
    assert_rows_equal(players.load_players(seasons, warehouse, 2022), seeded)
    seeded_history = collect_rows(
        players.seed_players_history(seasons, warehouse, 2022)
    )
    assert_rows_equal(players.merge_players_history(warehouse, 2022), seeded_history)


@pytest.mark.parametrize(("keep_class", "idle_class"), [(False, "bad"), (True, "star")])
def test_reloading_seeded_year_is_idempotent(films, warehouse, keep_class, idle_class):
    seeded = collect_rows(actors.seed_actors(films, warehouse, 2021, keep_class))
    loaded = actors.load_actors(films, warehouse, 2021, keep_class)
    assert_rows_equal(loaded, seeded)
    assert_rows_equal(
        loaded.select("actorid", "quality_class", "is_active"),
        [
            ("a", "star", True),
            ("b", "good", True),
            ("c", idle_class, False),
            ("d", "bad", True),
        ],
    )


def test_initial_load_accepts_any_start_year(raw, warehouse):
    inputs = raw(
        player_seasons=[{"player_name": "early", "season": 1995}],
        actor_films=[{"actorid": "a", "filmid": "f", "film_year": 1921}],
    )
    assert players.load_players(inputs, warehouse, 1995).count() == 1
    assert actors.load_actors(inputs, warehouse, 1921).count() == 1
