"""The cumulative player dimension and its SCD Type 2 history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import last_element
from tallyhouse.functions.values import classify_tiers, nan_to_null
from tallyhouse.jobs.snapshots import (
    read_previous_snapshot,
    publish_snapshot,
    read_snapshot,
)
from tallyhouse.operators.cumulative import (
    CumulativeDimension,
    backfill_snapshots,
    advance_snapshot,
    build_snapshot_as_of,
    compute_latest_to_first_ratio,
    forward_fill_periods,
    rewind_history,
    unnest_history,
)
from tallyhouse.operators.history import (
    backfill_scd2,
    scd2_rewind,
    merge_scd2,
    add_state_transitions,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

# Exclusive lower bounds on points per game for each scoring class. Anything else is "bad".
SCORING_CUTS = ((20, "star"), (15, "good"), (10, "average"))
SCORING_CLASSES = ("star", "good", "average", "bad")

PROFILE_COLUMNS = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)
PLAYER_DIMENSION = CumulativeDimension(
    keys=["player_name"], period="season", history="seasons", earliest=PROFILE_COLUMNS
)
TRACKED_COLUMNS = ("scoring_class", "is_active")

PLAYERS = Table(
    "players",
    """
    player_name string, height string, college string, country string,
    draft_year string, draft_round string, draft_number string,
    seasons array<struct<season: int, pts: float, ast: float, reb: float, weight: int>>,
    scoring_class string, years_since_last_active int, is_active boolean, current_season int
    """,
    key=["player_name", "current_season"],
    domains={"scoring_class": SCORING_CLASSES},
    partition_by=["current_season"],
)

PLAYERS_SCD = Table(
    "players_scd",
    "player_name string, scoring_class string, start_date int, end_date int",
    key=["player_name", "start_date"],
)

PLAYERS_HISTORY = Table(
    "players_history",
    """
    player_name string, scoring_class string, is_active boolean,
    start_season int, end_season int, current_season int
    """,
    key=["player_name", "start_season", "current_season"],
    domains={"scoring_class": SCORING_CLASSES},
    partition_by=["current_season"],
)


def deduplicate_player_seasons(inputs: Inputs) -> DataFrame:
    """Return one row per player and season, keeping the highest-scoring stats among duplicates."""
    stat_columns = (nan_to_null(name).alias(name) for name in ("pts", "ast", "reb"))
    best_stats = F.max(F.struct("season", *stat_columns, "weight"))
    return _group_by_player_and_season(inputs).agg(
        F.array(best_stats).alias("seasons"),
        *(F.max(name).alias(name) for name in PROFILE_COLUMNS),
    )


def build_season_states(inputs: Inputs, end_season: int) -> DataFrame:
    """Return each player's `scoring_class` and `is_active` per `season`, without history arrays."""
    scoring_class = classify_tiers(F.max(nan_to_null("pts")), SCORING_CUTS).alias(
        "scoring_class"
    )
    active_seasons = _group_by_player_and_season(inputs).agg(scoring_class)
    return forward_fill_periods(
        active_seasons, PLAYER_DIMENSION.keys, "season", end_season
    )


def build_players_snapshot(inputs: Inputs, season: int) -> DataFrame:
    """Build the snapshot as of `season`, equivalent to loading each season incrementally."""
    return _with_season_status(
        build_snapshot_as_of(
            deduplicate_player_seasons(inputs), PLAYER_DIMENSION, season
        ),
        F.lit(season),
    )


def seed_players(inputs: Inputs, warehouse: Warehouse, season: int) -> DataFrame:
    """Write the `season` snapshot from full history as the starting point for `load_players`."""
    return publish_snapshot(
        warehouse, PLAYERS, build_players_snapshot(inputs, season), season
    )


def load_players(inputs: Inputs, warehouse: Warehouse, season: int) -> DataFrame:
    """Build one season's snapshot incrementally from the previous one and that season's rows."""
    current = deduplicate_player_seasons(inputs).filter(F.col("season") == season)
    rollback = partial(
        rewind_history, history="seasons", stays=lambda stats: stats["season"] < season
    )
    previous = read_previous_snapshot(warehouse, PLAYERS, season, rollback)
    snapshot = advance_snapshot(previous, current, PLAYER_DIMENSION)
    return publish_snapshot(
        warehouse, PLAYERS, _with_season_status(snapshot, F.lit(season)), season
    )


def backfill_players(inputs: Inputs, warehouse: Warehouse, season: int) -> DataFrame:
    """Overwrite the players table with the snapshots for all seasons through `season`."""
    snapshots = backfill_snapshots(
        deduplicate_player_seasons(inputs), PLAYER_DIMENSION, season
    )
    warehouse.overwrite(
        PLAYERS, PLAYERS.gather(_with_season_status(snapshots, F.col("season")))
    )
    return warehouse.read(PLAYERS)


def rebuild_players_scd(warehouse: Warehouse) -> DataFrame:
    """Collapse a player's consecutive snapshots with the same scoring class into one SCD2 row."""
    scd = backfill_scd2(
        warehouse.read(PLAYERS),
        PLAYER_DIMENSION.keys,
        "current_season",
        ["scoring_class"],
    )
    column_mapping = {"start_period": "start_date", "end_period": "end_date"}
    warehouse.overwrite(PLAYERS_SCD, scd.withColumnsRenamed(column_mapping))
    return warehouse.read(PLAYERS_SCD)


def seed_players_history(
    inputs: Inputs, warehouse: Warehouse, season: int
) -> DataFrame:
    """Write the SCD2 history of scoring class and activity as of `season`, to seed later merges."""
    scd = backfill_scd2(
        build_season_states(inputs, season),
        PLAYER_DIMENSION.keys,
        "season",
        TRACKED_COLUMNS,
    )
    return _publish_history(warehouse, scd, season)


def merge_players_history(warehouse: Warehouse, season: int) -> DataFrame:
    """Merge a snapshot into the previous season's SCD2 history and write the `season` partition."""
    rollback = partial(
        scd2_rewind, period=season - 1, start="start_season", end="end_season"
    )
    history = read_previous_snapshot(
        warehouse, PLAYERS_HISTORY, season, rollback
    ).withColumnsRenamed({"start_season": "start_period", "end_season": "end_period"})
    snapshot = read_snapshot(warehouse, PLAYERS, season)
    scd = merge_scd2(history, snapshot, PLAYER_DIMENSION.keys, season, TRACKED_COLUMNS)
    return _publish_history(warehouse, scd, season)


def seasons_played(careers: DataFrame) -> DataFrame:
    """Explode a snapshot's season arrays into one row per season played."""
    return unnest_history(
        careers, PLAYER_DIMENSION.keys, "seasons", position="season_number"
    )


def points_ratio(careers: DataFrame) -> DataFrame:
    """Compute the ratio of latest-season to first-season points for each player in a snapshot."""
    return compute_latest_to_first_ratio(
        careers, PLAYER_DIMENSION.keys, "seasons", "pts"
    )


def state_changes(inputs: Inputs, season: int) -> DataFrame:
    """Label each player's seasons through `season` as new, continuing, retired or returning."""
    states = build_season_states(inputs, season).select(
        "player_name", "season", "is_active"
    )
    transitions = add_state_transitions(states, PLAYER_DIMENSION.keys, "season")
    return transitions.withColumnRenamed("state", "player_state")


def _group_by_player_and_season(inputs: Inputs) -> GroupedData:
    return inputs.read("player_seasons").groupBy("player_name", "season")


def _with_season_status(snapshots: DataFrame, season: Column) -> DataFrame:
    latest_stats = last_element("seasons")
    return snapshots.withColumns(
        {
            "scoring_class": classify_tiers(latest_stats["pts"], SCORING_CUTS),
            "years_since_last_active": season - latest_stats["season"],
            "current_season": season,
        }
    )


def _publish_history(warehouse: Warehouse, scd: DataFrame, season: int) -> DataFrame:
    column_mapping = {"start_period": "start_season", "end_period": "end_season"}
    return publish_snapshot(
        warehouse, PLAYERS_HISTORY, scd.withColumnsRenamed(column_mapping), season
    )
