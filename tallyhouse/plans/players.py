"""Pipeline entry points for the cumulative player dimension."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import players
from tallyhouse.plans.defaults import (
    LATEST_SEASON,
    get_career_inputs,
    create_career_workspace,
)
from tallyhouse.runtime import run_concurrently

PLAYER_STATES_CTES = f"""
counted AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND {LATEST_SEASON}),
lines AS (
    SELECT * FROM (
        SELECT player_name, season,
               if(isnan(pts), NULL, pts) AS pts, if(isnan(ast), NULL, ast) AS ast,
               if(isnan(reb), NULL, reb) AS reb, weight
        FROM counted)
    QUALIFY row_number() OVER (
        PARTITION BY player_name, season ORDER BY pts DESC, ast DESC, reb DESC, weight DESC) = 1),
careers AS (
    SELECT player_name, years.year::INT AS current_season,
           list(struct_pack(season, pts, ast, reb, weight) ORDER BY season) AS seasons
    FROM lines JOIN generate_series(1996, {LATEST_SEASON}) years(year) ON season <= years.year
    GROUP BY ALL),
states AS (
    SELECT *,
           CASE WHEN seasons[-1].pts > 20 THEN 'star' WHEN seasons[-1].pts > 15 THEN 'good'
                WHEN seasons[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
           current_season - seasons[-1].season AS years_since_last_active,
           current_season = seasons[-1].season AS is_active
    FROM careers)
"""


def players_cumulative_load(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Seed the player dimension through the previous season, then incrementally load `season`."""
    inputs, warehouse = create_career_workspace(spark, data_dir)
    players.seed_players(inputs, warehouse, season - 1)
    return players.load_players(inputs, warehouse, season)


EARLIEST_PROFILE_COLUMNS = ", ".join(
    f"first({col_name} ORDER BY season, {col_name} DESC) FILTER ({col_name} IS NOT NULL) AS {col_name}"
    for col_name in players.PROFILE_COLUMNS
)

PLAYERS_CUMULATIVE_LOAD_SQL = f"""
WITH {PLAYER_STATES_CTES},
profiles AS (SELECT player_name, {EARLIEST_PROFILE_COLUMNS} FROM counted GROUP BY ALL)
SELECT profiles.*, seasons, scoring_class, years_since_last_active, is_active, current_season
FROM profiles JOIN states USING (player_name)
WHERE current_season = {LATEST_SEASON}
"""


def players_cumulative_backfill(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Backfill all season snapshots of the player dimension in one batch."""
    return players.backfill_players(*create_career_workspace(spark, data_dir), season)


PLAYERS_CUMULATIVE_BACKFILL_SQL = f"""
WITH {PLAYER_STATES_CTES},
profiles AS (
    SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
           max(draft_year) AS draft_year, max(draft_round) AS draft_round,
           max(draft_number) AS draft_number
    FROM counted GROUP BY ALL)
SELECT profiles.*, seasons, scoring_class, years_since_last_active, is_active, current_season
FROM profiles JOIN states USING (player_name)
"""


def players_scd_backfill(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Backfill all player snapshots, then rebuild the SCD Type 2 scoring class history."""
    inputs, warehouse = create_career_workspace(spark, data_dir)
    players.backfill_players(inputs, warehouse, season)
    return players.rebuild_players_scd(warehouse)


PLAYERS_SCD_BACKFILL_SQL = f"""
WITH {PLAYER_STATES_CTES},
islands AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class ORDER BY current_season) AS island
    FROM states)
SELECT player_name, scoring_class,
       min(current_season) AS start_date, max(current_season) AS end_date
FROM islands GROUP BY player_name, scoring_class, island
"""


def players_scd_incremental(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Seed SCD Type 2 history through the previous season, then merge in the `season` snapshot."""
    inputs, warehouse = create_career_workspace(spark, data_dir)
    seed_tasks = [
        partial(players.seed_players_history, inputs, warehouse, season - 1),
        partial(players.seed_players, inputs, warehouse, season),
    ]
    run_concurrently(spark, seed_tasks)
    return players.merge_players_history(warehouse, season)


PLAYERS_SCD_INCREMENTAL_SQL = f"""
WITH {PLAYER_STATES_CTES},
islands AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS island
    FROM states)
SELECT player_name, scoring_class, is_active, min(islands.current_season) AS start_season,
       max(islands.current_season) AS end_season, {LATEST_SEASON} AS current_season
FROM islands GROUP BY player_name, scoring_class, is_active, island
"""


def player_history_unnest(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Explode the snapshot's season arrays into one row per player and season played."""
    snapshot = players.build_players_snapshot(
        get_career_inputs(spark, data_dir), season
    )
    return players.seasons_played(snapshot)


PLAYER_HISTORY_UNNEST_SQL = f"""
WITH {PLAYER_STATES_CTES}
SELECT player_name,
       row_number() OVER (PARTITION BY player_name ORDER BY season)::INT AS season_number,
       season, pts, ast, reb, weight
FROM lines
"""


def player_points_ratio(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Compute each player's ratio of latest-season points to first-season points."""
    return players.points_ratio(
        players.build_players_snapshot(get_career_inputs(spark, data_dir), season)
    )


PLAYER_POINTS_RATIO_SQL = f"""
WITH {PLAYER_STATES_CTES}
SELECT player_name, first(pts ORDER BY season)::DOUBLE AS first_pts,
       last(pts ORDER BY season)::DOUBLE AS latest_pts,
       latest_pts / if(first_pts = 0, 1, first_pts) AS ratio_most_recent_to_first
FROM lines GROUP BY player_name
"""


def player_state_changes(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Classify each player's state per season as new, continuing, retired or returning."""
    return players.state_changes(get_career_inputs(spark, data_dir), season)


PLAYER_STATE_CHANGES_SQL = f"""
WITH {PLAYER_STATES_CTES}
SELECT this.player_name, this.current_season AS season, this.is_active,
       CASE WHEN prior.player_name IS NULL THEN 'New'
            WHEN this.is_active AND prior.is_active THEN 'Continued Playing'
            WHEN this.is_active THEN 'Returned from Retirement'
            WHEN prior.is_active THEN 'Retired' ELSE 'Stayed Retired' END AS player_state
FROM states this LEFT JOIN states prior
  ON prior.player_name = this.player_name AND prior.current_season = this.current_season - 1
"""
