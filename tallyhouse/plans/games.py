"""Pipeline entry points for basketball games and box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import games
from tallyhouse.plans.defaults import LATEST_SEASON, get_career_inputs
from tallyhouse.plans.players import PLAYER_STATES_CTES
from tallyhouse.sources.inputs import Inputs

MERGED_GAMES_CTE = """
merged AS (
    SELECT game_id, max(game_date_est) AS played_on, max(season) AS season,
           max(home_team_id) AS home, max(visitor_team_id) AS visitor,
           CASE max(home_team_wins) WHEN 1 THEN home WHEN 0 THEN visitor END AS winner
    FROM games GROUP BY game_id)
"""


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box-score rows by game, team and player."""
    return games.deduped_lines(Inputs(spark, data_dir))


GAME_DETAILS_DEDUPE_SQL = """
SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details
ORDER BY if(isnan(pts), NULL, pts) DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
"""


def scoring_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points by player-team and player-season and wins by team, and flag the leaders."""
    return games.scoring_rollups(Inputs(spark, data_dir))


SCORING_ROLLUPS_SQL = f"""
WITH {MERGED_GAMES_CTE},
lines AS (
    SELECT * FROM (
        SELECT game_id, team_id, player_id, max(if(NOT isnan(pts), pts, 0))::DOUBLE AS pts
        FROM game_details
        WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN merged USING (game_id)),
totals AS (
    SELECT 'player_team' AS aggregation_level, player_id, team_id, NULL::INT AS season,
           sum(pts) AS total_points, NULL::BIGINT AS wins
    FROM lines GROUP BY player_id, team_id
    UNION ALL
    SELECT 'player_season', player_id, NULL, season, sum(pts), NULL
    FROM lines GROUP BY player_id, season
    UNION ALL
    SELECT 'team', NULL, team_id, NULL, sum(pts), count(DISTINCT game_id) FILTER (winner = team_id)
    FROM lines GROUP BY team_id)
SELECT *, rank() OVER (
    PARTITION BY aggregation_level ORDER BY coalesce(wins, total_points) DESC) = 1 AS is_leader
FROM totals
"""


def team_best_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's highest win count over a rolling 90-game window."""
    return games.team_best_stretch(Inputs(spark, data_dir))


TEAM_BEST_STRETCH_SQL = f"""
WITH {MERGED_GAMES_CTE},
team_games AS (SELECT home AS team_id, * FROM merged UNION SELECT visitor, * FROM merged),
stretches AS (
    SELECT *, count(*) FILTER (winner = team_id) OVER (
        PARTITION BY team_id ORDER BY played_on, game_id ROWS 89 PRECEDING) AS wins
    FROM team_games WHERE team_id IS NOT NULL AND played_on IS NOT NULL)
SELECT team_id, count(*) AS num_games, max(wins) AS most_wins,
       first(game_id ORDER BY wins DESC, played_on, game_id) AS end_game_id
FROM stretches GROUP BY ALL
"""


def player_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest streak of games with more than 10 points."""
    return games.scoring_streaks(Inputs(spark, data_dir))


PLAYER_SCORING_STREAKS_SQL = f"""
WITH {MERGED_GAMES_CTE},
played AS (
    SELECT player_id, game_id, played_on,
           count(*) FILTER (pts > 10 AND NOT isnan(pts)) > 0 AS scored
    FROM game_details JOIN merged USING (game_id)
    WHERE player_id IS NOT NULL AND played_on IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY played_on, game_id)
            - row_number() OVER (PARTITION BY player_id, scored ORDER BY played_on, game_id)
              AS island
    FROM played),
streaks AS (
    SELECT player_id, count(*) AS streak, min(played_on) AS start_date, max(played_on) AS end_date
    FROM islands WHERE scored GROUP BY player_id, island
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY streak DESC, island) = 1)
SELECT player_id, count(*) AS num_games, coalesce(streak, 0) AS longest_streak, start_date, end_date
FROM played LEFT JOIN streaks USING (player_id) GROUP BY ALL
"""


def points_by_scoring_class(
    spark: SparkSession, data_dir: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Aggregate box-score points by season and the player's scoring class as of that season."""
    return games.points_by_scoring_class(get_career_inputs(spark, data_dir), season)


POINTS_BY_SCORING_CLASS_SQL = f"""
WITH {PLAYER_STATES_CTES}, {MERGED_GAMES_CTE},
box AS (
    SELECT DISTINCT ON (game_id, player_id)
           player_id, player_name, season, if(isnan(pts), NULL, pts) AS points
    FROM game_details JOIN merged USING (game_id)
    WHERE player_id IS NOT NULL AND season IS NOT NULL
    ORDER BY points DESC NULLS LAST, player_name DESC NULLS LAST)
SELECT season, coalesce(scoring_class, 'unknown') AS scoring_class, count(*) AS num_lines,
       count(DISTINCT player_id) AS num_players, sum(coalesce(points, 0)::DOUBLE) AS total_points
FROM box LEFT JOIN states ON states.player_name = box.player_name AND current_season = season
GROUP BY 1, 2
"""
