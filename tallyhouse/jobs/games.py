"""Reports on basketball games and their box scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null, nan_to_null
from tallyhouse.jobs.players import build_season_states
from tallyhouse.operators.history import backfill_scd2, lookup_scd2
from tallyhouse.operators.ordered import find_max_rolling_sum, longest_streak
from tallyhouse.operators.rollups import aggregate_levels
from tallyhouse.operators.rows import dedupe_by_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import truncate_lineage
from tallyhouse.sources.inputs import Inputs

BOX_SCORE_KEY = ("game_id", "team_id", "player_id")


def deduplicate_games(inputs: Inputs) -> DataFrame:
    """Deduplicate games by `game_id`, taking the maximum of each column independently."""
    columns = (
        "game_date_est",
        "season",
        "home_team_id",
        "visitor_team_id",
        "home_team_wins",
    )
    return (
        inputs.read("games")
        .groupBy("game_id")
        .agg(*(F.max(name).alias(name) for name in columns))
    )


def get_max_points(inputs: Inputs, *keys: str, missing: int | None = None) -> DataFrame:
    """Return the maximum `pts` grouped by `keys`, replacing null and NaN points with `missing`."""
    points = F.coalesce(nan_to_null("pts"), F.lit(missing))
    box_scores = inputs.read("game_details").filter(all_not_null(*keys))
    return box_scores.groupBy(*keys).agg(F.max(points).alias("pts"))


def get_top_box_scores(inputs: Inputs, detail_col: str) -> DataFrame:
    """Return `pts` and `detail_col` from the top row per game and player, ranked by both."""
    box_scores = inputs.read("game_details").filter(
        all_not_null("game_id", "player_id")
    )
    projected = box_scores.select(
        "game_id", "player_id", nan_to_null("pts").alias("pts"), detail_col
    )
    return dedupe_by_key(projected, ["game_id", "player_id"])


def deduped_lines(inputs: Inputs) -> DataFrame:
    """Deduplicate box scores by game, team and player, keeping the highest-scoring row intact."""
    return dedupe_by_key(
        inputs.read("game_details"), BOX_SCORE_KEY, [nan_to_null("pts")]
    )


def scoring_rollups(inputs: Inputs) -> DataFrame:
    """Aggregate points by player/team and player/season, and wins by team, flagging the leaders."""
    result = F.col("home_team_wins")
    winner = F.when(result == 1, F.col("home_team_id")).when(
        result == 0, F.col("visitor_team_id")
    )
    games = deduplicate_games(inputs).select(
        "game_id", "season", winner.alias("winner")
    )
    box_scores = lookup_join(
        get_max_points(inputs, *BOX_SCORE_KEY, missing=0), games, ["game_id"], "left"
    )

    # Aggregate teams by game first so each win is counted once rather than once per player.
    grouping_sets = {
        "player_team": ["player_id", "team_id"],
        "player_season": ["player_id", "season"],
        "team": ["team_id", "game_id"],
    }
    box_scores = box_scores.withColumn("won", F.col("winner") == F.col("team_id"))
    measures = [F.sum("pts").alias("points"), F.bool_or("won").alias("won")]
    level = F.col("aggregation_level")
    totals = truncate_lineage(
        aggregate_levels(box_scores, grouping_sets, measures)
        .groupBy(level, "player_id", "team_id", "season")
        .agg(
            F.sum("points").alias("total_points"),
            F.when(level == "team", F.count_if("won")).alias("wins"),
        )
    )
    score = F.coalesce(F.col("wins").cast("double"), "total_points")
    # Safe to broadcast: one row for each of the three levels, regardless of input size.
    best_per_level = totals.groupBy(level).agg(F.max(score).alias("best"))
    with_best = totals.join(F.broadcast(best_per_level), "aggregation_level")
    return with_best.select(
        *totals.columns, (score == F.col("best")).alias("is_leader")
    )


def team_best_stretch(inputs: Inputs, length: int = 90) -> DataFrame:
    """Find each team's maximum win count over a rolling window of `length` games."""

    def won_as(team_col: str, result: int) -> Column:
        return (F.col(team_col) == F.col("team_id")) & (
            F.col("home_team_wins") == result
        )

    team_ids = F.array_distinct(
        F.array_compact(F.array("home_team_id", "visitor_team_id"))
    )
    dated_games = deduplicate_games(inputs).filter(all_not_null("game_date_est"))
    games = dated_games.withColumn("team_id", F.explode(team_ids))
    won = (won_as("home_team_id", 1) | won_as("visitor_team_id", 0)).cast("int")
    return find_max_rolling_sum(
        games, ["team_id"], ["game_date_est", "game_id"], won, length
    ).select(
        "team_id",
        F.col("num_rows").alias("num_games"),
        F.col("best_total").alias("most_wins"),
        F.col("last.game_id").alias("end_game_id"),
    )


def scoring_streaks(inputs: Inputs, points: int = 10) -> DataFrame:
    """Find each player's longest streak of games scoring more than `points`.

    Sitting out a game (null `pts`) ends the streak.
    """
    dates = (
        deduplicate_games(inputs)
        .select("game_id", "game_date_est")
        .filter(all_not_null("game_date_est"))
    )
    games = lookup_join(
        get_max_points(inputs, "player_id", "game_id"), dates, ["game_id"]
    )
    above_threshold = F.col("pts") > points
    return longest_streak(
        games, ["player_id"], ["game_date_est", "game_id"], above_threshold
    ).select(
        "player_id",
        F.col("num_rows").alias("num_games"),
        "longest_streak",
        F.col("first.game_date_est").alias("start_date"),
        F.col("last.game_date_est").alias("end_date"),
    )


def points_by_scoring_class(inputs: Inputs, season: int) -> DataFrame:
    """Aggregate box score points by season and each player's point-in-time scoring class."""
    states = build_season_states(inputs, season)
    history = backfill_scd2(states, ["player_name"], "season", ["scoring_class"])
    seasons = (
        deduplicate_games(inputs)
        .select("game_id", "season")
        .filter(all_not_null("season"))
    )
    player_totals = (
        lookup_join(get_top_box_scores(inputs, "player_name"), seasons, ["game_id"])
        .groupBy("player_name", "player_id", "season")
        .agg(F.count("*").alias("lines"), F.sum(F.zeroifnull("pts")).alias("points"))
    )
    return (
        lookup_scd2(
            player_totals, history, ["player_name"], "season", ["scoring_class"]
        )
        .fillna("unknown", ["scoring_class"])
        .groupBy("season", "scoring_class")
        .agg(
            F.sum("lines").alias("num_lines"),
            F.count_distinct("player_id").alias("num_players"),
            F.sum("points").alias("total_points"),
        )
    )
