"""Pipeline entry points for the property graph of players, teams and games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import graph
from tallyhouse.plans.defaults import create_workspace
from tallyhouse.sources.inputs import Inputs

TEAMMATES_CTES = """
players AS (SELECT DISTINCT player_id FROM game_details WHERE player_id IS NOT NULL),
teammates AS (
    SELECT DISTINCT one.player_id, other.player_id AS mate
    FROM game_details one JOIN game_details other USING (game_id, team_abbreviation)
    WHERE one.player_id <> other.player_id)
"""


def team_vertices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one vertex per team, with a property map."""
    return graph.load_team_vertices(*create_workspace(spark, data_dir))


TEAM_VERTICES_LOAD_SQL = """
SELECT DISTINCT ON (team_id) team_id AS identifier, 'team' AS type,
       map(['abbreviation', 'nickname', 'city', 'arena', 'year_founded'],
           [abbreviation, nickname, city, arena, yearfounded::VARCHAR]) AS properties
FROM teams WHERE team_id IS NOT NULL
ORDER BY abbreviation DESC, nickname DESC, city DESC, arena DESC, yearfounded DESC
"""


def player_game_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one `plays_in` edge per player and game, with box-score properties as JSON."""
    return graph.load_player_game_edges(*create_workspace(spark, data_dir))


PLAYER_GAME_EDGES_LOAD_SQL = """
SELECT DISTINCT ON (player_id, game_id)
       player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       to_json(struct_pack(start_position, pts, team_id, team_abbreviation))::VARCHAR AS properties
FROM (SELECT * REPLACE (if(isfinite(pts), pts::VARCHAR::DOUBLE, NULL) AS pts) FROM game_details)
WHERE player_id IS NOT NULL AND game_id IS NOT NULL
ORDER BY pts DESC, start_position DESC, team_id DESC, team_abbreviation DESC
"""


def player_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `plays_in` edges, then aggregate them into scoring statistics per player."""
    inputs, warehouse = create_workspace(spark, data_dir)
    graph.load_player_game_edges(inputs, warehouse)
    return graph.player_scoring_records(warehouse)


PLAYER_SCORING_RECORDS_SQL = """
SELECT player_id, count(*) AS num_games, count(points) AS games_played, max(points) AS best_pts,
       avg(points) AS avg_pts
FROM (SELECT player_id, max(pts) FILTER (isfinite(pts))::VARCHAR::DOUBLE AS points
      FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL
      GROUP BY player_id, game_id)
GROUP BY player_id
"""


def player_pair_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load teammate and opponent edges between all players who appeared in the same game."""
    return graph.load_player_pair_edges(*create_workspace(spark, data_dir))


PLAYER_PAIR_EDGES_LOAD_SQL = """
WITH lines AS (
    SELECT DISTINCT ON (game_id, player_id)
           game_id, player_id, if(isnan(pts), NULL, pts)::DOUBLE AS points,
           team_abbreviation AS side
    FROM game_details ORDER BY points DESC, side DESC)
SELECT one.player_id AS left_player_id, other.player_id AS right_player_id,
       if(one.side = other.side, 'shares_team', 'plays_against') AS edge_type,
       count(*) AS num_games, sum(one.points) AS left_points, sum(other.points) AS right_points
FROM lines one JOIN lines other USING (game_id) WHERE one.player_id > other.player_id GROUP BY ALL
"""


def property_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the full property graph, and return each vertex's degree."""
    return graph.build_property_graph(*create_workspace(spark, data_dir))


PROPERTY_GRAPH_BUILD_SQL = """
WITH degrees AS (
    SELECT player_id AS id, 'player' AS type, count(DISTINCT game_id) AS plays_in_edges,
           count(DISTINCT team_id) AS plays_on_edges
    FROM game_details GROUP BY player_id
    UNION ALL
    SELECT game_id, 'game', count(DISTINCT player_id), 0
    FROM games FULL JOIN game_details USING (game_id) GROUP BY game_id
    UNION ALL
    SELECT team_id, 'team', 0, count(DISTINCT player_id)
    FROM teams FULL JOIN game_details USING (team_id) GROUP BY team_id)
SELECT id::VARCHAR AS identifier, * EXCLUDE (id) FROM degrees WHERE id IS NOT NULL
"""


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return graph.teammate_components(Inputs(spark, data_dir))


TEAMMATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {TEAMMATES_CTES},
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM players
    WHERE player_id NOT IN (SELECT player_id FROM teammates WHERE mate < player_id)
    UNION
    SELECT mate, origin FROM reached JOIN teammates USING (player_id) WHERE mate > origin)
SELECT player_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY player_id
"""


def teammate_hops_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's shortest-path distance to any star scorer in the teammate graph."""
    return graph.hops_to_star(Inputs(spark, data_dir))


TEAMMATE_HOPS_TO_STAR_SQL = f"""
WITH RECURSIVE {TEAMMATES_CTES},
scored AS (
    SELECT player_id, max(if(isnan(pts), NULL, pts)) AS points FROM game_details
    WHERE player_id IS NOT NULL AND game_id IS NOT NULL GROUP BY player_id, game_id),
reached(player_id, hops, nearest_star_id) USING KEY (player_id) AS (
    SELECT player_id, 0, player_id FROM scored GROUP BY player_id HAVING avg(points) > 20
    UNION ALL
    SELECT mate, min(hops) + 1, min(nearest_star_id) FROM reached JOIN teammates USING (player_id)
    WHERE mate NOT IN (SELECT player_id FROM recurring.reached) GROUP BY mate)
SELECT * FROM players LEFT JOIN reached USING (player_id)
"""


def player_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank, weighting edges by the number of shared games."""
    return graph.player_rank(Inputs(spark, data_dir))


PLAYER_GRAPH_RANK_SQL = """
WITH RECURSIVE played AS (SELECT DISTINCT game_id, player_id FROM game_details),
links AS (
    SELECT one.player_id, other.player_id AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY one.player_id) AS share
    FROM played one JOIN played other USING (game_id)
    WHERE one.player_id <> other.player_id GROUP BY one.player_id, other.player_id),
ranks(iteration, player_id, num_neighbours, score) AS (
    SELECT 0, player_id, count(*), 1::DOUBLE FROM links GROUP BY player_id
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), 0.15 + 0.85 * sum(score * share)
    FROM ranks JOIN links USING (player_id) WHERE iteration < 20 GROUP BY iteration, neighbour)
SELECT player_id, num_neighbours, score FROM ranks WHERE iteration = 20
"""
