"""Build the property graph of players, teams and games, and compute player graph metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.properties import property_json, property_map, read_property
from tallyhouse.functions.values import all_not_null, finite_or_null
from tallyhouse.jobs.games import get_top_box_scores, get_max_points
from tallyhouse.operators.networks import (
    find_connected_components,
    find_nearest_sources,
    count_neighbours,
    compute_page_rank,
)
from tallyhouse.operators.property_graph import (
    EDGE_KEY,
    VERTEX_KEY,
    VertexType,
    format_as_edges,
    build_edges,
    build_vertices,
    build_cooccurrence_edges,
    compute_vertex_degrees,
)
from tallyhouse.operators.quality import ConstraintError
from tallyhouse.operators.rows import union_all
from tallyhouse.runtime import cached, truncate_lineage, run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

PLAYER = VertexType("player", "player_id")
TEAM = VertexType("team", "team_id")
GAME = VertexType("game", "game_id")

VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

# Team and game property names, mapped to their source columns.
TEAM_PROPERTIES = {
    "abbreviation": "abbreviation",
    "nickname": "nickname",
    "city": "city",
    "arena": "arena",
    "year_founded": "yearfounded",
}

GAME_PROPERTIES = {
    "date": "game_date_est",
    "season": "season",
    "home_team_id": "home_team_id",
    "visitor_team_id": "visitor_team_id",
    "home_team_wins": "home_team_wins",
}

TEAM_VERTEX = Table(
    "team_vertex",
    "identifier bigint, type string, properties map<string, string>",
    key=["identifier"],
)

VERTICES = Table(
    "vertices",
    "identifier string, type string, properties string",
    key=VERTEX_KEY,
    domains={"type": VERTEX_TYPES},
    partition_by=["type"],
)

EDGES = Table(
    "edges",
    """
    subject_identifier string, subject_type string, object_identifier string, object_type string,
    edge_type string, properties string
    """,
    key=EDGE_KEY,
    domains={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
    partition_by=["edge_type"],
)


def load_team_vertices(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite `team_vertex` with one vertex per team, storing its properties as a map."""
    vertices = build_vertices(inputs.read("teams"), TEAM, property_map(TEAM_PROPERTIES))
    warehouse.overwrite(TEAM_VERTEX, vertices)
    return warehouse.read(TEAM_VERTEX)


def load_player_game_edges(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Upsert one `plays_in` edge per player and game, with box score fields as properties."""
    warehouse.upsert(EDGES, _build_plays_in_edges(inputs))
    return warehouse.read(EDGES, edge_type="plays_in")


def load_player_pair_edges(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Upsert teammate and opponent edges for players who shared a game, and return pair metrics."""
    with cached(get_top_box_scores(inputs, "team_abbreviation")) as box_scores:
        cooccurrences = build_cooccurrence_edges(
            box_scores, "game_id", "player_id", "team_abbreviation", "pts"
        )
        edge_type = F.when(F.col("same_side"), "shares_team").otherwise("plays_against")
        pairs = truncate_lineage(
            cooccurrences.select(
                F.col("left_member").alias("left_player_id"),
                F.col("right_member").alias("right_player_id"),
                edge_type.alias("edge_type"),
                F.col("num_groups").alias("num_games"),
                F.col("left_total").alias("left_points"),
                F.col("right_total").alias("right_points"),
            )
        )
    points = {name: finite_or_null(name) for name in ("left_points", "right_points")}
    left = VertexType("player", "left_player_id")
    right = VertexType("player", "right_player_id")
    properties = property_json({"num_games": "num_games", **points})
    warehouse.upsert(
        EDGES, format_as_edges(pairs, left, right, F.col("edge_type"), properties)
    )
    return pairs


def build_property_graph(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Upsert all vertices with their `plays_in` and `plays_on` edges, and return vertex degrees.

    Raises `ConstraintError` if any stored edge references a missing vertex.
    """
    edges = _build_plays_in_edges(inputs).unionByName(_build_plays_on_edges(inputs))
    upserts = ((VERTICES, _build_all_vertices(inputs)), (EDGES, edges))
    run_concurrently(
        inputs.spark, [partial(warehouse.upsert, table, df) for table, df in upserts]
    )
    degrees = truncate_lineage(
        compute_vertex_degrees(
            warehouse.read(VERTICES), warehouse.read(EDGES), ["plays_in", "plays_on"]
        )
    )
    if missing_vertex := degrees.filter(~F.col("is_vertex")).first():
        raise ConstraintError(
            f"an edge ends at the unknown {missing_vertex.type} {missing_vertex.identifier}"
        )
    return degrees.drop("is_vertex")


def player_scoring_records(warehouse: Warehouse) -> DataFrame:
    """Compute each player's game counts and maximum and mean points from stored edge properties."""
    points = read_property("properties", "pts", "double")
    return warehouse.sql(
        """
        SELECT bigint(subject_identifier) AS player_id, count(*) AS num_games,
               count(pts) AS games_played, max(pts) AS best_pts, avg(pts) AS avg_pts
        FROM {games} GROUP BY subject_identifier
        """,
        games=warehouse.read(EDGES, edge_type="plays_in").withColumn("pts", points),
    )


def teammate_components(inputs: Inputs) -> DataFrame:
    """Find the connected components of the teammate graph. Isolated players form singletons."""
    return _join_to_all_players(
        inputs, find_connected_components(_build_lineups(inputs))
    ).select(
        "player_id",
        F.coalesce("component_id", "player_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def hops_to_star(inputs: Inputs, points: int = 20) -> DataFrame:
    """Count teammate hops from each player to the nearest player averaging more than `points`."""
    star_players = (
        get_max_points(inputs, "player_id", "game_id")
        .groupBy(F.col("player_id").alias("member"))
        .agg(F.avg("pts").alias("average"))
        .filter(F.col("average") > points)
    )
    distances = find_nearest_sources(_build_lineups(inputs), star_players)
    return _join_to_all_players(
        inputs, distances.withColumnRenamed("nearest", "nearest_star_id")
    )


def player_rank(inputs: Inputs, iterations: int = 20) -> DataFrame:
    """Compute weighted PageRank centrality on the graph of players who shared a game."""
    box_scores = inputs.read("game_details").filter(
        all_not_null("game_id", "player_id")
    )
    memberships = box_scores.select(
        F.col("game_id").alias("group"), F.col("player_id").alias("member")
    )
    memberships = truncate_lineage(memberships.distinct())
    ranks = count_neighbours(memberships).join(
        compute_page_rank(memberships, iterations), "member"
    )
    return ranks.withColumnRenamed("member", "player_id")


def _join_to_all_players(inputs: Inputs, metrics: DataFrame) -> DataFrame:
    players = (
        inputs.read("game_details")
        .filter(all_not_null("player_id"))
        .select("player_id")
        .distinct()
    )
    return players.join(
        metrics.withColumnRenamed("member", "player_id"), "player_id", "left"
    )


def _build_lineups(inputs: Inputs) -> DataFrame:
    box_scores = inputs.read("game_details").filter(
        all_not_null("game_id", "team_abbreviation", "player_id")
    )
    member = F.col("player_id").alias("member")
    return truncate_lineage(
        box_scores.select("game_id", "team_abbreviation", member).distinct()
    )


def _build_plays_in_edges(inputs: Inputs) -> DataFrame:
    points = finite_or_null("pts").alias("pts")
    box_scores = inputs.read("game_details").select(
        "player_id", "game_id", points, "start_position", "team_id", "team_abbreviation"
    )
    property_cols = ("start_position", "pts", "team_id", "team_abbreviation")
    return build_edges(
        box_scores,
        PLAYER,
        GAME,
        "plays_in",
        property_json({c: c for c in property_cols}),
    )


def _build_plays_on_edges(inputs: Inputs) -> DataFrame:
    box_scores = inputs.read("game_details").filter(
        all_not_null("player_id", "team_id")
    )
    game_counts = box_scores.groupBy("player_id", "team_id").agg(
        F.count_distinct("game_id").alias("games")
    )
    return format_as_edges(
        game_counts, PLAYER, TEAM, "plays_on", property_json({"num_games": "games"})
    )


def _build_all_vertices(inputs: Inputs) -> DataFrame:
    box_scores = inputs.read("game_details")

    def read_vertices(
        vertex_type: VertexType, table_name: str, properties: dict[str, str]
    ) -> DataFrame:
        """Build vertices from a table, adding IDs found only in box scores with null properties."""
        entities = inputs.read(table_name).select(
            vertex_type.id_column, *properties.values()
        )
        referenced_ids = box_scores.select(vertex_type.id_column).distinct()
        combined = entities.unionByName(referenced_ids, allowMissingColumns=True)
        return build_vertices(combined, vertex_type, property_json(properties))

    player_names = box_scores.select("player_id", "player_name").distinct()
    players = build_vertices(
        player_names, PLAYER, property_json({"player_name": "player_name"})
    )
    teams = read_vertices(TEAM, "teams", TEAM_PROPERTIES)
    games = read_vertices(GAME, "games", GAME_PROPERTIES)
    return union_all([players, teams, games])
