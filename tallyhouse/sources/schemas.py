"""Declared schemas of the raw input tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

WEB_EVENTS = """
    url string, referrer string, user_id bigint, device_id bigint, host string,
    event_time timestamp_ntz
"""

LATE_WEB_EVENTS = f"{WEB_EVENTS}, stored_at timestamp_ntz"

DEVICES = """
    device_id bigint,
    browser_type string,
    browser_version_major bigint, browser_version_minor bigint, browser_version_patch bigint,
    device_type string,
    device_version_major bigint, device_version_minor bigint, device_version_patch bigint,
    os_type string,
    os_version_major bigint, os_version_minor bigint, os_version_patch bigint
"""

WEB_MESSAGES = "message_id bigint, arrived_at timestamp_ntz, payload string"

PRODUCT_EVENTS = "user_id bigint, event_type string, value double"

PLAYER_SEASONS = """
    player_name string, age int, height string, weight int, college string, country string,
    draft_year string, draft_round string, draft_number string,
    gp float, pts float, reb float, ast float, netrtg float,
    oreb_pct float, dreb_pct float, usg_pct float, ts_pct float, ast_pct float, season int
"""

TEAMS = """
    team_id bigint, abbreviation string, nickname string, city string, arena string,
    yearfounded int
"""

GAMES = """
    game_id bigint, game_date_est date, game_status_text string,
    home_team_id bigint, visitor_team_id bigint, season int,
    team_id_home bigint, pts_home float, fg_pct_home float, ft_pct_home float,
    fg3_pct_home float, ast_home float, reb_home float,
    team_id_away bigint, pts_away float, fg_pct_away float, ft_pct_away float,
    fg3_pct_away float, ast_away float, reb_away float,
    home_team_wins int
"""

GAME_DETAILS = """
    game_id bigint, team_id bigint, team_abbreviation string, team_city string,
    player_id bigint, player_name string, nickname string,
    start_position string, remark string, minutes_played string,
    fgm float, fga float, fg_pct float, fg3m float, fg3a float, fg3_pct float,
    ftm float, fta float, ft_pct float, oreb float, dreb float, reb float,
    ast float, stl float, blk float, turnovers float, pf float, pts float, plus_minus float
"""

ACTOR_FILMS = """
    actor string, actorid string, film string, film_year int, votes int, rating float,
    filmid string
"""

ARENA_MATCHES = """
    match_id string, mapid string, is_team_game boolean, playlist_id string,
    game_variant_id string, is_match_over boolean, completion_date timestamp_ntz,
    match_duration string, game_mode string, map_variant_id string
"""

MATCH_DETAILS = """
    match_id string, player_gamertag string, player_total_kills int, player_total_deaths int
"""

MATCH_MEDALS = (
    "match_id string, player_gamertag string, medal_id bigint, medal_count int"
)

MAPS_MEDALS = """
    mapid string, medal_id bigint, display_name string, description string, classification string
"""

ORDER_LINES = """
    l_orderkey bigint, l_linenumber int, l_partkey bigint,
    l_quantity double, l_extendedprice double, l_discount double
"""

INPUT_SCHEMAS = {
    "web_events": WEB_EVENTS,
    "late_web_events": LATE_WEB_EVENTS,
    "devices": DEVICES,
    "web_messages": WEB_MESSAGES,
    "events": PRODUCT_EVENTS,
    "player_seasons": PLAYER_SEASONS,
    "teams": TEAMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "actor_films": ACTOR_FILMS,
    "arena_matches": ARENA_MATCHES,
    "match_details": MATCH_DETAILS,
    "match_medals": MATCH_MEDALS,
    "maps_medals": MAPS_MEDALS,
    "lineitem": ORDER_LINES,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_retailprice double",
    "customer": "c_custkey bigint",
}


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string (`name type, name type, ...`) into a `StructType`."""
    return StructType.fromDDL(ddl)
