"""Pipeline entry points for video game matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import matches
from tallyhouse.plans.defaults import create_workspace
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.inputs import Inputs

MATCH_DAY = date(2016, 1, 1)

TOP_RANKS_SELECT = """
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, label)::INT AS place,
       label, score::DOUBLE AS score
FROM boards QUALIFY place <= 5
"""


def match_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the joined match facts in three sort orders and read back the playlist-sorted copy."""
    export_dir = new_scratch_path(spark, "export")
    matches.export_match_facts(Inputs(spark, data_dir), export_dir)
    return spark.read.parquet(f"{export_dir}/sorted_by_playlist")


MATCH_STAR_EXPORT_SQL = """
SELECT match_id, results.player_gamertag, player_total_kills, playlist_id,
       maps.display_name AS map_name, medals.classification
FROM match_details results JOIN arena_matches USING (match_id) JOIN match_medals USING (match_id)
JOIN maps_medals maps ON maps.mapid = arena_matches.mapid
JOIN maps_medals medals ON medals.medal_id = match_medals.medal_id
"""


def match_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bucketed match tables, then rank players, playlists and maps from them."""
    return matches.run_leaderboards(*create_workspace(spark, data_dir))


MATCH_LEADERBOARDS_SQL = f"""
WITH facts AS ({MATCH_STAR_EXPORT_SQL}),
boards(board, label, score) AS (
    SELECT 'avg_kills', player_gamertag, avg(player_total_kills) FROM facts GROUP BY 2
    UNION ALL SELECT 'playlists', playlist_id, count(*) FROM facts GROUP BY 2
    UNION ALL SELECT 'maps', map_name, count(*) FROM facts GROUP BY 2
    UNION ALL SELECT 'killing_sprees', map_name, count(*) FROM facts
    WHERE classification = 'KillingSpree' GROUP BY 2)
{TOP_RANKS_SELECT}
"""


def match_leaderboards_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players, playlists and maps with each match, result and medal counted once."""
    return matches.unweighted_leaderboards(Inputs(spark, data_dir))


MATCH_LEADERBOARDS_UNWEIGHTED_SQL = f"""
WITH results AS (
    SELECT player_gamertag, max(player_total_kills) AS kills
    FROM match_details JOIN arena_matches USING (match_id) GROUP BY match_id, player_gamertag),
sprees AS (
    SELECT mapid, coalesce(max(medal_count), 1) AS medals
    FROM match_medals JOIN arena_matches USING (match_id)
    WHERE medal_id IN (SELECT medal_id FROM maps_medals WHERE classification = 'KillingSpree')
    GROUP BY mapid, match_id, player_gamertag, medal_id),
scores(board, label, score) AS (
    SELECT 'avg_kills', player_gamertag, avg(kills) FROM results GROUP BY 2
    UNION ALL SELECT 'playlists', playlist_id, count(*) FROM arena_matches GROUP BY 2
    UNION ALL SELECT 'maps', mapid, count(*) FROM arena_matches GROUP BY 2
    UNION ALL SELECT 'killing_sprees', mapid, sum(medals) FROM sprees GROUP BY 2),
boards AS (SELECT * FROM scores WHERE label IS NOT NULL AND score IS NOT NULL)
{TOP_RANKS_SELECT}
"""


def match_bucketed_day_join(
    spark: SparkSession, data_dir: str, day: date = MATCH_DAY
) -> DataFrame:
    """Write matches and results with identical bucketing, then join them for one day."""
    inputs, warehouse = create_workspace(spark, data_dir)
    matches.store_matches_by_day(inputs, warehouse)
    return matches.results_of_day(warehouse, day)


MATCH_BUCKETED_DAY_JOIN_SQL = f"""
SELECT match_details.*, is_team_game, playlist_id, completion_date
FROM match_details JOIN arena_matches USING (match_id)
WHERE completion_date::DATE = DATE '{MATCH_DAY}'
"""


def match_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match counts for the dashboard's five charts."""
    return matches.dashboard_counts(Inputs(spark, data_dir))


MATCH_DASHBOARD_COUNTS_SQL = """
WITH charted(chart, category) AS (
    SELECT 'team_vs_solo', is_team_game::VARCHAR FROM arena_matches
    UNION ALL SELECT 'completion', is_match_over::VARCHAR FROM arena_matches
    UNION ALL SELECT 'playlists', playlist_id FROM arena_matches
    UNION ALL SELECT 'maps', mapid FROM arena_matches
    UNION ALL SELECT 'maps_filtered', mapid FROM arena_matches WHERE is_team_game IS NOT NULL)
SELECT chart, category,
       (SELECT max(display_name) FROM maps_medals WHERE mapid = category AND chart LIKE 'maps%')
           AS map_name,
       num_matches
FROM (SELECT *, count(*) AS num_matches FROM charted GROUP BY ALL)
"""


def match_explorer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of match totals over the exploratory dashboard's four filter dimensions."""
    return matches.build_match_explorer(*create_workspace(spark, data_dir))


MATCH_EXPLORER_EXTRACT_SQL = """
WITH facts AS (
    SELECT match_id FROM arena_matches
    UNION ALL BY NAME
    SELECT match_id, player_gamertag, max(player_total_kills) AS k, max(player_total_deaths) AS d
    FROM match_details GROUP BY ALL
    UNION ALL BY NAME
    SELECT match_id, coalesce(max(medal_count), 1) AS m
    FROM match_medals GROUP BY match_id, player_gamertag, medal_id),
placed AS (
    SELECT *, date_trunc('month', completion_date)::DATE AS month
    FROM facts JOIN arena_matches USING (match_id))
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(month) = 0, 'month', NULL),
           if(grouping(playlist_id) = 0, 'playlist_id', NULL),
           if(grouping(mapid) = 0, 'mapid', NULL),
           if(grouping(is_team_game) = 0, 'is_team_game', NULL)), ''), '(overall)') AS filters,
       month, playlist_id, mapid, is_team_game, count(DISTINCT match_id) AS num_matches,
       count(DISTINCT player_gamertag) AS num_players, coalesce(sum(k), 0)::BIGINT AS kills,
       coalesce(sum(d), 0)::BIGINT AS deaths, coalesce(sum(m), 0)::BIGINT AS medals
FROM placed GROUP BY CUBE (month, playlist_id, mapid, is_team_game) HAVING count(*) > 0
"""
