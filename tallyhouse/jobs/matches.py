"""Video game matches: bucketed tables, leaderboards, the wide export and dashboard counts.

The denormalized fact table has one row per (player result, medal award) pair in a match, so its
size is the product of the two. To avoid that fan-out, results are never joined to raw awards.
Awards are pre-aggregated per match, and the count is used as a weight.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.values import all_not_null
from tallyhouse.operators.rollups import aggregate_levels
from tallyhouse.operators.rows import repeat_rows, split_copies, top_k, union_all
from tallyhouse.operators.skew import HotKeys, fits_broadcast, lookup_join
from tallyhouse.runtime import cached, run_concurrently, get_shuffle_partitions
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.layout import compare_layouts
from tallyhouse.sources.warehouse import Table, Warehouse

BUCKETS = 16
KILLING_SPREE = "KillingSpree"

# Maps each export layout to the column its files are sorted by.
EXPORT_ORDERS = {
    "sorted_by_playlist": "playlist_id",
    "sorted_by_map": "map_name",
    "sorted_by_player": "player_gamertag",
}

BUCKETED_TABLES = {
    "arena_matches": Table("matches_bucketed", schemas.ARENA_MATCHES),
    "match_details": Table("match_details_bucketed", schemas.MATCH_DETAILS),
    "match_medals": Table("match_medals_bucketed", schemas.MATCH_MEDALS),
}

MATCHES_BY_DAY = Table(
    "matches_by_day",
    """
    match_id string, is_team_game boolean, playlist_id string, completion_date timestamp_ntz,
    completion_day date
    """,
    partition_by=["completion_day"],
)

EXPLORER_FILTERS = ("month", "playlist_id", "mapid", "is_team_game")

MATCH_EXPLORER = Table(
    "match_explorer",
    """
    filters string, month date, playlist_id string, mapid string, is_team_game boolean,
    num_matches bigint, num_players bigint, kills bigint, deaths bigint, medals bigint
    """,
    sort_by=["filters", *EXPLORER_FILTERS],
)


def with_bucketing(table: Table, buckets: int = BUCKETS) -> Table:
    """Return the table bucketed by `match_id`. Identically bucketed tables join without a shuffle.

    The bucket count is part of the table name, so files are never read with the wrong count.
    """
    return replace(table, name=f"{table.name}_{buckets}", buckets=(buckets, "match_id"))


def run_leaderboards(
    inputs: Inputs, warehouse: Warehouse, buckets: int = BUCKETS
) -> DataFrame:
    """Write the three match tables with the same bucketing and build the weighted leaderboards."""
    tables = {
        name: with_bucketing(table, buckets) for name, table in BUCKETED_TABLES.items()
    }
    writes = [
        partial(warehouse.overwrite, tables[name], inputs.read(name)) for name in tables
    ]
    run_concurrently(inputs.spark, writes)
    matches, results = (
        warehouse.read(tables[name]) for name in ("arena_matches", "match_details")
    )
    # Awards are aggregated first. Reading by file spreads a skewed match across multiple tasks.
    awards = warehouse.read_files(tables["match_medals"])
    return build_weighted_leaderboards(
        matches, results, awards, inputs.read("maps_medals")
    )


def build_weighted_leaderboards(
    matches: DataFrame,
    results: DataFrame,
    awards: DataFrame,
    lookups: DataFrame,
    places: int = 5,
) -> DataFrame:
    """Rank the top players, playlists, maps and killing-spree maps in the denormalized facts.

    Every fact row counts, so each match is weighted by its result count times its award count.
    """
    spree_awards = F.when(F.col("classification") == KILLING_SPREE, F.col("awards"))
    awards_per_match = (
        _count_awards(awards, lookups)
        .groupBy("match_id")
        .agg(F.sum("awards").alias("awards"), F.sum(spree_awards).alias("sprees"))
    )
    weights = _with_map_names(matches, lookups).join(awards_per_match, "match_id")

    def build_entry(board: str, label_col: str, awards_col: str) -> Column:
        fact_count = (F.col("listings").cast("double") * F.col(awards_col)).alias(
            "facts"
        )
        return F.struct(
            F.lit(board).alias("board"), F.col(label_col).alias("label"), fact_count
        )

    entries = F.array(
        build_entry("avg_kills", "player_gamertag", "awards"),
        build_entry("playlists", "playlist_id", "awards"),
        build_entry("maps", "map_name", "awards"),
        build_entry("killing_sprees", "map_name", "sprees"),
    )
    fact_count = F.col("facts")
    kills = F.col("player_total_kills")
    mean_kills = F.sum(fact_count * kills) / F.sum(
        F.when(kills.isNotNull(), fact_count)
    )
    score = F.when(F.col("board") == "avg_kills", mean_kills).otherwise(
        F.sum(fact_count)
    )
    scores = (
        lookup_join(results.drop("player_total_deaths"), weights, ["match_id"])
        .select(kills, F.inline(entries))
        .filter(fact_count.isNotNull())
        .groupBy("board", "label")
        .agg(score.alias("score"))
    )
    return _top_k_per_leaderboard(scores, places)


def unweighted_leaderboards(inputs: Inputs, places: int = 5) -> DataFrame:
    """Build the four leaderboards, counting each match, result and award once."""
    matches = inputs.read("arena_matches")
    max_kills = (
        inputs.read("match_details")
        .filter(all_not_null("match_id", "player_gamertag", "player_total_kills"))
        .groupBy("match_id", "player_gamertag")
        .agg(F.max("player_total_kills").alias("kills"))
    )
    player_kills = lookup_join(
        max_kills, matches.select("match_id"), ["match_id"], "left_semi"
    )

    spree_medals = inputs.read("maps_medals").filter(
        F.col("classification") == KILLING_SPREE
    )
    awards = inputs.read("match_medals")
    sprees = (
        lookup_join(
            awards,
            spree_medals.select("medal_id").distinct(),
            ["medal_id"],
            "left_semi",
        )
        .groupBy("match_id", "player_gamertag", "medal_id")
        .agg(F.coalesce(F.max("medal_count"), F.lit(1)).alias("medals"))
        .groupBy("match_id")
        .agg(F.sum("medals").alias("medals"))
        .join(matches, "match_id")
    )

    def aggregate_scores(df: DataFrame, label_col: str, score: Column) -> DataFrame:
        grouped = df.filter(all_not_null(label_col)).groupBy(
            F.col(label_col).alias("label")
        )
        return grouped.agg(score.cast("double").alias("score"))

    leaderboards = {
        "avg_kills": aggregate_scores(player_kills, "player_gamertag", F.avg("kills")),
        "playlists": aggregate_scores(matches, "playlist_id", F.count("*")),
        "maps": aggregate_scores(matches, "mapid", F.count("*")),
        "killing_sprees": aggregate_scores(sprees, "mapid", F.sum("medals")),
    }
    return _top_k_per_leaderboard(union_all(leaderboards, "board"), places)


def export_match_facts(inputs: Inputs, folder: str) -> DataFrame:
    """Write the denormalized facts to `folder` once per sort order and report each layout's size.

    Identical rows are shuffled and sorted as one row with a count, and only expanded on write.
    """
    lookups = inputs.read("maps_medals")
    match_awards = (
        _with_map_names(inputs.read("arena_matches"), lookups)
        .join(_count_awards(inputs.read("match_medals"), lookups), "match_id")
        .withColumn("copies", F.col("listings") * F.col("awards"))
        .select("match_id", "playlist_id", "map_name", "classification", "copies")
    )
    results = inputs.read("match_details").drop("player_total_deaths")
    weighted_facts = split_copies(
        lookup_join(results, match_awards, ["match_id"]), "copies"
    )
    with cached(
        weighted_facts.repartition(get_shuffle_partitions(inputs.spark))
    ) as facts:
        # This action also materializes the cache, so the writers don't each try to populate it.
        num_rows = facts.agg(F.zeroifnull(F.sum("copies"))).first()[0]
        layouts = {
            name: repeat_rows(facts.sortWithinPartitions(column), "copies")
            for name, column in EXPORT_ORDERS.items()
        }
        return compare_layouts(layouts, folder, num_rows)


def store_matches_by_day(
    inputs: Inputs, warehouse: Warehouse, buckets: int = BUCKETS
) -> None:
    """Overwrite the matches (partitioned by day) and results tables with the same bucketing."""
    day = F.to_date("completion_date")
    matches = inputs.read("arena_matches").withColumn("completion_day", day)
    outputs = (
        (MATCHES_BY_DAY, matches),
        (BUCKETED_TABLES["match_details"], inputs.read("match_details")),
    )
    writes = [
        partial(warehouse.overwrite, with_bucketing(table, buckets), df)
        for table, df in outputs
    ]
    run_concurrently(inputs.spark, writes)


def results_of_day(
    warehouse: Warehouse, day: date, buckets: int = BUCKETS
) -> DataFrame:
    """Join one day's stored matches to their player results.

    The matches are broadcast if they fit. Otherwise this uses a bucketed join, unless a hot key
    holds two buckets' worth of rows and has to be split across tasks.
    """
    matches = warehouse.read(
        with_bucketing(MATCHES_BY_DAY, buckets), completion_day=day
    )
    results = warehouse.read(with_bucketing(BUCKETED_TABLES["match_details"], buckets))
    matches = matches.drop("completion_day")
    if fits_broadcast(matches):
        return results.join(F.broadcast(matches), "match_id")
    return HotKeys.find(results, ["match_id"], min_share=2 / buckets).join(
        results, matches
    )


def dashboard_counts(inputs: Inputs) -> DataFrame:
    """Compute the match counts for the dashboard's five charts in a single scan."""
    matches = inputs.read("arena_matches").withColumn(
        "in_filter", all_not_null("is_team_game")
    )
    charts = {
        "team_vs_solo": ["is_team_game"],
        "completion": ["is_match_over"],
        "playlists": ["playlist_id"],
        "maps": ["mapid"],
        "maps_filtered": ["mapid", "in_filter"],
    }
    counts = aggregate_levels(
        matches, charts, [F.count("*").alias("num_matches")], label="chart"
    )
    map_names = (
        inputs.read("maps_medals")
        .groupBy("mapid")
        .agg(F.max("display_name").alias("map_name"))
    )
    flag = F.coalesce("is_team_game", "is_match_over").cast("string")
    category = F.coalesce(flag, "playlist_id", "mapid").alias("category")
    return (
        counts.filter(F.coalesce("in_filter", F.lit(True)))
        .join(map_names, "mapid", "left")
        .select("chart", category, "map_name", "num_matches")
    )


def build_match_explorer(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rebuild the dashboard's totals for every combination of its four filters.

    Distinct player counts are non-additive, so each combination is its own grouping set, named in
    `filters`. Results and awards are deduplicated by taking the maximum of each measure.
    """
    player_col = "player_gamertag"

    def max_or_default(column: str, default: int) -> Column:
        return F.coalesce(F.max(column), F.lit(default))

    results = inputs.read("match_details").groupBy("match_id", player_col)
    results = results.agg(
        max_or_default("player_total_kills", 0).alias("kills"),
        max_or_default("player_total_deaths", 0).alias("deaths"),
    )
    awards = (
        inputs.read("match_medals")
        .groupBy("match_id", player_col, "medal_id")
        .agg(max_or_default("medal_count", 1).alias("medals"))
        .groupBy("match_id")
        .agg(F.sum("medals").alias("medals"))
    )
    matches = inputs.read("arena_matches")
    matches = matches.withColumn("month", month_start(F.to_date("completion_date")))
    matches = matches.select("match_id", *EXPLORER_FILTERS)
    per_match = matches.join(awards, "match_id", "left").withColumn(
        "num_matches", F.lit(1)
    )
    per_result = lookup_join(
        results, matches, ["match_id"], hot_as_in=inputs.read("match_details")
    )

    # Pre-aggregate to the finest grain before rows are expanded into the sixteen grouping sets.
    sums = [
        F.zeroifnull(F.sum(c)).alias(c)
        for c in ("num_matches", "kills", "deaths", "medals")
    ]
    facts = per_match.unionByName(per_result, allowMissingColumns=True)
    preaggregated = facts.groupBy(*EXPLORER_FILTERS, player_col).agg(*sums)
    grouping_sets = {
        ",".join(subset) or "(overall)": subset
        for size in range(len(EXPLORER_FILTERS) + 1)
        for subset in combinations(EXPLORER_FILTERS, size)
    }
    measures = [*sums, F.count_distinct(player_col).alias("num_players")]
    warehouse.overwrite(
        MATCH_EXPLORER,
        aggregate_levels(preaggregated, grouping_sets, measures, "filters"),
    )
    return warehouse.read(MATCH_EXPLORER)


def _with_map_names(matches: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each match to every `map_name` of its map, with the lookup row count as `listings`."""
    by_map_name = lookups.filter(all_not_null("mapid")).groupBy(
        "mapid", F.col("display_name").alias("map_name")
    )
    name_counts = by_map_name.agg(F.count("*").alias("listings"))
    return lookup_join(
        matches.select("match_id", "mapid", "playlist_id"), name_counts, ["mapid"]
    )


def _count_awards(awards: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count awards per match and medal `classification`, once per matching medal lookup row."""
    medal_counts = (
        lookups.filter(all_not_null("medal_id"))
        .groupBy("medal_id", "classification")
        .count()
    )
    joined = lookup_join(
        awards.select("match_id", "medal_id"), medal_counts, ["medal_id"]
    )
    return joined.groupBy("match_id", "classification").agg(
        F.sum("count").alias("awards")
    )


def _top_k_per_leaderboard(scores: DataFrame, places: int) -> DataFrame:
    order_by = [F.desc_nulls_last("score"), F.asc_nulls_last("label")]
    return top_k(scores, ["board"], order_by, places).select(
        "board", "place", "label", "score"
    )
