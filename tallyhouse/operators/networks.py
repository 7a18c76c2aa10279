"""Algorithms on co-membership graphs, where two members are adjacent if they share a group.

The input has one row per group and `member`, with no nulls. The remaining columns form the group
key. Pairwise edges are never materialized: values are aggregated from members to groups and joined
back, so a group of n members needs n rows rather than n squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merging import find_new_entities
from tallyhouse.operators.property_graph import build_member_pairs
from tallyhouse.operators.rows import collect_sorted, union_all
from tallyhouse.operators.skew import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    materialize_lookup,
)
from tallyhouse.runtime import cached, truncate_lineage, get_shuffle_partitions

ITERATIONS_PER_CHECKPOINT = 2
LEVELS_PER_CHECKPOINT = 32


class _LeaderAssignment(NamedTuple):
    """A mapping from each `vertex` to the `leader` it merges into, with a row count upper bound."""

    mapping: DataFrame
    max_rows: int

    def relabel(self, rows: DataFrame, column: str) -> DataFrame:
        labels = self.mapping.select(
            F.col("vertex").alias(column), F.col("leader").alias("_label")
        )
        joined = lookup_join(rows, labels, [column], "left", self.max_rows)
        return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each member's `component_id` (the component's smallest member) and `component_size`.

    Uses randomized contraction: vertices get pseudo-random ranks and merge into a nearby
    low-ranking vertex, repeating until no edges remain. Each iteration removes a large share of
    the vertices, so even a long path takes a logarithmic number of progressively cheaper
    iterations. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    group_keys = memberships.drop("member").columns
    hubs = memberships.groupBy(*group_keys).agg(F.min("member").alias("hub"))
    edges = truncate_lineage(
        _symmetrize_edges(lookup_join(memberships, hubs, group_keys), "member", "hub")
    )
    assignments = []
    while num_edges := edges.count():
        leaders = _choose_leaders(edges, num_edges, seed=len(assignments))
        edges = truncate_lineage(
            _symmetrize_edges(
                leaders.relabel(leaders.relabel(edges, "vertex"), "other")
            )
        )
        assignments.append(leaders)

    # Compose the assignments in reverse order so that the smallest tables are joined first.
    while len(assignments) > 1:
        later = assignments.pop()
        earlier = assignments.pop()
        assignments.append(
            earlier._replace(mapping=later.relabel(earlier.mapping, "leader"))
        )
    members = memberships.select("member", F.col("member").alias("root")).distinct()
    labelled = truncate_lineage(
        assignments[0].relabel(members, "root") if assignments else members
    )
    components = labelled.groupBy("root").agg(
        F.min("member").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labelled, components, ["root"]).drop("root")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable member's `nearest` source and its distance in `hops`.

    `sources` has one row per source `member`. Ties go to the smallest source. Breadth-first search
    runs until no new members are reached. The graph is undirected, so only the last two levels can
    be revisited. The frontier and its adjacent groups are broadcast when small enough.
    """
    group_keys = memberships.drop("member").columns
    nearest = F.min("nearest").alias("nearest")
    frontier = truncate_lineage(
        sources.select("member", F.col("member").alias("nearest"))
    )
    previous_frontier = frontier.limit(0)
    max_groups_per_member = (
        memberships.groupBy("member").count().agg(F.max("count")).first()[0] or 0
    )
    levels = []
    with (
        _prepartition_for_joins(memberships, ["member"]) as join_on_member,
        _prepartition_for_joins(memberships, group_keys) as join_on_group,
    ):
        for hops in count():
            levels.append(
                frontier.select("member", F.lit(hops).alias("hops"), "nearest")
            )
            if not (size := frontier.count()):
                break
            if len(levels) == LEVELS_PER_CHECKPOINT:
                levels = [truncate_lineage(union_all(levels).repartition("member"))]
            groups = join_on_member(frontier, size).groupBy(*group_keys).agg(nearest)
            reached = (
                join_on_group(groups, size * max_groups_per_member)
                .groupBy("member")
                .agg(nearest)
            )
            unvisited = find_new_entities(
                reached, frontier.unionByName(previous_frontier), ["member"]
            )
            previous_frontier, frontier = frontier, truncate_lineage(unvisited)
    return union_all(levels)


def compute_page_rank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each non-isolated member's PageRank `score`, weighting edges by shared group count.

    The group key must be a single `group` column of the same type as `member`. Scores start at 1
    and always sum to the number of non-isolated members. In each iteration, a member contributes
    equally to a `pool` for each of its groups, then sums those pools' totals. A private pool with
    a negative weight (`draw`) subtracts the member's own contributions.
    """
    group_sizes = memberships.groupBy("group").agg((F.count("*") - 1).alias("others"))
    shared_groups = lookup_join(
        memberships, group_sizes.filter(F.col("others") > 0), ["group"]
    )
    members = truncate_lineage(
        shared_groups.groupBy("member").agg(
            F.sum("others").alias("links"), F.count("*").alias("groups")
        )
    )

    def build_pool_edges(
        rows: DataFrame, pool_column: str, weight: Column
    ) -> DataFrame:
        pool_key = (F.col(pool_column).alias("pool"), (weight < 0).alias("is_private"))
        return rows.select(*pool_key, "member", "links", weight.alias("draw"))

    group_edges = build_pool_edges(
        lookup_join(shared_groups, members, ["member"]), "group", F.lit(1)
    )
    edges = truncate_lineage(
        group_edges.unionByName(build_pool_edges(members, "member", -F.col("groups")))
    )
    contribution_sum = F.sum(F.col("score") / F.col("links")).alias("paid")
    score = (1 - damping + damping * F.sum(F.col("paid") * F.col("draw"))).alias(
        "score"
    )
    scores = members.select("member", F.lit(1.0).alias("score"))
    with (
        _prepartition_for_joins(edges.drop("draw"), ["member"]) as join_on_member,
        _prepartition_for_joins(
            edges.drop("links"), ["pool", "is_private"]
        ) as join_on_pool,
    ):
        for iteration in range(1, iterations + 1):
            pool_totals = (
                join_on_member(scores)
                .groupBy("pool", "is_private")
                .agg(contribution_sum)
            )
            scores = join_on_pool(pool_totals).groupBy("member").agg(score)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = truncate_lineage(scores)
    return scores


def count_neighbours(memberships: DataFrame, crowd_size: int = 256) -> DataFrame:
    """Count the distinct members that share a `group` with each non-isolated member.

    Returns an exact `num_neighbours`. Groups of at most `crowd_size` members are collected into
    arrays; larger groups never are. Instead, members of exactly the same large groups form an
    equivalence class, and their neighbours in those groups are counted from the sizes of
    overlapping classes.
    """
    large_groups = materialize_lookup(
        memberships.groupBy("group").count().filter(F.col("count") > crowd_size)
    )
    large_group_members = lookup_join(memberships, large_groups, ["group"], "left_semi")
    member_classes = materialize_lookup(
        collect_sorted(large_group_members, ["member"], "group", "crowds")
    )
    small_group_members = lookup_join(memberships, large_groups, ["group"], "left_anti")
    with_classes = lookup_join(small_group_members, member_classes, ["member"], "left")
    member_lists = collect_sorted(
        with_classes, ["group"], F.struct("member", "crowds"), "roster"
    )
    own_large_groups = F.col("one.crowds")
    non_overlapping = F.filter(
        "roster",
        lambda other: ~F.arrays_overlap(own_large_groups, other["crowds"]).eqNullSafe(
            True
        ),
    )
    candidates = F.when(own_large_groups.isNull(), F.col("roster.member")).otherwise(
        non_overlapping["member"]
    )
    adjacency = (
        member_lists.select("roster").distinct().withColumn("one", F.explode("roster"))
    )
    adjacency = adjacency.select(
        "one.member", F.array_remove(candidates, F.col("one.member")).alias("met")
    )
    hot_members = materialize_lookup(
        memberships.groupBy("member").count().filter(F.col("count") > crowd_size)
    )
    small_group_counts = _count_distinct_neighbours(
        adjacency.filter(F.size("met") > 0), hot_members, memberships
    )
    if member_classes.isEmpty():
        return small_group_counts
    large_group_counts = lookup_join(
        member_classes, _count_large_group_neighbours(member_classes), ["crowds"]
    ).drop("crowds")
    total = F.sum("num_neighbours").alias("num_neighbours")
    return (
        small_group_counts.unionByName(large_group_counts).groupBy("member").agg(total)
    )


def _count_distinct_neighbours(
    adjacency: DataFrame, hot_members: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count the distinct neighbours across each member's `met` arrays.

    The arrays of `hot_members` are exploded and distributed by neighbour to avoid skew.
    """
    regular_df, skewed_df = (
        lookup_join(adjacency, hot_members, ["member"], how, hot_as_in=memberships)
        for how in ("left_anti", "left_semi")
    )
    union_size = F.size(F.array_distinct(F.flatten(F.collect_list("met")))).alias(
        "num_neighbours"
    )
    distinct_count = F.count_distinct("met").alias("num_neighbours")
    skewed_counts = (
        skewed_df.withColumn("met", F.explode("met"))
        .groupBy("member")
        .agg(distinct_count)
    )
    return (
        regular_df.repartition("member")
        .groupBy("member")
        .agg(union_size)
        .unionByName(skewed_counts)
    )


def _count_large_group_neighbours(member_classes: DataFrame) -> DataFrame:
    """For each distinct set of large groups (`crowds`), count a member's neighbours in them."""
    classes = member_classes.groupBy("crowds").agg(F.count("*").alias("size"))
    overlaps = build_member_pairs(
        classes.withColumn("group", F.explode("crowds")), "group", "crowds"
    )
    both_directions = F.array(
        F.struct("left.crowds", "right.size"), F.struct("right.crowds", "left.size")
    )
    adjacent_sizes = (
        overlaps.select("left", "right").distinct().select(F.inline(both_directions))
    )
    num_neighbours = (F.sum("size") - 1).alias("num_neighbours")
    return adjacent_sizes.unionByName(classes).groupBy("crowds").agg(num_neighbours)


@contextmanager
def _prepartition_for_joins(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[..., DataFrame]]:
    """Partition and cache `rows` with hot keys salted, and yield a function for repeated joins.

    The function takes a lookup table with one row per key. The table is broadcast if its row
    count is given and passes the size check.
    """
    hot_keys = HotKeys.find(rows, keys)
    partitioned = hot_keys.spread(rows).repartition(
        get_shuffle_partitions(rows.sparkSession), *hot_keys.join_columns
    )

    def join(lookup: DataFrame, size: int | None = None) -> DataFrame:
        if size is not None and fits_broadcast(lookup, size):
            return cached_df.join(F.broadcast(lookup), list(keys))
        return cached_df.join(
            hot_keys.replicate(lookup).hint("merge"), hot_keys.join_columns
        )

    with cached(partitioned.sortWithinPartitions(*hot_keys.join_columns)) as cached_df:
        # Spark's planner uses a cached table's partitioning only after the cache is materialized.
        cached_df.count()
        yield join


def _symmetrize_edges(
    edges: DataFrame, one: str = "vertex", other: str = "other"
) -> DataFrame:
    def build_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("vertex"), F.col(dst).alias("other"))

    without_self_loops = edges.filter(F.col(one) != F.col(other))
    return without_self_loops.select(
        F.inline(F.array(build_edge(one, other), build_edge(other, one)))
    ).distinct()


def _choose_leaders(edges: DataFrame, size: int, seed: int) -> _LeaderAssignment:
    """Assign each vertex a leader through its lowest-ranked neighbour.

    The leader is the lowest-ranked vertex among that neighbour and its own neighbours. Looking two
    hops ahead lets a hub and all its spokes merge in a single iteration.
    """
    vertex_rank = F.xxhash64("vertex", F.lit(seed))
    neighbour_rank = F.xxhash64("other", F.lit(seed))
    min_neighbour = F.min_by("other", neighbour_rank)
    local_min = F.when(vertex_rank < F.min(neighbour_rank), F.col("vertex")).otherwise(
        min_neighbour
    )
    candidates = edges.groupBy("vertex").agg(
        min_neighbour.alias("asked"), local_min.alias("leader")
    )
    first_hop = candidates.select("vertex", F.col("asked").alias("leader"))
    # A checkpoint inherits Spark's size estimate. Without measuring the actual size, the estimate
    # would be raised to a power in every iteration until the arithmetic stalls query planning.
    return _LeaderAssignment(
        materialize_lookup(
            _LeaderAssignment(candidates, size).relabel(first_hop, "leader")
        ),
        size,
    )
