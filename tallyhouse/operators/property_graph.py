"""Build property graph vertices and edges from tables that may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null
from tallyhouse.operators.rows import dedupe_by_key
from tallyhouse.operators.skew import lookup_join, materialize_lookup
from tallyhouse.runtime import get_shuffle_partitions

VERTEX_KEY = ("identifier", "type")
EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)


class VertexType(NamedTuple):
    """A vertex type and the name of its ID column."""

    type: str
    id_column: str


def build_vertices(
    df: DataFrame,
    vertex_type: VertexType,
    properties: Column,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Build one vertex per non-null ID, taking all `properties` from a single input row."""
    deduplicated = dedupe_by_key(
        df.filter(all_not_null(vertex_type.id_column)),
        [vertex_type.id_column],
        order_by,
    )
    return deduplicated.select(
        F.col(vertex_type.id_column).alias("identifier"),
        F.lit(vertex_type.type).alias("type"),
        properties.alias("properties"),
    )


def format_as_edges(
    df: DataFrame,
    subject: VertexType,
    target: VertexType,
    edge_type: Column | str,
    properties: Column,
) -> DataFrame:
    """Project `df` onto the edges table schema. The input must already have one row per edge."""
    return df.select(
        F.col(subject.id_column).cast("string").alias("subject_identifier"),
        F.lit(subject.type).alias("subject_type"),
        F.col(target.id_column).cast("string").alias("object_identifier"),
        F.lit(target.type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"),
        properties.alias("properties"),
    )


def build_edges(
    df: DataFrame,
    subject: VertexType,
    target: VertexType,
    edge_type: str,
    properties: Column,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Build one edge per pair of non-null IDs, taking all `properties` from a single input row."""
    id_columns = [subject.id_column, target.id_column]
    deduplicated = dedupe_by_key(
        df.filter(all_not_null(*id_columns)), id_columns, order_by
    )
    return format_as_edges(deduplicated, subject, target, edge_type, properties)


def build_member_pairs(
    df: DataFrame, group_key: str, member_key: str, tile_size: int = 256
) -> DataFrame:
    """Return each group's unique member pairs as structs `left` (the greater member) and `right`.

    Use this only when the pairs themselves are needed. The input has one row per group and member.
    For groups larger than `tile_size`, the self-join is split into square tiles handled by
    separate tasks, so per-task memory and work do not depend on group size.
    """
    num_tiles = F.ceil(F.count("*") / tile_size).cast("int").alias("_tiles")
    large_groups = materialize_lookup(
        df.groupBy(group_key).agg(num_tiles).filter(F.col("_tiles") > 1)
    )
    with_tile_counts = lookup_join(df, large_groups, [group_key], "left").fillna(
        1, ["_tiles"]
    )
    member_tile = F.pmod(F.xxhash64(member_key), F.col("_tiles")).cast("int")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    member_struct = F.struct(*(name for name in df.columns if name != group_key))
    join_keys = [group_key, "_row", "_column"]

    def build_join_side(name: str, tile_row: Column, tile_column: Column) -> DataFrame:
        # A fixed partition count keeps a small input from being coalesced into a few tasks
        # before the join multiplies its row count.
        coordinates = (tile_row.alias("_row"), tile_column.alias("_column"))
        members = with_tile_counts.select(
            group_key, *coordinates, member_struct.alias(name)
        )
        return members.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    right = build_join_side("right", all_tiles, member_tile).hint("merge")
    pairs = build_join_side("left", member_tile, all_tiles).join(right, join_keys)
    return pairs.filter(F.col("left")[member_key] > F.col("right")[member_key]).drop(
        "_row", "_column"
    )


def build_cooccurrence_edges(
    df: DataFrame, group_key: str, member_key: str, side_column: str, value_column: str
) -> DataFrame:
    """Count the groups shared by each member pair, split by whether they were on the `same_side`.

    Returns `left_member`, `right_member`, `num_groups` and each member's sum of `value_column` as
    `left_total` and `right_total`. `same_side` is false if either member's side is null.
    """
    left, right = F.col("left"), F.col("right")
    pairs = build_member_pairs(
        df.select(group_key, member_key, side_column, value_column),
        group_key,
        member_key,
    )
    return pairs.groupBy(
        left[member_key].alias("left_member"),
        right[member_key].alias("right_member"),
        F.coalesce(left[side_column] == right[side_column], F.lit(False)).alias(
            "same_side"
        ),
    ).agg(
        F.count("*").alias("num_groups"),
        F.sum(left[value_column]).alias("left_total"),
        F.sum(right[value_column]).alias("right_total"),
    )


def compute_vertex_degrees(
    vertices: DataFrame, edges: DataFrame, edge_types: Sequence[str]
) -> DataFrame:
    """Count each vertex's incident edges by type, in columns named `<edge type>_edges`.

    Edge endpoints missing from `vertices` also get a row, with `is_vertex` set to false.
    """
    endpoints = (
        F.struct(
            F.col(f"{role}_identifier").alias("identifier"),
            F.col(f"{role}_type").alias("type"),
        )
        for role in ("subject", "object")
    )
    vertex_refs = edges.select(F.inline(F.array(*endpoints)), "edge_type").unionByName(
        vertices.select(*VERTEX_KEY), allowMissingColumns=True
    )
    return vertex_refs.groupBy(*VERTEX_KEY).agg(
        *(
            F.count_if(F.col("edge_type") == edge_type).alias(f"{edge_type}_edges")
            for edge_type in edge_types
        ),
        F.bool_or(F.col("edge_type").isNull()).alias("is_vertex"),
    )
