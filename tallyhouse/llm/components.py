"""Connected components for grouping duplicates from pairwise matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import new_scratch_path


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `child` to a `parent` that is the smallest id in its connected component.

    `edges` has the same two columns, with the smaller id as `parent`. Each iteration keeps only a
    child's smallest parent, reparents its other parents to that one, and pointer-jumps to the
    grandparent. This halves path lengths; components already linked directly to their root take one
    iteration. Each iteration is checkpointed to shared storage, so executor loss reruns at most one.
    """
    spark = edges.sparkSession

    def checkpoint(df: DataFrame) -> DataFrame:
        path = new_scratch_path(spark, "links")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    edges = checkpoint(edges.select("child", "parent"))
    while True:
        min_parents = edges.groupBy("child").agg(F.min("parent").alias("best"))
        grandparents = min_parents.select(
            F.col("child").alias("best"), F.col("best").alias("above")
        )
        joined = lookup_join(edges, min_parents, ["child"])
        parents = edges.select(F.col("parent").alias("best"))
        joined = lookup_join(joined, grandparents, ["best"], "left", hot_as_in=parents)
        is_extra_parent = F.col("parent") != F.col("best")
        updated = joined.select(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("child"))
            .alias("child"),
            F.coalesce("above", "best").alias("parent"),
            (is_extra_parent | F.col("above").isNotNull()).alias("moved"),
        )
        updated = checkpoint(
            updated.groupBy("child", "parent").agg(F.bool_or("moved").alias("moved"))
        )
        edges = updated.drop("moved")
        if not updated.filter("moved").count():
            return edges
