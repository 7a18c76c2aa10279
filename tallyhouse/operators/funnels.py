"""Same-day funnel and visit-pair analysis without self-joining a user's visits.

A visit is a distinct combination of `user_id`, `event_time` and `url`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import HotKeys, lookup_join, materialize_lookup
from tallyhouse.runtime import truncate_lineage, get_shuffle_partitions

USER_DAY_KEY = ("user_id", "event_date")
BLOCK_KEY = (*USER_DAY_KEY, "block")


def compute_funnel_conversion(
    events: DataFrame, target_url: str, min_visits: int = 100
) -> DataFrame:
    """Compute each URL's share of visits followed by a same-day visit to `target_url`.

    A visit counts only if the same user has a later visit that day. Only URLs with more than
    `min_visits` counted visits and at least one conversion are returned. This needs just two
    timestamps per user-day: the last visit and the last visit to `target_url`.
    """
    event_time = F.col("event_time")
    visits = events.filter(all_not_null("user_id")).select(
        *USER_DAY_KEY, event_time, "url"
    )
    last_visit_times = visits.groupBy(*USER_DAY_KEY).agg(
        F.max(event_time).alias("last_visit"),
        F.max(F.when(F.col("url") == target_url, event_time)).alias("last_goal"),
    )
    return (
        lookup_join(visits, last_visit_times, USER_DAY_KEY)
        .filter(event_time < F.col("last_visit"))
        .select(
            "user_id",
            event_time,
            "url",
            (event_time < F.col("last_goal")).alias("converts"),
        )
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").alias("num_visits"),
            (F.count_if("converts") / F.count("*")).alias("conversion_rate"),
        )
        .filter((F.col("num_visits") > min_visits) & (F.col("conversion_rate") > 0))
    )


def compute_step_funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the user-days that visit each step's URL strictly after reaching the previous step.

    Returns `num_user_days` and `pct_of_started` per `step`. Using the earliest qualifying visit
    never excludes a later step, so each step needs only one timestamp per user-day.
    """
    event_time = F.col("event_time")
    step_dfs = []
    for url in steps:
        visits = events.filter(all_not_null("user_id") & (F.col("url") == url)).select(
            *USER_DAY_KEY, event_time
        )
        if step_dfs:
            visits = lookup_join(visits, step_dfs[-1], USER_DAY_KEY).filter(
                event_time > F.col("reached_at")
            )
        step_dfs.append(
            truncate_lineage(
                visits.groupBy(*USER_DAY_KEY).agg(F.min(event_time).alias("reached_at"))
            )
        )

    def summarize_step(step: int, url: str) -> Column:
        num_reached = F.count_if(F.col("step") == step)
        num_started = F.count_if(F.col("step") == 1)
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(url).alias("url"),
            num_reached.alias("num_user_days"),
            F.try_divide(num_reached, num_started).alias("pct_of_started"),
        )

    completed_steps = union_all(
        [df.select(F.lit(n).alias("step")) for n, df in enumerate(step_dfs, 1)]
    )
    summaries = F.array(
        *(summarize_step(step, url) for step, url in enumerate(steps, 1))
    )
    return completed_steps.agg(summaries.alias("reports")).select(F.inline("reports"))


def count_visit_pairs(events: DataFrame, block_size: int = 64) -> DataFrame:
    """Count pairs of a user's visit to `url` and a strictly later same-day visit to `later_url`.

    Returns `num_pairs` and the distinct user count `num_users`. Each user-day is split into
    consecutive blocks of about `block_size` visits; most fit in a single block. Timestamps are
    compared only within a block. Earlier blocks contribute one running count per URL, so no task
    or array holds an entire high-volume user-day. URLs are encoded as numeric IDs and decoded
    only after the pairs are aggregated.
    """
    visits = events.filter(all_not_null("user_id", "url")).select(
        *USER_DAY_KEY, "event_time", "url"
    )
    urls = visits.select("url").distinct()
    url_lookup = materialize_lookup(
        urls.withColumn("id", F.monotonically_increasing_id())
    )
    large_user_days = materialize_lookup(
        visits.groupBy(*USER_DAY_KEY).count().filter(F.col("count") > block_size)
    )
    encoded = (
        lookup_join(visits, url_lookup, ["url"])
        .withColumn("url", F.col("id"))
        .drop("id")
    )
    regular_df, skewed_df = (
        lookup_join(encoded, large_user_days, USER_DAY_KEY, how, hot_as_in=visits)
        for how in ("left_anti", "left_semi")
    )
    regular_df = regular_df.withColumn("block", F.lit(0))
    skewed_df = _assign_blocks(skewed_df.distinct(), block_size)
    pairs = (
        _pairs_within_blocks(
            regular_df.unionByName(
                skewed_df.filter(~F.col("is_flood")).drop("is_flood")
            )
        )
        .unionByName(_pairs_across_blocks(skewed_df))
        .groupBy("url", "later_url")
        .agg(
            F.sum("pairs").alias("num_pairs"),
            F.count_distinct("user_id").alias("num_users"),
        )
    )
    for url_column in ("url", "later_url"):
        renamed_lookup = url_lookup.withColumnRenamed("url", url_column)
        pairs = (
            pairs.withColumnRenamed(url_column, "id")
            .join(renamed_lookup, "id")
            .drop("id")
        )
    return pairs.select("url", "later_url", "num_pairs", "num_users")


def _assign_blocks(visits: DataFrame, block_size: int) -> DataFrame:
    """Number each user-day's blocks from 0, latest first. Equal timestamps share a block.

    `is_flood` flags timestamps with at least `2 * block_size` visits. Each spans a block number
    that no other timestamp uses and is assigned to that block, so its visits, which form no pairs
    with each other, are never collected into an array.
    """
    timestamp_key = [*USER_DAY_KEY, "event_time"]
    reverse_time = F.col("event_date").cast("timestamp_ntz") - F.col("event_time")
    ranked = add_running_totals(
        visits.withColumn("backwards", reverse_time),
        USER_DAY_KEY,
        ["backwards"],
        place=F.lit(1),
    )
    hot_timestamps = materialize_lookup(
        ranked.groupBy(*timestamp_key).count().filter(F.col("count") >= 2 * block_size)
    )
    is_hot_timestamp = all_not_null("count")
    block = F.floor((F.col("place") - 1) / block_size) - is_hot_timestamp.cast("int")
    joined = lookup_join(ranked, hot_timestamps, timestamp_key, "left")
    return joined.select(
        *visits.columns, block.alias("block"), is_hot_timestamp.alias("is_flood")
    )


def _pairs_within_blocks(visits: DataFrame) -> DataFrame:
    blocks = (
        visits.repartition(get_shuffle_partitions(visits.sparkSession), *BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("event_time", "url"))).alias("visits"))
        .select("user_id", "visits.event_time", "visits.url")
    )
    exploded = blocks.select("*", F.posexplode("url").alias("at", "later_url"))
    num_earlier_visits = F.array_position("event_time", F.get("event_time", "at")) - 1
    earlier_url = F.explode(F.slice("url", 1, num_earlier_visits.cast("int")))
    return exploded.select(
        "user_id", earlier_url.alias("url"), "later_url", F.lit(1).alias("pairs")
    )


def _pairs_across_blocks(visits: DataFrame) -> DataFrame:
    counts = visits.groupBy(*BLOCK_KEY, "url").count()
    url_window = Window.partitionBy(*USER_DAY_KEY, "url").orderBy(F.desc("block"))
    # Forward-fill each URL's running count from the following block through its next occurrence.
    running_columns = {
        "so_far": F.sum("count").over(url_window),
        "until": F.lead("block", default=0).over(url_window),
    }
    earlier_counts = (
        counts.withColumns(running_columns)
        .filter(F.col("block") > 0)
        .withColumn("block", F.explode(F.sequence("until", F.col("block") - 1)))
        .select(*BLOCK_KEY, "url", "so_far")
    )
    hot_keys = HotKeys.find(visits, BLOCK_KEY)
    later_counts = hot_keys.spread(counts.withColumnRenamed("url", "later_url"))
    num_partitions = get_shuffle_partitions(visits.sparkSession)
    earlier_counts = hot_keys.replicate(earlier_counts).repartition(
        num_partitions, *hot_keys.join_columns
    )
    num_pairs = (F.col("so_far") * F.col("count")).alias("pairs")
    return earlier_counts.join(later_counts, hot_keys.join_columns).select(
        "user_id", "url", "later_url", num_pairs
    )
