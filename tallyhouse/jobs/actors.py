"""The cumulative actor dimension and its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.values import classify_tiers, nan_to_null
from tallyhouse.jobs.snapshots import (
    MissingPeriodError,
    read_previous_snapshot,
    publish_snapshot,
    read_snapshot,
    list_loaded_periods,
)
from tallyhouse.operators.cumulative import (
    CumulativeDimension,
    advance_snapshot,
    build_snapshot_as_of,
    forward_fill_periods,
    rewind_history,
)
from tallyhouse.operators.history import backfill_scd2, scd2_rewind, merge_scd2
from tallyhouse.operators.rows import dedupe_by_key
from tallyhouse.runtime import truncate_lineage
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

# Exclusive lower bounds on the mean rating for each quality class. The default class is "bad".
QUALITY_CUTS = ((8, "star"), (7, "good"), (6, "average"))
QUALITY_CLASSES = ("star", "good", "average", "bad")

ACTOR_DIMENSION = CumulativeDimension(
    keys=["actorid"],
    period="film_year",
    history="films",
    latest=["actor", "quality_class"],
)
TRACKED_COLUMNS = ("quality_class", "is_active")
SCD_PERIOD_COLUMNS = {"start_period": "start_date", "end_period": "end_date"}

ACTORS = Table(
    "actors",
    """
    actor string, actorid string,
    films array<struct<film: string, votes: int, rating: float, filmid: string>>,
    quality_class string, is_active boolean, current_year int
    """,
    key=["actorid", "current_year"],
    domains={"quality_class": QUALITY_CLASSES},
    partition_by=["current_year"],
)

# Partitioned by end year so that a merge rewrites only the open SCD2 versions.
ACTORS_HISTORY = Table(
    "actors_history_scd",
    """
    actor string, actorid string, quality_class string, is_active boolean,
    start_date int, end_date int, is_current boolean
    """,
    key=["actorid", "start_date"],
    domains={"quality_class": QUALITY_CLASSES},
    partition_by=["end_date"],
)


def aggregate_actor_years(inputs: Inputs) -> DataFrame:
    """Return one row per actor and active year, with that year's films, name and quality class."""
    film = F.struct("film", "votes", "rating", "filmid").alias("item")
    # Ratings are stored as floats. Rounding keeps a mean of exactly 7 from counting as above 7.
    mean_rating = F.round(F.avg(nan_to_null("rating")), 4)
    return (
        inputs.read("actor_films")
        .groupBy("actorid", "film_year")
        .agg(
            F.sort_array(F.collect_list(F.struct("filmid", film)))["item"].alias(
                "films"
            ),
            F.max("actor").alias("actor"),
            classify_tiers(mean_rating, QUALITY_CUTS).alias("quality_class"),
        )
    )


def build_yearly_states(
    inputs: Inputs, end_year: int, keep_class: bool = False
) -> DataFrame:
    """Return each actor's name, class and `is_active` per `film_year`, without the film arrays."""
    window = Window.partitionBy("actorid").orderBy("film_year")
    actor_years = aggregate_actor_years(inputs).withColumn(
        "actor", F.last("actor", ignorenulls=True).over(window)
    )
    states = forward_fill_periods(
        actor_years.drop("films"), ACTOR_DIMENSION.keys, "film_year", end_year
    )
    return _fill_inactive_quality_class(states, keep_class)


def seed_actors(
    inputs: Inputs, warehouse: Warehouse, year: int, keep_class: bool = False
) -> DataFrame:
    """Write the snapshot for `year` from full history to bootstrap incremental loads."""
    snapshot = build_snapshot_as_of(
        aggregate_actor_years(inputs), ACTOR_DIMENSION, year
    )
    return publish_snapshot(
        warehouse, ACTORS, _fill_inactive_quality_class(snapshot, keep_class), year
    )


def load_actors(
    inputs: Inputs, warehouse: Warehouse, year: int, keep_class: bool = False
) -> DataFrame:
    """Incrementally load `year` from the previous snapshot and that year's films.

    Actors with no films that year are rated "bad", unless `keep_class` is set to carry their
    previous quality class forward.
    """
    current = aggregate_actor_years(inputs).filter(F.col("film_year") == year)

    def rewind(existing: DataFrame) -> DataFrame:
        # The film struct has no year field, so match this year's films by id.
        film_ids = current.select("actorid", F.col("films.filmid").alias("ids"))
        joined = existing.join(film_ids, "actorid", "left").withColumn(
            "ids", F.coalesce("ids", F.array())
        )
        return rewind_history(
            joined, "films", lambda film: ~F.array_contains("ids", film["filmid"])
        )

    snapshot = advance_snapshot(
        read_previous_snapshot(warehouse, ACTORS, year, rewind),
        current,
        ACTOR_DIMENSION,
    )
    return publish_snapshot(
        warehouse, ACTORS, _fill_inactive_quality_class(snapshot, keep_class), year
    )


def backfill_actors_history(
    inputs: Inputs, warehouse: Warehouse, year: int, keep_class: bool = False
) -> DataFrame:
    """Overwrite the SCD2 table with each actor's class and activity history through `year`."""
    states = build_yearly_states(inputs, year, keep_class)
    versions = backfill_scd2(
        states, ACTOR_DIMENSION.keys, "film_year", TRACKED_COLUMNS, carry=["actor"]
    )
    warehouse.overwrite(
        ACTORS_HISTORY,
        ACTORS_HISTORY.gather(versions.withColumnsRenamed(SCD_PERIOD_COLUMNS)),
    )
    return warehouse.read(ACTORS_HISTORY)


def merge_actors_history(warehouse: Warehouse, year: int) -> DataFrame:
    """Merge the stored snapshot for `year` into the SCD2 table."""
    return merge_actor_states(warehouse, read_snapshot(warehouse, ACTORS, year), year)


def merge_actor_states(
    warehouse: Warehouse, snapshot: DataFrame, year: int
) -> DataFrame:
    """Upsert a yearly snapshot into the SCD2 table and return all versions with `merge_action`.

    Open versions are first rolled back to the previous year, so re-merging the latest year is
    idempotent. Earlier years have already been merged and are skipped.
    """
    years = list_loaded_periods(warehouse, ACTORS_HISTORY)
    if years and years[-1] < year - 1:
        raise MissingPeriodError(
            f"{ACTORS_HISTORY.name} ends in {years[-1]}, not {year - 1}"
        )
    if years and years[-1] > year:
        return warehouse.read(ACTORS_HISTORY).withColumn("merge_action", F.lit("kept"))

    recent = warehouse.read(ACTORS_HISTORY).filter(F.col("end_date") >= year - 1)
    recent = recent.withColumnsRenamed(
        {table_col: scd_col for scd_col, table_col in SCD_PERIOD_COLUMNS.items()}
    )
    open_versions = dedupe_by_key(scd2_rewind(recent, year - 1), ACTOR_DIMENSION.keys)
    merged = truncate_lineage(
        merge_scd2(
            open_versions,
            snapshot,
            ACTOR_DIMENSION.keys,
            year,
            TRACKED_COLUMNS,
            carry=["actor"],
        )
        .withColumnsRenamed(SCD_PERIOD_COLUMNS)
        .withColumn("is_current", F.col("end_date") == year)
    )
    # Extended versions move to a new partition. Write it first so that a failure between the two
    # writes cannot lose rows. It only leaves duplicates, which the next merge removes.
    for end in (year, year - 1):
        warehouse.publish(
            ACTORS_HISTORY, merged.filter(F.col("end_date") == end), end_date=end
        )
    closed_versions = warehouse.read(ACTORS_HISTORY).filter(
        F.col("end_date") < year - 1
    )
    return closed_versions.withColumn("merge_action", F.lit("kept")).unionByName(merged)


def _fill_inactive_quality_class(states: DataFrame, keep_class: bool) -> DataFrame:
    if keep_class:
        return states
    quality_class = F.when(F.col("is_active"), F.col("quality_class")).otherwise("bad")
    return states.withColumn("quality_class", quality_class)
