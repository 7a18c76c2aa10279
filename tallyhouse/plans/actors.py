"""Pipelines for the cumulative actor dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import actors
from tallyhouse.plans.defaults import LATEST_FILM_YEAR, create_career_workspace

ACTOR_RUNS_CTES = f"""
counted AS (SELECT * FROM actor_films WHERE film_year BETWEEN 1970 AND {LATEST_FILM_YEAR}),
yearly AS (
    SELECT actorid, years.year::INT AS current_year,
           first(actor ORDER BY film_year DESC, actor DESC) FILTER (actor IS NOT NULL) AS actor,
           bool_or(film_year = years.year) AS is_active,
           round(avg(if(isnan(rating), NULL, rating)) FILTER (film_year = years.year), 4) AS rating
    FROM counted JOIN generate_series(1970, {LATEST_FILM_YEAR}) years(year)
      ON film_year <= years.year
    GROUP BY actorid, years.year),
states AS (
    SELECT *, CASE WHEN rating > 8 THEN 'star' WHEN rating > 7 THEN 'good'
                   WHEN rating > 6 THEN 'average' ELSE 'bad' END AS quality_class
    FROM yearly),
runs AS (
    SELECT last(actor ORDER BY current_year) AS actor, actorid, quality_class, is_active,
           min(current_year) AS start_date, max(current_year) AS end_date,
           end_date = {LATEST_FILM_YEAR} AS is_current
    FROM (SELECT *, current_year - row_number() OVER (
              PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
          FROM states)
    GROUP BY actorid, quality_class, is_active, island)
"""


def actors_cumulative_load(
    spark: SparkSession, data_dir: str, year: int = LATEST_FILM_YEAR
) -> DataFrame:
    """Seed the actor dimension through the previous year, then load `year` incrementally."""
    inputs, warehouse = create_career_workspace(spark, data_dir)
    actors.seed_actors(inputs, warehouse, year - 1)
    return actors.load_actors(inputs, warehouse, year)


ACTORS_CUMULATIVE_LOAD_SQL = f"""
WITH {ACTOR_RUNS_CTES},
filmographies AS (
    SELECT actorid,
           list(struct_pack(film, votes, rating, filmid) ORDER BY film_year, filmid) AS films
    FROM counted GROUP BY ALL)
SELECT actor, actorid, films, quality_class, is_active, current_year
FROM states JOIN filmographies USING (actorid)
WHERE current_year = {LATEST_FILM_YEAR}
"""


def actors_last_class_load(
    spark: SparkSession, data_dir: str, year: int = LATEST_FILM_YEAR
) -> DataFrame:
    """Load the actor dimension, carrying the last active year's class forward for inactive actors."""
    inputs, warehouse = create_career_workspace(spark, data_dir)
    actors.seed_actors(inputs, warehouse, year - 1, keep_class=True)
    return actors.load_actors(inputs, warehouse, year, keep_class=True).drop("films")


ACTORS_LAST_CLASS_LOAD_SQL = f"""
WITH {ACTOR_RUNS_CTES}
SELECT last(actor ORDER BY current_year) AS actor, actorid,
       last(quality_class ORDER BY current_year) FILTER (is_active) AS quality_class,
       last(is_active ORDER BY current_year) AS is_active, max(current_year) AS current_year
FROM states GROUP BY actorid
"""


def actors_scd_backfill(
    spark: SparkSession, data_dir: str, year: int = LATEST_FILM_YEAR
) -> DataFrame:
    """Backfill the full SCD Type 2 history of actors' quality class and activity."""
    return actors.backfill_actors_history(
        *create_career_workspace(spark, data_dir), year
    )


ACTORS_SCD_BACKFILL_SQL = f"WITH {ACTOR_RUNS_CTES} SELECT * FROM runs"


def actors_scd_incremental(
    spark: SparkSession, data_dir: str, year: int = LATEST_FILM_YEAR
) -> DataFrame:
    """Backfill through the previous year, merge `year` and report each SCD record's merge action."""
    inputs, warehouse = create_career_workspace(spark, data_dir)
    actors.backfill_actors_history(inputs, warehouse, year - 1)
    actors.seed_actors(inputs, warehouse, year)
    return actors.merge_actors_history(warehouse, year).drop("actor")


ACTORS_SCD_INCREMENTAL_SQL = f"""
WITH {ACTOR_RUNS_CTES}
SELECT * EXCLUDE (actor),
       CASE WHEN end_date < {LATEST_FILM_YEAR - 1} THEN 'kept'
            WHEN end_date < {LATEST_FILM_YEAR} THEN 'closed'
            WHEN start_date < {LATEST_FILM_YEAR} THEN 'extended'
            WHEN count(*) OVER (PARTITION BY actorid) > 1 THEN 'changed'
            ELSE 'new' END AS merge_action
FROM runs
"""
