"""Default reporting periods and scratch workspaces for the predefined pipelines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Warehouse

RUN_DATE = date(2023, 3, 31)
LATEST_SEASON = 2022
LATEST_FILM_YEAR = 2021

# The pipelines read career data from these years onward. The underlying jobs accept any year.
CAREER_YEAR_FILTERS = {
    "player_seasons": "season >= 1996",
    "actor_films": "film_year >= 1970",
}


def create_workspace(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    """Return the raw tables in `data_dir` and an empty scratch warehouse."""
    return Inputs(spark, data_dir), Warehouse.scratch(spark)


def get_career_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return the raw tables in `data_dir`, with seasons and films filtered by `CAREER_YEAR_FILTERS`."""
    return Inputs(spark, data_dir, filters=CAREER_YEAR_FILTERS)


def create_career_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Warehouse]:
    """Return the inputs from `get_career_inputs` and an empty scratch warehouse."""
    return get_career_inputs(spark, data_dir), Warehouse.scratch(spark)
