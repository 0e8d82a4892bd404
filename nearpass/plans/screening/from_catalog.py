"""Compute events directly from a catalog, for callers that do not need the intermediate states."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nearpass.motion.grid import MotionModel, TimeGrid
from nearpass.motion.sgp4 import sgp4
from nearpass.plans.screening.events import screen
from nearpass.plans.screening.rules import STANDARD_RULES, ScreeningRules
from nearpass.plans.states.propagation import (
    CATALOG_DAY,
    comes_by_orbit,
    propagate,
    sampled_states,
)
from nearpass.sources.owners import owners_in
from nearpass.sources.tables import read_table


def screen_catalog(
    catalog: DataFrame,
    owners: DataFrame,
    grid: TimeGrid,
    model: MotionModel,
    rules: ScreeningRules = STANDARD_RULES,
) -> DataFrame:
    """Propagate a catalog over a time grid and return its ranked events.

    States are never materialised. For a large catalog they are computed twice, so that only the few with a neighbour
    are shuffled. Skewed cells are detected from a sample of the catalog's rows.
    """
    sampler = partial(sampled_states, catalog, grid, model)
    return screen(
        propagate(catalog, grid, model).states,
        catalog,
        owners,
        rules,
        sampler,
        comes_by_orbit(model),
    )


def screen_catalog_sgp4(
    spark: SparkSession, tables_dir: str, start: datetime = CATALOG_DAY
) -> DataFrame:
    """Return the stored catalog's close approaches under SGP4 for the week from ``start``, with names and owners."""
    owners = owners_in(read_table(spark, tables_dir, "object_registry"))
    return screen_catalog(
        read_table(spark, tables_dir, "tle_catalog"), owners, TimeGrid(start), sgp4
    )
