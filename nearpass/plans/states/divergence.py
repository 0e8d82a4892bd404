"""Divergence of the two-body model from SGP4, showing how long it remains a usable approximation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, struct

from nearpass.functions.times import DAY, elapsed_micros
from nearpass.functions.vectors import is_finite, position
from nearpass.motion.grid import TimeGrid
from nearpass.motion.kepler import two_body_at
from nearpass.motion.sgp4 import sgp4
from nearpass.operators.rows import with_pushdown_barrier, break_codegen_stage
from nearpass.plans.catalog.element_sets import get_latest_sets
from nearpass.plans.states.propagation import CATALOG_DAY, spread_over_tasks
from nearpass.schemas import POSITION
from nearpass.sources.tables import read_table


def compute_divergence(
    catalog: DataFrame, grid: TimeGrid, limit_km: float = 5.0
) -> DataFrame:
    """Aggregate the models' position difference, and the share under ``limit_km``, by forecast day and object type.

    Uses each object's latest element set, at the timestamps for which SGP4 returns a state. Both models are
    evaluated on the same row to avoid joining two state tables.
    """
    elements, _ = spread_over_tasks(
        get_latest_sets(catalog, carry=["object_type"]), grid
    )
    sgp4_states = sgp4(elements, grid).select(
        *elements.columns, "state_time", struct(*POSITION).alias("by_sgp4")
    )
    position_errors = with_pushdown_barrier(
        two_body_at(break_codegen_stage(sgp4_states)),
        gap=(position() - position("by_sgp4")).length(),
    )
    forecast_day = (
        floor(elapsed_micros(lit(grid.start), "state_time") / DAY)
        .cast("int")
        .alias("forecast_day")
    )
    return (
        position_errors.filter(is_finite("gap"))
        .groupBy(forecast_day, "object_type")
        .agg(
            count("*").alias("states"),
            avg("gap").alias("mean_gap_km"),
            F.max("gap").alias("max_gap_km"),
            avg((col("gap") < limit_km).cast("double")).alias("share_within_limit"),
        )
    )


def model_divergence(
    spark: SparkSession, tables_dir: str, start: datetime = CATALOG_DAY
) -> DataFrame:
    """Compare two-body and SGP4 positions for the stored catalog over one week."""
    return compute_divergence(
        read_table(spark, tables_dir, "tle_catalog"), TimeGrid(start)
    )
