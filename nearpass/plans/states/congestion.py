"""Orbital congestion by hour, altitude and latitude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asin,
    bool_or,
    col,
    count,
    count_if,
    degrees,
    floor,
    lit,
    try_multiply,
    when,
)

from nearpass.functions.object_types import is_debris
from nearpass.functions.orbits import EARTH_RADIUS_KM
from nearpass.functions.times import HOUR, floor_time
from nearpass.functions.vectors import position
from nearpass.operators.rows import named
from nearpass.plans.states.validation import read_valid_states


def count_objects_per_band(
    states: DataFrame, altitude_step_km: int = 100, latitude_step_deg: int = 10
) -> DataFrame:
    """Count distinct objects, and how many are debris, per hour, altitude band and latitude band."""
    radius = position().length()
    latitude_band = (
        floor(degrees(asin(col("z_km") / radius)) / latitude_step_deg)
        * latitude_step_deg
    )
    group_keys = {
        "hour_start": floor_time("state_time", HOUR),
        "altitude_km": try_multiply(
            floor((radius - EARTH_RADIUS_KM) / altitude_step_km), lit(altitude_step_km)
        ),
        # Assign the north pole (exactly 90 degrees) to the band below it.
        "latitude_deg": when(latitude_band == 90, 90 - latitude_step_deg)
        .otherwise(latitude_band)
        .cast("int"),
    }
    objects_by_band = states.groupBy(*named(**group_keys), "satnum").agg(
        bool_or(is_debris()).alias("is_debris")
    )
    return objects_by_band.groupBy(*group_keys).agg(
        *named(objects=count("*"), debris_objects=count_if("is_debris"))
    )


def congestion_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the objects passing through each altitude and latitude band per hour."""
    return count_objects_per_band(read_valid_states(spark, tables_dir))
