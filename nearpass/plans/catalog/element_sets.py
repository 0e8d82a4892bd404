"""Decode catalog rows and deduplicate each object's element sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from nearpass.functions.elements import decodes, element_columns, epoch
from nearpass.functions.orbits import EARTH_RADIUS_KM, apogee_radius, perigee_radius
from nearpass.sources.tables import read_table


def decoded(catalog: DataFrame) -> DataFrame:
    """Filter to rows with decodable TLE lines and add the typed element columns."""
    return catalog.filter(decodes()).withColumns(element_columns())


def newest_first(timestamp: Column | str) -> Column:
    """Return a sort key that, as the first field of a struct, makes ``min`` select the latest timestamp."""
    return (-unix_micros(timestamp)).alias("newest_first")


def get_latest_sets(
    catalog: DataFrame, keys: Sequence[str] = ("satnum",), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the decoded set with the latest epoch per key. Ties go to the smallest lines, then ``carry`` columns."""
    value_cols = ["line1", "line2", *carry]
    latest = (
        catalog.filter(decodes())
        .groupBy(*keys)
        .agg(F.min(struct(newest_first(epoch()), *value_cols)).alias("best"))
    )
    return latest.select(*keys, *(f"best.{name}" for name in value_cols)).withColumns(
        element_columns()
    )


def deduplicate_sets_by_epoch(catalog: DataFrame) -> DataFrame:
    """Return one decoded set per object and epoch, keeping the one with the smallest TLE lines."""
    min_lines = F.min(struct("line1", "line2")).alias("lines")
    deduplicated = (
        catalog.filter(decodes())
        .groupBy("satnum", epoch().alias("epoch"))
        .agg(min_lines)
    )
    return (
        deduplicated.select("satnum", "lines.*")
        .withColumns(element_columns())
        .drop("line1", "line2")
    )


def describe_orbits(catalog: DataFrame) -> DataFrame:
    """Return each distinct set with its elements, period, and perigee and apogee altitudes (null if undecodable)."""
    sets = (
        catalog.select("satnum", "line1", "line2")
        .distinct()
        .withColumn("decoded", decodes())
    )
    elements = sets.withColumns(
        {name: when(col("decoded"), value) for name, value in element_columns().items()}
    )
    return elements.withColumns(
        {
            "period_min": 1440.0 / col("mean_motion"),
            "perigee_km": perigee_radius() - EARTH_RADIUS_KM,
            "apogee_km": apogee_radius() - EARTH_RADIUS_KM,
        }
    )


def decode_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the stored catalog's TLE lines into typed orbital elements."""
    return describe_orbits(read_table(spark, tables_dir, "tle_catalog"))
