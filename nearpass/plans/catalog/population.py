"""Orbital population statistics: shell occupancy, altitude overlaps, and orbit clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from nearpass.functions.object_types import is_debris
from nearpass.functions.orbits import (
    EARTH_RADIUS_KM,
    apogee_radius,
    perigee_radius,
    semi_major_axis,
)
from nearpass.operators.density import density_clusters
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named, explode_variants
from nearpass.plans.catalog.element_sets import get_latest_sets
from nearpass.sources.scratch import checkpoint
from nearpass.sources.tables import read_table


def count_objects_per_shell(
    catalogs: DataFrame, shell_km: int = 25, max_altitude_km: int = 2000
) -> DataFrame:
    """Count the objects that cross each altitude shell and those entirely within it, per day and type."""
    sets = get_latest_sets(catalogs, keys=["run_date", "satnum"], carry=["object_type"])
    shell_bounds = {
        name: floor((radius - EARTH_RADIUS_KM) / shell_km)
        for name, radius in (("lowest", perigee_radius()), ("highest", apogee_radius()))
    }
    # Pre-aggregate objects with the same shell range before exploding the range.
    ranges = sets.groupBy("run_date", "object_type", *named(**shell_bounds)).count()
    first = greatest("lowest", lit(0))
    last = least("highest", lit(max_altitude_km // shell_km - 1))
    crossings = ranges.withColumn(
        "shell", explode(when(first <= last, sequence(first, last)))
    )
    return crossings.groupBy(
        "run_date",
        (col("shell") * shell_km).cast("int").alias("shell_km"),
        "object_type",
    ).agg(
        F.sum("count").alias("objects"),
        F.sum(when(col("lowest") == col("highest"), col("count")).otherwise(0)).alias(
            "resident_objects"
        ),
    )


def count_altitude_overlaps(catalog: DataFrame, threshold_km: float = 5.0) -> DataFrame:
    """For each object, count the others whose radial interval is within ``threshold_km`` of its own.

    Uses a sweep line to avoid generating pairs. Each interval is extended by the threshold and emits a start and
    an end point. An object's count is the other intervals that start before its end, minus those that end before
    its start.
    """
    debris = catalog.groupBy("satnum").agg(
        bool_or(is_debris()).cast("int").alias("debris")
    )
    intervals = get_latest_sets(catalog).select(
        "satnum", *named(low_km=perigee_radius(), high_km=apogee_radius())
    )
    endpoints = explode_variants(
        {"at": col("low_km"), "opens": lit(1)},
        {"at": col("high_km") + threshold_km, "opens": lit(0)},
    )
    opens, closes = col("opens"), 1 - col("opens")
    running_counts = order_within_groups(
        intervals.join(debris, "satnum").select("*", endpoints), [], ["at", "opens"]
    ).running_sum(
        opened=opens,
        closed=closes,
        debris_opened=opens * col("debris"),
        debris_closed=closes * col("debris"),
    )
    return running_counts.rows.groupBy("satnum", "low_km", "high_km").agg(
        F.sum(closes * (col("opened") - 1) - opens * col("closed")).alias("partners"),
        F.sum(
            closes * (col("debris_opened") - col("debris"))
            - opens * col("debris_closed")
        ).alias("debris_partners"),
    )


def families(
    catalog: DataFrame,
    axis_km: float = 40.0,
    inclination_deg: float = 0.5,
    min_objects: int = 4,
) -> DataFrame:
    """Cluster orbits by density, with ``axis_km`` and ``inclination_deg`` as the neighbourhood radius per dimension."""
    points = get_latest_sets(catalog).select(
        *named(
            id=col("satnum"),
            x=semi_major_axis() / axis_km,
            y=col("inclination_deg") / inclination_deg,
        )
    )
    role = (
        when(col("is_core"), "core")
        .when(col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    members = checkpoint(
        density_clusters(points, min_objects).select(
            *named(satnum=col("id"), role=role, family_id=col("cluster"))
        )
    )
    sizes = prepare_lookup(
        members.groupBy("family_id").agg(count("*").alias("family_size"))
    )
    return members.join(sizes, "family_id", "left").select(
        *members.columns, "family_size"
    )


def shell_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count objects per archived day, type and 25 km altitude shell."""
    return count_objects_per_shell(read_table(spark, tables_dir, "catalog_archive"))


def altitude_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each object's conjunction candidates based on altitude overlap."""
    return count_altitude_overlaps(read_table(spark, tables_dir, "tle_catalog"))


def orbit_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find constellations and debris clouds by density-based clustering on altitude and inclination."""
    return families(read_table(spark, tables_dir, "tle_catalog"))
