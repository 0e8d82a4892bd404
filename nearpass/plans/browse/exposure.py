"""Aggregate close-approach exposure by owner, by day and type, and by the launch that produced the debris."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    least,
    lit,
    substring,
    when,
)

from nearpass.functions.object_types import SATELLITE
from nearpass.functions.times import utc_date
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named, explode_variants
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    SPEED,
    TIME,
    combined_type,
    read_valid_events,
    side_countries,
    side_types,
)
from nearpass.sources.tables import read_table

# An international designator starts with the launch ID: the year, a hyphen and three digits.
_LAUNCH_LENGTH = 8


def summarise_owner_pairs(events: DataFrame) -> DataFrame:
    """Compute event counts, minimum distance and share of the run's events per run and unordered country pair."""
    country_pair = {
        "country_a": least(*side_countries()),
        "country_b": greatest(*side_countries()),
    }
    pair_stats = events.groupBy("run_date", *named(**country_pair)).agg(
        *named(
            event_count=count("*"),
            under_1km=count_if(col(DISTANCE) < 1.0),
            min_distance_km=F.min(DISTANCE),
        )
    )
    # The window runs over aggregated rows, so its size scales with the number of owners rather than events.
    return pair_stats.withColumn(
        "run_share",
        col("event_count") / F.sum("event_count").over(Window.partitionBy("run_date")),
    )


def rollup_events(events: DataFrame) -> DataFrame:
    """Roll up events from run, approach date and combined type (``depth`` 3) to the grand total (``depth`` 0)."""
    dimensions = {
        "run_date": col("run_date"),
        "approach_date": utc_date(TIME),
        "combined_type": combined_type(),
    }
    # Emit both sides for the distinct object count. Only the first has a distance, so each event counts once.
    sides = explode_variants(
        {"object": col("obj1"), "distance": col(DISTANCE)},
        {"object": col("obj2"), "distance": lit(None).cast("double")},
    )
    aggregates = {
        "event_count": count("distance"),
        "objects": count_distinct("object"),
        "min_distance_km": F.min("distance"),
        "avg_distance_km": avg("distance"),
        "max_speed_km_s": F.max(SPEED),
    }
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    rolled_up = (
        events.withColumns(dimensions)
        .select(*dimensions, SPEED, sides)
        .rollup(*dimensions)
        .agg(depth, *named(**aggregates))
    )
    return rolled_up.select("depth", *dimensions, *aggregates)


def exposure_by_launch(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarise fragments, events and approached satellites for each launch with registered debris."""
    debris = registry.filter(col("object_type") == "DEB").dropna(
        subset=["norad_cat_id", "object_id"]
    )
    launches = debris.groupBy("norad_cat_id").agg(
        substring(F.min("object_id"), 1, _LAUNCH_LENGTH).alias("launch")
    )
    fragments = prepare_lookup(launches)
    for side in SIDES:
        events = events.join(fragments.toDF(side, f"{side}_launch"), side, "left")

    launch1 = col("obj1_launch")
    launch2 = col("obj2_launch")
    satellite1, satellite2 = (
        when(object_type == SATELLITE, col(side))
        for side, object_type in zip(SIDES, side_types(), strict=True)
    )
    sides = explode_variants(
        {"launch": launch1, "satellite": satellite2, "counts": lit(True)},
        {
            "launch": launch2,
            "satellite": satellite1,
            "counts": ~launch2.eqNullSafe(launch1),
        },
    )
    debris_events = events.select(sides, DISTANCE).filter(col("launch").isNotNull())
    return (
        debris_events.unionByName(fragments, allowMissingColumns=True)
        .groupBy("launch")
        .agg(
            count("norad_cat_id").alias("fragments"),
            count_if("counts").alias("event_count"),
            count_distinct("satellite").alias("satellites"),
            F.min(DISTANCE).alias("min_distance_km"),
        )
    )


def owner_exposure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return close-approach counts and minimum distance per run and pair of owners."""
    return summarise_owner_pairs(read_valid_events(spark, tables_dir))


def event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate events by run, day and combined type, with subtotals and a grand total."""
    return rollup_events(read_valid_events(spark, tables_dir))


def breakup_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the close approaches involving each launch's debris and the distinct satellites affected."""
    return exposure_by_launch(
        read_valid_events(spark, tables_dir),
        read_table(spark, tables_dir, "object_registry"),
    )
