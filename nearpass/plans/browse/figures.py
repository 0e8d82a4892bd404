"""Aggregations for the dashboard's KPIs, filter facets and charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from nearpass.functions.object_types import SATELLITE
from nearpass.functions.times import DAY, add_micros, utc_date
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
    with_risk_score,
)


def satellite_names() -> Column:
    """Return an array of the non-null names of the satellites in an event."""
    sides = zip(SIDES, side_types(), strict=True)
    return array_compact(
        array(
            *(
                when(object_type == SATELLITE, col(f"{side}_name"))
                for side, object_type in sides
            )
        )
    )


def key_figure_aggregates(now: Column, is_event: Column) -> list[Column]:
    """Return aggregate expressions for the five event-level KPIs, counting only rows where ``is_event`` is true."""
    return named(
        conjunctions=count_if(is_event),
        avg_distance_km=avg(when(is_event, col(DISTANCE))),
        avg_velocity_km_s=avg(when(is_event, col(SPEED))),
        min_distance_km=F.min(DISTANCE),
        upcoming_24h=count_if(is_event & col(TIME).between(now, add_micros(now, DAY))),
    )


def key_figures(
    events: DataFrame, now: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the dashboard KPIs.

    These are the event count, mean distance, mean speed, minimum distance, number of events in the 24 hours
    after ``now``, and number of distinct satellites.
    """
    per_satellite = events.select(
        "*", posexplode_outer(satellite_names()).alias("nth", "satellite")
    )
    is_first_event_row = coalesce("nth", lit(0)) == 0
    return per_satellite.groupBy(*group_cols).agg(
        *key_figure_aggregates(now, is_first_event_row),
        count_distinct("satellite").alias("unique_satellites"),
    )


def compute_facets(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the selectable object types and countries, and the value ranges for the other filter controls."""

    def collect_sorted_distinct(columns: list[Column]) -> Column:
        return sort_array(array_union(*map(collect_set, columns)))

    return events.groupBy(*group_cols).agg(
        collect_sorted_distinct(side_types()).alias("object_types"),
        array_remove(collect_sorted_distinct(side_countries()), "").alias("countries"),
        utc_date(F.min(TIME)).alias("first_date"),
        utc_date(F.max(TIME)).alias("last_date"),
        F.max(DISTANCE).alias("max_distance_km"),
        F.max(SPEED).alias("max_speed_km_s"),
        F.max("severity_rank").alias("max_rank"),
    )


def histograms(
    events: DataFrame, distance_width_km: float = 0.25, speed_width_km_s: float = 0.5
) -> DataFrame:
    """Compute distance and speed histograms per combined type. A value on a bin edge falls in the upper bin."""

    def build_bin_columns(measure: str, column: str, width: float) -> dict[str, Column]:
        bin_no = floor(col(column) / width)
        return {
            "measure": lit(measure),
            "bin_no": bin_no,
            "bin_start": bin_no * float(width),
        }

    bins = explode_variants(
        build_bin_columns("distance", DISTANCE, distance_width_km),
        build_bin_columns("speed", SPEED, speed_width_km_s),
    )
    return (
        events.withColumn("combined_type", combined_type())
        .select("combined_type", bins)
        .groupBy("measure", "combined_type", "bin_no", "bin_start")
        .agg(count("*").alias("event_count"))
    )


def scatter_points(events: DataFrame) -> DataFrame:
    """Return one point per normalised event for the speed vs. distance scatter plot, with tooltip fields."""
    return events.select(
        DISTANCE,
        SPEED,
        "combined_type",
        "risk_score",
        "obj1_name",
        "obj2_name",
        TIME,
        "severity_rank",
    )


def scatter_cells(
    events: DataFrame, distance_width_km: float = 0.5, speed_width_km_s: float = 1.0
) -> DataFrame:
    """Aggregate events into 2D distance and speed bins per combined type. Requires a ``risk_score`` column."""
    bin_keys = {
        "combined_type": combined_type(),
        "distance_bin": floor(col(DISTANCE) / distance_width_km),
        "speed_bin": floor(col(SPEED) / speed_width_km_s),
    }
    return events.groupBy(*named(**bin_keys)).agg(
        count("*").alias("event_count"),
        avg(DISTANCE).alias("avg_distance_km"),
        avg(SPEED).alias("avg_speed_km_s"),
        F.max("risk_score").alias("max_risk_score"),
    )


def filter_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dashboard's filter options and value ranges for each run."""
    return compute_facets(read_valid_events(spark, tables_dir), ["run_date"])


def event_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distance and speed histograms across all runs."""
    return histograms(read_valid_events(spark, tables_dir))


def scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin the scatter plot data across all runs so that the chart scales to any number of events."""
    return scatter_cells(with_risk_score(read_valid_events(spark, tables_dir)))
