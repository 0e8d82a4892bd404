"""Clean and normalise stored events for browsing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sort_array,
)

from nearpass.functions.object_types import normalize_type
from nearpass.functions.text import normalize_code
from nearpass.functions.vectors import is_finite
from nearpass.operators.rows import with_pushdown_barrier
from nearpass.sources.event_files import conform_events
from nearpass.sources.tables import read_table

SIDES = ("obj1", "obj2")
TIME = "closest_approach_time"
DISTANCE = "min_distance_km"
SPEED = "max_relative_velocity_km_s"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null time and a finite distance and speed."""
    return events.filter(col(TIME).isNotNull() & is_finite(DISTANCE, SPEED))


def read_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the valid events from all archived runs."""
    return filter_valid_events(read_table(spark, tables_dir, "conjunction_archive"))


def canonicalise_pairs(events: DataFrame) -> DataFrame:
    """Keep events with two distinct, non-null object IDs and put the lower ID in ``obj1``.

    Names and countries are dropped. The type columns are not swapped, so they no longer map to a particular side.
    """
    valid_pairs = events.filter(col("obj1") != col("obj2"))
    ordered = valid_pairs.withColumns({"obj1": least(*SIDES), "obj2": greatest(*SIDES)})
    return ordered.drop(
        *(f"{side}_{field}" for side in SIDES for field in ("name", "country"))
    )


def side_types() -> list[Column]:
    """Return both object types, trimmed and upper-cased, with nulls mapped to UNKNOWN."""
    return [normalize_type(f"{side}_type") for side in SIDES]


def side_countries() -> list[Column]:
    """Return both countries, trimmed and upper-cased, with unknown values mapped to an empty string."""
    return [coalesce(normalize_code(f"{side}_country"), lit("")) for side in SIDES]


def combined_type() -> Column:
    """Concatenate both normalised types into a string that is independent of side order."""
    return array_join(sort_array(array(*side_types())), " & ")


def clean_events(events: DataFrame) -> DataFrame:
    """Validate the required columns, drop invalid events, and normalise types and countries."""
    column_names = [
        f"{side}_{field}" for field in ("type", "country") for side in SIDES
    ]
    cleaned_columns = dict(
        zip(column_names, side_types() + side_countries(), strict=True)
    )
    valid_events = filter_valid_events(conform_events(events))
    return with_pushdown_barrier(valid_events, **cleaned_columns).select(
        valid_events.columns
    )


def with_risk_score(events: DataFrame) -> DataFrame:
    """Add ``risk_score`` by inverting ranks so the closest event scores highest, per ``run_date`` if present."""
    max_rank = F.max("severity_rank").cast("long").alias("worst_rank")
    if "run_date" in events.columns:
        max_rank_per_run = events.groupBy(col("run_date").alias("run")).agg(max_rank)
        # One row per calendar day, so the broadcast size does not grow with the event count.
        scored = events.join(
            broadcast(max_rank_per_run), col("run_date").eqNullSafe(col("run")), "left"
        )
    else:
        scored = events.withColumn("worst_rank", events.agg(max_rank).scalar())
    return scored.select(
        *events.columns,
        (col("worst_rank") + 1 - col("severity_rank")).alias("risk_score"),
    )


def normalise(events: DataFrame) -> DataFrame:
    """Clean the events and add ``combined_type`` and ``risk_score``."""
    return with_risk_score(
        clean_events(events).withColumn("combined_type", combined_type())
    )


def normalise_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the events from all runs and normalise them into a single table for browsing."""
    return normalise(read_table(spark, tables_dir, "conjunction_archive"))
