"""Track object pairs across forecast runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    max_by,
    min_by,
    struct,
)

from nearpass.functions.times import MINUTE, elapsed_micros
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named
from nearpass.operators.sessions import number_sessions, time_slot
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    TIME,
    canonicalise_pairs,
    read_valid_events,
)
from nearpass.plans.hits.encounters import GAP_SECONDS


def group_encounters_across_runs(
    events: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Sessionise each pair's forecasts from all runs into encounters, with the first and last run's distances."""
    time_buckets = (
        canonicalise_pairs(events)
        .groupBy(*SIDES, "run_date", time_slot(TIME, gap_seconds))
        .agg(*named(first_time=F.min(TIME), last_time=F.max(TIME), km=F.min(DISTANCE)))
    )
    encounters = number_sessions(time_buckets, SIDES, gap_seconds).groupBy(
        *SIDES, "session"
    )
    return encounters.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count_distinct("run_date").alias("run_count"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        min_by("km", struct("run_date", "km")).alias("first_distance_km"),
        max_by("km", struct("run_date", -col("km"))).alias("last_distance_km"),
        F.min("km").alias("min_distance_km"),
    ).drop("session")


def find_recurring_pairs(events: DataFrame, min_approaches: int = 3) -> DataFrame:
    """Return pairs with at least ``min_approaches`` approaches (minimum two) in a run, and their median interval."""
    keys = ["run_date", *SIDES]
    approaches = (
        canonicalise_pairs(events).groupBy(*keys, TIME).agg(F.min(DISTANCE).alias("km"))
    )
    lagged = (
        order_within_groups(approaches, keys, [TIME])
        .look_back(before=struct(TIME, "km"))
        .rows
    )
    intervals = lagged.filter(col("before").isNotNull()).withColumn(
        "gap", elapsed_micros(f"before.{TIME}", TIME) / MINUTE
    )
    pairs = (
        order_within_groups(intervals, keys, ["gap"])
        .median("median")
        .rows.groupBy(*keys)
    )
    return pairs.agg(
        (count("*") + 1).alias("approaches"),
        F.min(f"before.{TIME}").alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.max("median").alias("median_gap_minutes"),
        F.min(least("km", "before.km")).alias("min_distance_km"),
    ).filter(col("approaches") >= min_approaches)


def track_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each forecast encounter and how its predicted distance changed across runs."""
    return group_encounters_across_runs(read_valid_events(spark, tables_dir))


def recurring_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs with three or more approaches in a single forecast run."""
    return find_recurring_pairs(read_valid_events(spark, tables_dir))
