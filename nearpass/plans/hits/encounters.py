"""Sessionise each pair's hits into encounters, splitting wherever the gap between hits exceeds a threshold."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from nearpass.functions.vectors import is_finite
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named
from nearpass.operators.sessions import number_sessions, pause_seconds, time_slot
from nearpass.schemas import DOUBLE, LONG, TIMESTAMP, schema
from nearpass.sources.tables import read_table

GAP_SECONDS = 3600
PAIR = ("sat1", "sat2")

ENCOUNTERS = schema(
    sat1=LONG,
    sat2=LONG,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    closest_approach_time=TIMESTAMP,
    min_distance_km=DOUBLE,
    max_relative_velocity_km_s=DOUBLE,
)


def filter_valid_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a finite distance and relative speed."""
    return hits.filter(is_finite("distance_km", "rel_velocity_km_s"))


def as_encounters(hits: DataFrame) -> DataFrame:
    """Convert each hit to a zero-duration encounter for :func:`merge_encounters`."""
    time_columns = dict.fromkeys(
        ("first_time", "last_time", "closest_approach_time"), col("hit_time")
    )
    renames = {
        "distance_km": "min_distance_km",
        "rel_velocity_km_s": "max_relative_velocity_km_s",
    }
    return hits.withColumns(time_columns).withColumnsRenamed(renames)


def merge_encounters(
    encounters: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    **extra_aggs: Callable[[str], Column]
) -> DataFrame:
    """Merge each pair's encounters that overlap or are at most ``gap_seconds`` apart.

    Keeps the minimum-distance approach (the earliest on ties) and the maximum relative speed.
    ``extra_aggs`` maps additional column names to their aggregate functions, such as ``F.sum``.
    """
    aggs = {
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
        "closest": F.min("closest"),
        "max_relative_velocity_km_s": F.max("max_relative_velocity_km_s"),
        **{name: aggregate(name) for name, aggregate in extra_aggs.items()},
    }
    with_closest = encounters.withColumn(
        "closest", struct("min_distance_km", "closest_approach_time")
    )
    time_buckets = with_closest.groupBy(
        *PAIR, time_slot("first_time", gap_seconds).alias("slot")
    ).agg(*named(**aggs))
    merged = (
        number_sessions(time_buckets, PAIR, gap_seconds)
        .groupBy(*PAIR, "session")
        .agg(*named(**aggs))
    )
    return merged.select("*", "closest.*").select(*ENCOUNTERS.names, *extra_aggs)


def label_clusters(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Label each distinct hit with the gap since the pair's previous hit and a 1-based encounter number."""
    distinct_hits = hits.groupBy(*PAIR, "hit_time").agg(count("*").alias("hit_rows"))
    seconds_since_prev = pause_seconds("prev_time", "hit_time")
    labelled = (
        order_within_groups(distinct_hits, PAIR, ["hit_time"])
        .look_back(prev_time=col("hit_time"))
        .running_sum(cluster_id=when(seconds_since_prev <= gap_seconds, 0).otherwise(1))
    )
    gap_minutes = coalesce(seconds_since_prev / 60, lit(0.0)).alias("gap_minutes")
    return labelled.rows.select(
        *distinct_hits.columns, "prev_time", gap_minutes, "cluster_id"
    )


def summarise(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Aggregate valid hits to one row per encounter, with the number of distinct hit times in ``instants``."""
    distinct_hits = (
        filter_valid_hits(hits)
        .groupBy(*PAIR, "hit_time")
        .agg(
            *named(
                distance_km=F.min("distance_km"),
                rel_velocity_km_s=F.max("rel_velocity_km_s"),
                instants=lit(1),
            )
        )
    )
    encounters = merge_encounters(
        as_encounters(distinct_hits), gap_seconds, instants=F.sum
    )
    return encounters.select(*ENCOUNTERS.names[:4], "instants", *ENCOUNTERS.names[4:])


def cluster_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the stored hits with their encounter numbers."""
    return label_clusters(read_table(spark, tables_dir, "approach_hits"))


def summarise_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the stored hits into encounters, each with its time range, closest approach and peak speed."""
    return summarise(read_table(spark, tables_dir, "approach_hits"))
