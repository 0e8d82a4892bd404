"""Rankings of events and objects across all runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode

from nearpass.operators.ordered import top_n_per_group, order_within_groups
from nearpass.operators.rows import named
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    SPEED,
    TIME,
    read_valid_events,
)


def rank_across_runs(events: DataFrame) -> DataFrame:
    """Dense-rank events by distance across runs and add a risk score, which is 1 for the largest miss distance."""
    events = events.select("run_date", *SIDES, TIME, DISTANCE)
    ranked = (
        order_within_groups(events, [], [DISTANCE])
        .dense_rank("overall_rank", greatest="widest")
        .rows
    )
    return ranked.select(
        *events.columns,
        "overall_rank",
        (col("widest") + 1 - col("overall_rank")).alias("risk_score")
    )


def closest_per_run(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` closest events per run, numbered from 1."""
    sort_cols = [DISTANCE, TIME, *SIDES, "obj1_name", "obj2_name", SPEED]
    closest = top_n_per_group(events, ["run_date"], sort_cols, top_n, "row_no")
    return closest.select(
        "run_date",
        col("row_no").cast("int"),
        "obj1",
        "obj1_name",
        "obj2",
        "obj2_name",
        TIME,
        DISTANCE,
        SPEED,
    )


def most_involved(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent object names across both sides, numbered from 1. Ties sort by name."""
    names = events.select(
        explode(array("obj1_name", "obj2_name")).alias("object_name")
    ).dropna()
    counts = names.groupBy("object_name").agg(
        *named(conjunction_count=count("*"), most_first=-count("*"))
    )
    top_objects = top_n_per_group(
        counts, [], ["most_first", "object_name"], top_n, "row_no"
    )
    return top_objects.select(
        col("row_no").cast("int"), "object_name", "conjunction_count"
    )


def rank_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the events of all runs globally by distance."""
    return rank_across_runs(read_valid_events(spark, tables_dir))


def top_closest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 closest approaches per run."""
    return closest_per_run(read_valid_events(spark, tables_dir))


def top_involved_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 object names most often involved in close approaches."""
    return most_involved(read_valid_events(spark, tables_dir))
