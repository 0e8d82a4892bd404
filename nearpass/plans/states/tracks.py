"""Per-object state time series: coverage gaps, outlier detection and resampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from nearpass.functions.cubics import Cubic
from nearpass.functions.orbits import MU_KM3_S2
from nearpass.functions.times import SECOND, elapsed_micros
from nearpass.functions.vectors import position, velocity
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named
from nearpass.plans.states.validation import deduplicate_states, read_valid_states
from nearpass.schemas import POSITION, STATE_VALUES, VELOCITY


def summarise_coverage(states: DataFrame, step_seconds: int = 600) -> DataFrame:
    """Summarise each object's row count, distinct timestamps, time range and gaps longer than ``step_seconds``."""
    timestamp_counts = states.groupBy("satnum", "state_time").count()
    intervals = (
        order_within_groups(timestamp_counts, ["satnum"], ["state_time"])
        .look_back(previous=col("state_time"))
        .rows
    )
    interval_micros = elapsed_micros("previous", "state_time")
    return intervals.groupBy("satnum").agg(
        F.sum("count").alias("state_rows"),
        count("*").alias("instants"),
        F.min("state_time").alias("first_time"),
        F.max("state_time").alias("last_time"),
        count_if(interval_micros > step_seconds * SECOND).alias("gap_count"),
        (F.max(interval_micros) / SECOND).alias("longest_gap_s"),
    )


def find_energy_outliers(states: DataFrame, rel_tolerance: float = 0.001) -> DataFrame:
    """Find states whose orbital energy, which should be constant, is not within tolerance of the object's median."""
    energy = velocity().dot(velocity()) / 2.0 - MU_KM3_S2 / position().length()
    energies = deduplicate_states(states).select(
        "satnum", "state_time", energy.alias("energy")
    )
    energies_with_median = (
        order_within_groups(energies, ["satnum"], ["energy"])
        .median("median_energy")
        .rows
    )
    is_outlier = F.abs(col("energy") - col("median_energy")) > rel_tolerance * F.abs(
        "median_energy"
    )
    return energies_with_median.filter(is_outlier).select(
        *energies.columns, "median_energy"
    )


def resample(
    states: DataFrame, step_seconds: int = 300, max_gap_seconds: int = 600
) -> DataFrame:
    """Interpolate each track at multiples of ``step_seconds``, skipping gaps longer than ``max_gap_seconds``.

    Only an object's first and last state between two grid points affect the result. Pre-aggregating to those
    keeps window partitions small, even for an object sampled many times per second.
    """
    step_micros = step_seconds * SECOND
    states_with_micros = states.withColumn("micros", unix_micros("state_time"))
    next_grid_time = (col("micros") + pmod(-col("micros"), lit(step_micros))).alias(
        "mark"
    )

    def min_state_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key.alias("order"), *STATE_VALUES))

    time_buckets = states_with_micros.groupBy("satnum", next_grid_time).agg(
        *named(head=min_state_by(col("micros")), start=min_state_by(-col("micros")))
    )
    track_window = Window.partitionBy("satnum").orderBy("mark")
    start_micros = -col("start.order")
    duration_micros = col("end.order") + col("start.order")
    segments = time_buckets.withColumn("end", lead("head").over(track_window)).filter(
        duration_micros <= max_gap_seconds * SECOND
    )

    grid_points = segments.withColumns(
        Cubic.between("start", "end", duration_micros / SECOND).columns()
    ).withColumn(
        "mark", explode(sequence("mark", col("end.order") - 1, lit(step_micros)))
    )
    spline = Cubic.stored()
    u = (col("mark") - start_micros) / duration_micros
    interpolated = spline.at(u).named(POSITION) | (
        spline.slope_at(u) / (duration_micros / SECOND)
    ).named(VELOCITY)
    return grid_points.select(
        "satnum", *named(state_time=timestamp_micros("mark"), **interpolated)
    )


def state_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each object's coverage of the time grid. Gaps can cause missed close approaches."""
    return summarise_coverage(read_valid_states(spark, tables_dir))


def state_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find valid states that are inconsistent with their object's orbit and could cause false positives."""
    return find_energy_outliers(read_valid_states(spark, tables_dir))


def resample_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample states to a five-minute UTC grid so that runs with different start times can be compared."""
    return resample(read_valid_states(spark, tables_dir))
