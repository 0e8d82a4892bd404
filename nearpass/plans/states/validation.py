"""Validation and deduplication of state vectors before screening."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from nearpass.functions.orbits import EARTH_RADIUS_KM
from nearpass.functions.times import parse_instant
from nearpass.functions.vectors import is_finite, position
from nearpass.operators.rows import with_pushdown_barrier
from nearpass.schemas import RAW_STATES, STATE_VALUES, STATES
from nearpass.sources.parquet import check_row_count, overwrite_and_verify
from nearpass.sources.scratch import new_scratch_path
from nearpass.sources.tables import read_table

log = logging.getLogger(__name__)

VERDICTS = ("bad_time", "not_finite", "below_surface", "valid")


def filter_valid_states(
    states: DataFrame, min_radius_km: float = EARTH_RADIUS_KM
) -> DataFrame:
    """Keep states with a timestamp, six finite components and a position above ground, parsing string times first."""
    if dict(states.dtypes)["state_time"] == "string":
        states = with_pushdown_barrier(
            states, state_time=parse_instant(col("state_time"))
        )
    return states.filter(
        col("state_time").isNotNull()
        & is_finite(*STATE_VALUES)
        & (position().length() >= min_radius_km)
    )


def read_valid_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the valid states from the ``state_vectors`` table."""
    return filter_valid_states(read_table(spark, tables_dir, "state_vectors"))


def state_values() -> Column:
    """Return the six state components as a struct. Deduplication resolves conflicts by keeping the smallest struct."""
    return struct(*STATE_VALUES)


def deduplicate_states(states: DataFrame) -> DataFrame:
    """Return one state per ``satnum`` and ``state_time``, dropping the name and object type."""
    deduplicated = states.groupBy("satnum", "state_time").agg(
        F.min(state_values()).alias("state")
    )
    return deduplicated.select("satnum", "state_time", "state.*")


def split_states(
    raw_states: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid states with parsed timestamps, and quarantine invalid rows unchanged with their ``verdict``.

    Returns row counts per object and verdict, computed from the written output.
    """
    spark = raw_states.sparkSession
    rejection_reason = (
        when(parse_instant(col("state_time")).isNull(), "bad_time")
        .when(
            is_finite(*STATE_VALUES),
            when(position().length() < EARTH_RADIUS_KM, "below_surface"),
        )
        .otherwise("not_finite")
    )
    rejected_states = (
        with_pushdown_barrier(raw_states, verdict=rejection_reason)
        .filter(col("verdict").isNotNull())
        .select(*RAW_STATES.names, "verdict")
    )
    valid_count = overwrite_and_verify(
        filter_valid_states(raw_states).select(STATES.names), valid_path
    )["rows"]
    rejected_count = overwrite_and_verify(rejected_states, quarantine_path)["rows"]
    check_row_count(
        f"{valid_path} with {quarantine_path}",
        raw_states.count(),
        valid_count + rejected_count,
    )
    log.info("stored %d valid states and set %d aside", valid_count, rejected_count)

    valid_verdicts = (
        spark.read.schema(STATES)
        .parquet(valid_path)
        .select("satnum", lit("valid").alias("verdict"))
    )
    all_verdicts = valid_verdicts.unionByName(
        spark.read.schema(rejected_states.schema)
        .parquet(quarantine_path)
        .select(valid_verdicts.columns)
    )
    verdict_counts = (count_if(col("verdict") == name).alias(name) for name in VERDICTS)
    return all_verdicts.groupBy("satnum").agg(
        count("*").alias("rows_in"), *verdict_counts
    )


def validate_states(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Validate raw model output and count each object's valid rows and rejected rows by reason."""
    output_dir = store_path or new_scratch_path(spark, "checked-states")
    return split_states(
        read_table(spark, tables_dir, "state_vectors"),
        f"{output_dir}/valid",
        f"{output_dir}/quarantine",
    )
