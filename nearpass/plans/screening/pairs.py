"""Queries over pairs of objects at the same timestamp."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    shiftright,
    try_divide,
)

from nearpass.functions.object_types import is_screened
from nearpass.functions.vectors import Vector, component_names, position, velocity
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.nearest import nearest_passes
from nearpass.operators.proximity import find_close_pairs
from nearpass.operators.rows import with_pushdown_barrier, named, explode_variants
from nearpass.plans.screening.rules import STANDARD_RULES, ScreeningRules
from nearpass.plans.states.validation import (
    deduplicate_states,
    read_valid_states,
    filter_valid_states,
)
from nearpass.schemas import POSITION
from nearpass.sources.scratch import checkpoint
from nearpass.sources.tables import read_table


def pair_key_columns() -> list[Column]:
    """Return the key columns ``sat1``, ``sat2`` and ``state_time`` for the paired states ``a`` and ``b``."""
    return named(
        sat1=col("a.satnum"), sat2=col("b.satnum"), state_time=col("a.state_time")
    )


def count_candidates(states: DataFrame) -> DataFrame:
    """Count candidate pairs and excluded debris-debris pairs per shared timestamp, without a self-join."""
    objects_by_time = states.groupBy("state_time", "satnum").agg(
        bool_or(is_screened()).alias("is_screened")
    )
    counts = objects_by_time.groupBy("state_time").agg(
        *named(objects=count("*"), screened_objects=count_if("is_screened"))
    )

    def count_pairs(num_objects: Column) -> Column:
        return shiftright(num_objects * (num_objects - 1), 1)

    excluded_pairs = count_pairs(col("objects") - col("screened_objects"))
    return counts.filter(col("objects") > 1).withColumns(
        {
            "candidate_pairs": count_pairs(col("objects")) - excluded_pairs,
            "excluded_pairs": excluded_pairs,
        }
    )


def find_pairs_within(states: DataFrame, limit_km: float) -> DataFrame:
    """Return all object pairs closer than ``limit_km`` at the same timestamp, regardless of type or speed."""

    def select_valid_positions(df: DataFrame) -> DataFrame:
        return filter_valid_states(df).select("satnum", "state_time", *POSITION)

    # Skip the prefilter: it saves little, as the rows are narrow and many have a neighbour at a large threshold.
    pairs = find_close_pairs(
        states, limit_km, prepare=select_valid_positions, sieve_from_rows=None
    )
    return pairs.groupBy(*pair_key_columns()).agg(
        F.min("distance_km").alias("distance_km")
    )


def estimate_linear_closest_approach(
    states: DataFrame, rules: ScreeningRules = STANDARD_RULES
) -> DataFrame:
    """Estimate seconds to closest approach and miss distance for each close, fast pair, assuming linear motion."""
    pairs = find_close_pairs(
        checkpoint(deduplicate_states(states)),
        rules.limit_km,
        min_speed_km_s=rules.min_speed_km_s,
    )
    rel_position = position("b") - position("a")
    rel_velocity = velocity("b") - velocity("a")
    pairs_with_offset = pairs.withColumn(
        "offset_s",
        try_divide(-rel_position.dot(rel_velocity), rel_velocity.dot(rel_velocity)),
    )
    miss_distance = (
        (rel_position + rel_velocity * col("offset_s")).length().alias("miss_km")
    )
    return pairs_with_offset.select(
        *pair_key_columns(), "distance_km", "offset_s", miss_distance
    )


def find_box_intrusions(
    states: DataFrame,
    primaries: DataFrame,
    radial_km: float = 2.0,
    along_km: float = 25.0,
    cross_km: float = 25.0,
) -> DataFrame:
    """Find objects inside the screening box of each ``satnum`` in ``primaries``, in that primary's orbital frame."""
    primary_lookup = prepare_lookup(
        primaries.select("satnum", lit(True).alias("is_primary")).distinct()
    )
    flagged_states = checkpoint(
        deduplicate_states(states).join(primary_lookup, "satnum", "left")
    )
    search_radius_km = math.hypot(radial_km, along_km, cross_km) * 1.001
    pairs = find_close_pairs(
        flagged_states, search_radius_km, either=[col("is_primary")]
    )
    directed_pairs = pairs.select(
        explode_variants(
            *({"own": col(own), "other": col(other)} for own, other in ("ab", "ba"))
        )
    )

    own_position = position("own")
    orbit_normal = position("own").cross(velocity("own"))
    frame_columns = (own_position / own_position.length()).named(
        component_names("radial")
    ) | (orbit_normal / orbit_normal.length()).named(component_names("cross"))
    radial_axis = Vector.of(component_names("radial"))
    cross_axis = Vector.of(component_names("cross"))
    rel_position = position("other") - position("own")
    offsets = {
        "radial_km": rel_position.dot(radial_axis),
        "along_km": rel_position.dot(cross_axis.cross(radial_axis)),
        "cross_km": rel_position.dot(cross_axis),
    }
    return (
        with_pushdown_barrier(
            directed_pairs.filter("own.is_primary").withColumns(frame_columns),
            **offsets
        )
        .filter(
            (F.abs("radial_km") < radial_km)
            & (F.abs("along_km") < along_km)
            & (F.abs("cross_km") < cross_km)
        )
        .select(
            *named(primary_id=col("own.satnum"), other_id=col("other.satnum")),
            "own.state_time",
            *offsets
        )
    )


def candidate_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the object pairs to screen at each timestamp."""
    return count_candidates(read_valid_states(spark, tables_dir))


def near_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all object pairs within 25 km at the same timestamp, including debris pairs and slow pairs."""
    return find_pairs_within(
        read_table(spark, tables_dir, "state_vectors"), limit_km=25.0
    )


def refine_closest_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the time and miss distance of each close approach detected on the time grid."""
    return estimate_linear_closest_approach(read_valid_states(spark, tables_dir))


def fleet_box_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find objects that enter a radially thin screening box around an operational satellite."""
    operational_satellites = read_table(spark, tables_dir, "object_registry").filter(
        col("ops_status_code") == "+"
    )
    return find_box_intrusions(
        read_valid_states(spark, tables_dir),
        operational_satellites.withColumnRenamed("norad_cat_id", "satnum"),
    )


def nearest_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each object's closest approach to any other object, with no distance threshold."""
    return nearest_passes(read_valid_states(spark, tables_dir))
