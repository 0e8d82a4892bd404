"""Detect docked or formation-flying objects, which the relative speed threshold excludes from events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from nearpass.operators.graph import connected_components
from nearpass.operators.proximity import find_close_pairs, relative_speed
from nearpass.operators.rows import named
from nearpass.plans.screening.pairs import pair_key_columns
from nearpass.plans.screening.rules import STANDARD_RULES, ScreeningRules
from nearpass.plans.states.validation import deduplicate_states, read_valid_states
from nearpass.sources.scratch import checkpoint


def find_comoving_pairs(
    states: DataFrame, rules: ScreeningRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate each pair's timestamps that are within the distance threshold and at or below the speed threshold."""
    return (
        find_close_pairs(checkpoint(deduplicate_states(states)), rules.limit_km)
        .filter(relative_speed() <= rules.min_speed_km_s)
        .select(*pair_key_columns(), "distance_km")
        .groupBy("sat1", "sat2")
        .agg(
            count("*").alias("instants"),
            F.min("state_time").alias("first_time"),
            F.max("state_time").alias("last_time"),
            F.min("distance_km").alias("min_distance_km"),
            avg("distance_km").alias("avg_distance_km"),
            F.max("distance_km").alias("max_distance_km"),
        )
    )


def find_formations(
    states: DataFrame, min_instants: int = 6, rules: ScreeningRules = STANDARD_RULES
) -> DataFrame:
    """Find the connected components formed by pairs that are co-moving at ``min_instants`` or more timestamps."""
    edges = find_comoving_pairs(states, rules).filter(col("instants") >= min_instants)
    return connected_components(edges, "sat1", "sat2").select(
        *named(
            satnum=col("node"),
            group_id=col("component"),
            group_size=col("size"),
            partners=col("degree"),
        )
    )


def comoving_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the docked and formation-flying pairs."""
    return find_comoving_pairs(read_valid_states(spark, tables_dir))


def formation_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group objects into formations, so a passing object need not trigger a separate alert for each member."""
    return find_formations(read_valid_states(spark, tables_dir))
