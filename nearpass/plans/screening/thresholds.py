"""Sensitivity of screening results to the distance and speed thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from nearpass.operators.rows import named
from nearpass.operators.sessions import number_sessions, time_slot
from nearpass.plans.hits.encounters import GAP_SECONDS, PAIR
from nearpass.plans.screening.events import find_hits
from nearpass.plans.screening.rules import ScreeningRules
from nearpass.sources.tables import read_table

_THRESHOLD_COLUMNS = ("limit_km", "min_speed_m_s")


def count_by_thresholds(
    states: DataFrame,
    limits_km: Sequence[int],
    min_speeds_m_s: Sequence[int],
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Count hits, pairs and events per threshold combination, using a single search with the loosest thresholds."""

    def explode_thresholds(df: DataFrame) -> DataFrame:
        for name, values in zip(
            _THRESHOLD_COLUMNS, (limits_km, min_speeds_m_s), strict=True
        ):
            df = df.withColumn(name, explode(lit(sorted(set(values)))))
        return df

    loosest_rules = ScreeningRules(
        max(limits_km), min(min_speeds_m_s) / 1000, gap_seconds
    )
    hits = explode_thresholds(find_hits(states, loosest_rules)).filter(
        (col("distance_km") < col("limit_km"))
        & (col("rel_velocity_km_s") > col("min_speed_m_s") / 1000)
    )
    time_buckets = hits.groupBy(
        *_THRESHOLD_COLUMNS, *PAIR, time_slot("hit_time", gap_seconds)
    ).agg(
        *named(
            first_time=F.min("hit_time"),
            last_time=F.max("hit_time"),
            hits=count_distinct("hit_time"),
        )
    )
    counts_by_pair = (
        number_sessions(time_buckets, [*_THRESHOLD_COLUMNS, *PAIR], gap_seconds)
        .groupBy(*_THRESHOLD_COLUMNS, *PAIR)
        .agg(
            *named(
                hit_count=F.sum("hits"), pair_count=lit(1), event_count=F.max("session")
            )
        )
    )
    count_columns = ("hit_count", "pair_count", "event_count")
    zero_counts = explode_thresholds(
        states.sparkSession.range(1, numPartitions=1).select(
            *(lit(0).alias(name) for name in count_columns)
        )
    )
    return (
        counts_by_pair.drop(*PAIR)
        .unionByName(zero_counts)
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count hits, pairs and events across five distance thresholds and three speed thresholds."""
    states = read_table(spark, tables_dir, "state_vectors")
    return count_by_thresholds(
        states, limits_km=(1, 2, 5, 10, 25), min_speeds_m_s=(50, 100, 1000)
    )
