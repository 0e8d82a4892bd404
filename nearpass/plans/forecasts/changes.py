"""Match and diff forecasts between consecutive runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from nearpass.functions.times import SECOND, day_start, elapsed_micros
from nearpass.operators.calendar import days_in, next_among
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named, explode_variants
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    TIME,
    canonicalise_pairs,
    read_valid_events,
)

MATCH_SECONDS = 3600


def match_successive_runs(
    forecasts: DataFrame, tolerance_seconds: int = MATCH_SECONDS
) -> DataFrame:
    """Match each run's forecasts to the previous run's by object pair and nearest timestamp.

    Returns one row per ``later_run``, pair and time. ``later_km`` and ``earlier_km`` are each run's minimum
    distance at exactly that time. ``matched_later_km`` and ``matched_earlier_km`` come from each run's
    nearest forecast in time within ``tolerance_seconds`` (inclusive). Ties go to the earlier timestamp.
    """
    runs = days_in(forecasts, "run_date")
    run = col("run_date")
    role_variants = explode_variants(
        {"later_run": run, "role": lit("later")},
        {"later_run": next_among(runs, run), "role": lit("earlier")},
    )
    roles = ("later", "earlier")
    pivoted = (
        forecasts.select(*SIDES, TIME, DISTANCE, role_variants)
        .filter(col("later_run").isin(runs[1:]))
        .groupBy("later_run", *SIDES, TIME)
        .agg(
            *(
                F.min(when(col("role") == role, col(DISTANCE))).alias(f"{role}_km")
                for role in roles
            )
        )
    )

    def build_forecast_structs(suffix: str) -> dict[str, Column]:
        distances = {role: col(f"{role}_km") for role in roles}
        return {
            role + suffix: when(km.isNotNull(), struct(TIME, km.alias("km")))
            for role, km in distances.items()
        }

    def get_matched_distance(role: str) -> Column:
        prev_gap = elapsed_micros(f"{role}_before.{TIME}", TIME)
        next_gap = elapsed_micros(TIME, f"{role}_after.{TIME}")
        min_gap = least(prev_gap, next_gap, lit(tolerance_seconds * SECOND))
        return when(prev_gap == min_gap, col(f"{role}_before.km")).when(
            next_gap == min_gap, col(f"{role}_after.km")
        )

    timeline = (
        order_within_groups(pivoted, ["later_run", *SIDES], [TIME])
        .look_back(inclusive=True, **build_forecast_structs("_before"))
        .look_ahead(inclusive=True, **build_forecast_structs("_after"))
    )
    return timeline.rows.select(
        *pivoted.columns,
        *(get_matched_distance(role).alias(f"matched_{role}_km") for role in roles),
    )


def diff_successive_runs(
    events: DataFrame, tolerance_seconds: int = MATCH_SECONDS
) -> DataFrame:
    """Label each run's forecasts as "new" or "repeated" relative to the previous run.

    An unmatched forecast from the previous run is "dropped" if its time is on or after the later run's date.
    """
    later_km = col("later_km")
    earlier_km = col("earlier_km")
    matched_km = col("matched_earlier_km")
    is_dropped = col("matched_later_km").isNull() & (
        col(TIME) >= day_start("later_run")
    )
    status_variants = explode_variants(
        {
            "status": when(matched_km.isNull(), "new").otherwise("repeated"),
            DISTANCE: later_km,
            "distance_change_km": later_km - matched_km,
        },
        {
            "status": lit("dropped"),
            DISTANCE: when(is_dropped, earlier_km),
            "distance_change_km": lit(None).cast("double"),
        },
    )
    matched = match_successive_runs(canonicalise_pairs(events), tolerance_seconds)
    return matched.select(
        *named(run_date=col("later_run")), *SIDES, TIME, status_variants
    ).filter(col(DISTANCE).isNotNull())


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the forecast approaches that are new, repeated or dropped between consecutive archived runs."""
    return diff_successive_runs(read_valid_events(spark, tables_dir))
