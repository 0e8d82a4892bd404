"""Data quality metrics for element sets: freshness, maneuver detection, and prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    unix_micros,
)

from nearpass.functions.orbits import semi_major_axis
from nearpass.functions.times import DAY, day_start, elapsed_micros
from nearpass.functions.vectors import position
from nearpass.motion.kepler import two_body_at
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.proximity import Box, PairRule, overlap_join
from nearpass.operators.rows import named
from nearpass.plans.catalog.element_sets import decoded, deduplicate_sets_by_epoch
from nearpass.schemas import POSITION
from nearpass.sources.scratch import checkpoint
from nearpass.sources.tables import read_table


def summarise_set_ages(catalogs: DataFrame, stale_after_days: float = 7.0) -> DataFrame:
    """Summarise, per day and type, the age of each object's latest set as of the start of that day."""
    keys = ["run_date", "object_type"]
    age = (elapsed_micros(F.max("epoch"), day_start("run_date")) / DAY).alias("age")
    ages = decoded(catalogs).groupBy(*keys, "satnum").agg(age).drop("satnum")
    return (
        order_within_groups(ages, keys, ["age"])
        .median("median")
        .rows.groupBy(*keys)
        .agg(
            count("*").alias("objects"),
            F.max("median").alias("median_age_days"),
            F.max("age").alias("max_age_days"),
            count_if(col("age") > stale_after_days).alias("stale_objects"),
        )
    )


def find_maneuvers(catalogs: DataFrame, threshold_km: float = 0.5) -> DataFrame:
    """Find semi-major axis changes between consecutive sets that deviate from the object's median drift."""
    sets = deduplicate_sets_by_epoch(catalogs).select(
        "satnum", "epoch", semi_major_axis().alias("axis"), "inclination_deg"
    )
    lagged = (
        order_within_groups(sets, ["satnum"], ["epoch"])
        .look_back(before=struct("epoch", "axis", "inclination_deg"))
        .rows
    )
    deltas = lagged.filter(col("before").isNotNull()).select(
        "satnum",
        "epoch",
        col("before.epoch").alias("prev_epoch"),
        (col("axis") - col("before.axis")).alias("axis_change_km"),
        (col("inclination_deg") - col("before.inclination_deg")).alias(
            "inclination_change_deg"
        ),
    )
    gap_days = elapsed_micros("prev_epoch", "epoch") / DAY
    drifts = order_within_groups(
        deltas.withColumn("drift", col("axis_change_km") / gap_days),
        ["satnum"],
        ["drift"],
    )
    excess = (col("axis_change_km") - col("usual_drift") * gap_days).alias("excess_km")
    return (
        drifts.median("usual_drift")
        .rows.select(*deltas.columns, excess)
        .filter(F.abs("excess_km") > threshold_km)
    )


def compute_prediction_errors(catalogs: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Compare each set's two-body predictions with later sets' positions and aggregate the error by age in days."""
    sets = deduplicate_sets_by_epoch(catalogs)
    positions = checkpoint(
        two_body_at(sets.withColumn("state_time", col("epoch"))).select(
            *sets.columns, *POSITION
        )
    )
    horizon = horizon_days * DAY
    epoch_micros = unix_micros("epoch")
    age = elapsed_micros("a.epoch", "b.epoch")
    within_horizon = PairRule(keys=["satnum"], ascending="epoch", where=age <= horizon)
    pairs = overlap_join(
        positions,
        Box([epoch_micros], [epoch_micros + horizon]),
        2 * horizon,
        within_horizon,
    )
    predicted = two_body_at(
        pairs.select(
            *(f"a.{name}" for name in sets.columns),
            *named(
                actual=col("b"),
                state_time=col("b.epoch"),
                age_days=ceil(age / DAY).cast("int"),
            ),
        )
    )
    errors = predicted.withColumn("error", (position() - position("actual")).length())
    return errors.groupBy("age_days").agg(
        count("*").alias("comparisons"),
        count_distinct("satnum").alias("objects"),
        avg("error").alias("mean_error_km"),
        F.max("error").alias("max_error_km"),
    )


def element_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the age of each archived day's element sets. Stale sets make screening unreliable."""
    return summarise_set_ages(read_table(spark, tables_dir, "catalog_archive"))


def detect_maneuvers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect sudden orbit changes in the archive, which invalidate earlier forecasts."""
    return find_maneuvers(read_table(spark, tables_dir, "catalog_archive"))


def prediction_error_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the two-body model's position error by element set age over the seven-day horizon."""
    return compute_prediction_errors(read_table(spark, tables_dir, "catalog_archive"))
