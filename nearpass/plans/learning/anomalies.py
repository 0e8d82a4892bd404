"""Detect element sets that are faulty or attributed to the wrong object, before they cause false events.

The baseline drift between an object's element sets is estimated from the archive for each orbit regime.
A set is suspect if it is inconsistent with all of its neighbours (the two preceding and two following sets).
A real maneuver is not marked suspect, because subsequent sets agree with the new orbit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    degrees,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    radians,
    signum,
    sin,
    struct,
    when,
)

from nearpass.functions.orbits import j2_precession_rates, semi_major_axis
from nearpass.functions.times import DAY, elapsed_micros
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named
from nearpass.plans.catalog.element_sets import deduplicate_sets_by_epoch
from nearpass.sources.scratch import checkpoint
from nearpass.sources.tables import read_table

# Elements to compare, each with a floor on the standard deviation of its daily change. Without the floor,
# a last-digit change in a near-constant element would be flagged as an anomaly.
_MIN_SPREAD = {
    "axis_km": 0.01,
    "eccentricity": 2e-6,
    "inclination_deg": 5e-4,
    "node_deg": 5e-3,
}
# Width of the 10th to 90th percentile range of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.5631


def score_sets(catalogs: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return one row per object and epoch with its anomaly ``score``, ``worst_element`` and ``verdict``.

    The score is the largest per-element robust z-score against the set's best-matching neighbour. The
    verdict is "usual" up to ``threshold``. Above it, the verdict is "suspect", or "unconfirmed" for an object's
    latest set, which could reflect a maneuver. Sets with no neighbours are marked "alone".
    """
    drift = checkpoint(_compute_neighbour_drift(catalogs))
    deciles = (
        percentile_approx(name, [0.1, 0.5, 0.9]).alias(f"usual_{name}")
        for name in _MIN_SPREAD
    )
    # One row per orbit regime. Use the neighbour's regime, since a faulty set may fall into a rare one.
    baselines = broadcast(drift.groupBy("neighbour_regime").agg(*deciles))

    def score_element(name: str) -> Column:
        p10, median, p90 = (col(f"usual_{name}")[index] for index in range(3))
        robust_stddev = greatest((p90 - p10) / _DECILE_RANGE, lit(_MIN_SPREAD[name]))
        return struct(
            *named(
                score=F.abs(col(name) - median) / robust_stddev, worst_element=lit(name)
            )
        )

    max_z_score = when(
        col("days").isNotNull(), greatest(*map(score_element, _MIN_SPREAD))
    )
    grouped_by_set = drift.join(baselines, "neighbour_regime", "left").groupBy(
        "satnum", "epoch", "regime"
    )
    scored = grouped_by_set.agg(
        *named(best=F.min(max_z_score), has_later=F.max("days") > 0)
    )
    verdict = (
        when(col("best").isNull(), "alone")
        .when(col("best.score") <= threshold, "usual")
        .when(col("has_later"), "suspect")
        .otherwise("unconfirmed")
    )
    return scored.select(
        "satnum", "epoch", "regime", "best.*", verdict.alias("verdict")
    )


def learn_element_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each archived element set by its deviation from the same object's neighbouring sets."""
    return score_sets(read_table(spark, tables_dir, "catalog_archive"))


def _regime() -> Column:
    """Classify orbits into regimes whose elements drift at different rates, mostly due to drag."""
    mean_motion = col("mean_motion")
    return (
        when(col("eccentricity") > 0.25, "eccentric")
        .when(mean_motion > 15.5, "decaying")
        .when(mean_motion > 14.8, "low")
        .when(mean_motion > 11.25, "upper_low")
        .when(mean_motion > 1.2, "medium")
        .otherwise("high")
    )


def _compute_neighbour_drift(catalogs: DataFrame) -> DataFrame:
    """Return one row per set and neighbour, with the offset in ``days`` and each element's forward daily drift."""
    derived_columns = named(regime=_regime(), axis_km=semi_major_axis())
    orbit = struct(
        "epoch", "eccentricity", "inclination_deg", "node_deg", *derived_columns
    )
    node_drift = degrees(j2_precession_rates()[0]) * 86400.0
    element_sets = deduplicate_sets_by_epoch(catalogs).select(
        "satnum", "epoch", *named(own=orbit, node_drift=node_drift)
    )
    with_neighbours = (
        order_within_groups(element_sets, ["satnum"], ["epoch"])
        .look_back(before=col("own"))
        .look_back(two_before=col("before"))
        .look_ahead(after=col("own"))
        .look_ahead(two_after=col("after"))
    )
    pairs = with_neighbours.rows.withColumn(
        "other", explode(array("two_before", "before", "after", "two_after"))
    )
    days = elapsed_micros("own.epoch", "other.epoch") / DAY

    deltas = {name: col(f"other.{name}") - col(f"own.{name}") for name in _MIN_SPREAD}
    # Subtract the expected nodal precession, and down-weight near-equatorial orbits, where the node is ill-defined.
    node_residual = (
        pmod(deltas["node_deg"] - col("node_drift") * days + 180.0, lit(360.0)) - 180.0
    )
    deltas["node_deg"] = node_residual * sin(radians("own.inclination_deg"))
    # Clamp the interval to at least one day: over shorter intervals, noise dominates drift.
    per_day_factor = signum(days) / greatest(F.abs(days), lit(1.0))
    rates = {name: delta * per_day_factor for name, delta in deltas.items()}
    return pairs.select(
        "satnum",
        "epoch",
        "own.regime",
        *named(neighbour_regime=col("other.regime"), days=days, **rates),
    )
