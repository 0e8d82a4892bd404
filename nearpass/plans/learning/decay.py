"""Estimate each object's orbital decay by linear regression over its element sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    unix_micros,
    var_pop,
)

from nearpass.functions.orbits import EARTH_RADIUS_KM, semi_major_axis
from nearpass.functions.times import DAY, elapsed_micros
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.plans.catalog.element_sets import deduplicate_sets_by_epoch
from nearpass.sources.scratch import checkpoint
from nearpass.sources.tables import read_table

_MIN_SETS = 3


def fit_height_trends(catalogs: DataFrame, horizon_days: float = 7.0) -> DataFrame:
    """Return the least-squares slope, forecast height and RMSE for each object with at least three epochs.

    Single-pass sums suffer catastrophic cancellation when the fit is good. The first pass therefore computes an
    initial fit, and the second fits its residuals, with time measured from the latest epoch.
    """
    heights = checkpoint(
        deduplicate_sets_by_epoch(catalogs).select(
            "satnum", "epoch", (semi_major_axis() - EARTH_RADIUS_KM).alias("height")
        )
    )
    unix_days = unix_micros("epoch") / DAY
    slope = regr_slope("height", unix_days)
    initial_fits = heights.groupBy("satnum").agg(
        *named(set_count=count("*"), last_epoch=F.max("epoch"), rough_slope=slope),
        (avg("height") + slope * (F.max(unix_days) - avg(unix_days))).alias(
            "rough_height"
        ),
    )
    fit_lookup = prepare_lookup(initial_fits.filter(col("set_count") >= _MIN_SETS))

    day_offset = elapsed_micros("last_epoch", "epoch") / DAY
    residual = col("height") - col("rough_height") - col("rough_slope") * day_offset
    residual_slope = regr_slope(residual, day_offset)
    residual_intercept = regr_intercept(residual, day_offset)
    mse = greatest(
        var_pop(residual) - residual_slope * covar_pop(residual, day_offset), lit(0.0)
    )
    grouped_by_object = heights.join(fit_lookup, "satnum").groupBy(*fit_lookup.columns)
    return grouped_by_object.agg(
        (col("rough_slope") + residual_slope).alias("slope_km_per_day"),
        (
            col("rough_height")
            + residual_intercept
            + (col("rough_slope") + residual_slope) * horizon_days
        ).alias("forecast_height_km"),
        sqrt(mse).alias("rmse_km"),
    ).drop("rough_slope", "rough_height")


def learn_decay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each archived object's decay rate and its height seven days after its latest element set."""
    return fit_height_trends(read_table(spark, tables_dir, "catalog_archive"))
