"""Predict whether a forecast approach will persist in the next day's run."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    exp,
    lit,
)

from nearpass.functions.object_types import DEBRIS, SATELLITE
from nearpass.functions.times import DAY, day_start, elapsed_micros
from nearpass.operators.rows import named
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    SPEED,
    TIME,
    canonicalise_pairs,
    read_valid_events,
    side_types,
)
from nearpass.plans.daily.publishing import published_dates
from nearpass.plans.forecasts.changes import match_successive_runs
from nearpass.sources.scratch import checkpoint, checkpoint_with_metrics
from nearpass.sources.tables import read_table

log = logging.getLogger(__name__)

_FORECAST_KEYS = ["run_date", *SIDES, TIME]
# Plausible measurements are well below this scale, where the asinh transform in _build_features is nearly linear.
_MEASUREMENT_SCALE = 20.0


def cases(events: DataFrame, published_runs: Collection[date]) -> DataFrame:
    """Return forecasts that could recur in the next day's published run, labelled with whether they ``persisted``."""

    def count_objects_of_type(object_type: str) -> Column:
        return F.max(
            sum((side_type == object_type).cast("double") for side_type in side_types())
        )

    canonical_events = canonicalise_pairs(events)
    matched = checkpoint(match_successive_runs(canonical_events))
    next_run_matches = matched.filter(col("earlier_km").isNotNull()).select(
        date_sub("later_run", 1).alias("run_date"), *SIDES, TIME, "matched_later_km"
    )
    previous_run_matches = matched.filter(col("later_km").isNotNull()).select(
        col("later_run").alias("run_date"),
        *SIDES,
        TIME,
        col("matched_earlier_km").alias("previous_km")
    )
    next_day = date_add("run_date", 1)
    return (
        canonical_events.filter(
            next_day.isin(list(published_runs)) & (col(TIME) >= day_start(next_day))
        )
        .groupBy(*_FORECAST_KEYS)
        .agg(
            *named(
                km=F.min(DISTANCE),
                speed=F.max(SPEED),
                debris=count_objects_of_type(DEBRIS),
                satellites=count_objects_of_type(SATELLITE),
            )
        )
        .join(next_run_matches, _FORECAST_KEYS, "left")
        .join(previous_run_matches, _FORECAST_KEYS, "left")
        .withColumn("persisted", col("matched_later_km").isNotNull())
        .drop("matched_later_km")
    )


def predict_persistence(
    events: DataFrame, published_runs: Collection[date], train_before: date
) -> DataFrame:
    """Fit a logistic regression on runs before ``train_before`` and predict ``probability`` for the remaining runs."""
    features = _build_features()
    is_training = col("run_date") < train_before
    examples, training_counts = checkpoint_with_metrics(
        cases(events, published_runs).select(
            *_FORECAST_KEYS, "persisted", *named(**features)
        ),
        cases=count_if(is_training),
        persisted=count_if(is_training & col("persisted")),
    )
    if 0 < training_counts["persisted"] < training_counts["cases"]:
        training = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples.filter(is_training))
        classifier = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        model = classifier.fit(
            training.select("features", col("persisted").cast("double").alias("label"))
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients.toArray(), strict=True)
        )
        probability = 1.0 / (1.0 + exp(-sum(terms, lit(model.intercept))))
    else:
        # A model cannot be fitted with fewer than two classes, so fall back to the Laplace-smoothed base rate.
        probability = lit(
            (training_counts["persisted"] + 1) / (training_counts["cases"] + 2)
        )
    return examples.filter(~is_training).select(
        *_FORECAST_KEYS, "persisted", probability.alias("probability")
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC, or None if fewer than two classes are present."""
    scored = predictions.select(
        "probability", col("persisted").cast("double").alias("label")
    )
    if not 0 < (scored.agg(avg("label")).first()[0] or 0) < 1:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scored
    )


def learn_event_persistence(
    spark: SparkSession, tables_dir: str, train_before: date = date(2025, 12, 31)
) -> DataFrame:
    """Predict the probability that each recent forecast persists, so analysts can prioritise their review."""
    published_runs = published_dates(read_table(spark, tables_dir, "run_log"))
    predictions = predict_persistence(
        read_valid_events(spark, tables_dir), published_runs, train_before
    )
    log.info(
        "area under the ROC curve on the runs from %s on: %s",
        train_before,
        area_under_roc(predictions),
    )
    return predictions


def _build_features() -> dict[str, Column]:
    """Build feature columns from data available on the forecast date, avoiding leakage from later runs.

    A monotonic transform compresses large measurements so that a single outlier cannot distort the fit.
    """

    def compress_outliers(value: Column) -> Column:
        return asinh(asinh(value / _MEASUREMENT_SCALE)) * _MEASUREMENT_SCALE

    km = compress_outliers(col("km"))
    previous_km = compress_outliers(col("previous_km"))
    return {
        "km": km,
        "km_squared": km * km,
        "speed": compress_outliers(col("speed")),
        "lead_days": compress_outliers(
            elapsed_micros(day_start("run_date"), TIME) / DAY
        ),
        "debris": col("debris"),
        "satellites": col("satellites"),
        "seen_before": previous_km.isNotNull().cast("double"),
        "change_km": coalesce(F.abs(km - previous_km), lit(0.0)),
    }
