"""Classify objects as payloads, rocket bodies or debris from their orbits, for use when names are uninformative."""

import logging
from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    get,
    lit,
    when,
    xxhash64,
)

from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named
from nearpass.plans.catalog.element_sets import get_latest_sets
from nearpass.session import run_concurrently
from nearpass.sources.scratch import checkpoint, checkpoint_with_metrics
from nearpass.sources.tables import read_table

log = logging.getLogger(__name__)

LABELS = ("PAY", "R/B", "DEB")
FEATURES = ("mean_motion", "eccentricity", "inclination_deg", "drag_term")


def predict_types(
    catalog: DataFrame, registry: DataFrame, num_folds: int = 3, seed: int = 0
) -> DataFrame:
    """Return each object's ``predicted_type``, ``confidence`` and registry ``label`` (null unless it has exactly one).

    Uses stratified k-fold cross-validation. Each fold is scored by a random forest trained on the other
    folds, so all predictions are out-of-fold.
    """
    labels = (
        registry.filter(col("object_type").isin(*LABELS))
        .groupBy(col("norad_cat_id").alias("satnum"))
        .agg(
            when(
                F.min("object_type") == F.max("object_type"), F.min("object_type")
            ).alias("label")
        )
    )
    objects = (
        get_latest_sets(catalog)
        .select("satnum", *FEATURES)
        .join(labels, "satnum", "left")
    )
    hashed = objects.withColumns(
        {"is_labelled": col("label").isNotNull(), "lot": xxhash64(lit(seed), "satnum")}
    )
    numbered = (
        order_within_groups(hashed, ["is_labelled"], ["label", "lot"])
        .row_number("place")
        .rows
    )
    # Round-robin assignment starts at fold 1, so fold 0 has training data whenever any object is labelled.
    fold = when(col("is_labelled"), col("place") % num_folds).otherwise(0)
    objects, metrics = checkpoint_with_metrics(
        numbered.select(*objects.columns, fold.alias("fold")),
        labelled_folds=collect_set(when(col("label").isNotNull(), col("fold"))),
    )
    fold_tasks = [
        partial(
            _predict_fold,
            objects,
            fold,
            bool(set(metrics["labelled_folds"]) - {fold}),
            seed,
        )
        for fold in range(num_folds)
    ]
    return checkpoint(
        reduce(
            DataFrame.unionByName, run_concurrently(catalog.sparkSession, fold_tasks)
        )
    )


def accuracy_by_type(predictions: DataFrame) -> dict[str, float]:
    """Return the fraction of correctly classified objects for each label."""
    is_correct = (col("label") == col("predicted_type")).cast("double")
    return dict(predictions.dropna().groupBy("label").agg(avg(is_correct)).collect())


def learn_object_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each catalogued object's type from its orbit alone."""
    predictions = predict_types(
        read_table(spark, tables_dir, "tle_catalog"),
        read_table(spark, tables_dir, "object_registry"),
    )
    for label, accuracy in sorted(accuracy_by_type(predictions).items()):
        log.info("held-out accuracy for %s: %.3f", label, accuracy)
    return predictions


def _predict_fold(
    objects: DataFrame, fold: int, can_train: bool, seed: int
) -> DataFrame:
    is_held_out = col("fold") == fold
    if not can_train:
        null_predictions = named(
            predicted_type=lit(None).cast("string"), confidence=lit(None).cast("double")
        )
        return objects.filter(is_held_out).select("satnum", "label", *null_predictions)

    labels = lit(list(LABELS))
    # Declaring the classes in metadata avoids a pass to count them and allows folds with missing classes.
    target = (array_position(labels, col("label")) - 1.0).alias(
        "target", metadata={"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(objects)
    classifier = RandomForestClassifier(
        labelCol="target",
        numTrees=20,
        maxDepth=7,
        maxBins=64,
        bootstrap=False,
        seed=seed,
    )
    model = classifier.fit(
        assembled.filter(~is_held_out & col("label").isNotNull()).select(
            "features", target
        )
    )
    return model.transform(assembled.filter(is_held_out)).select(
        "satnum",
        "label",
        get(labels, col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
