"""Enrich hits with object metadata and element set age, and compute rolling hit counts per object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from nearpass.functions.times import HOUR, elapsed_micros, add_micros
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.rows import named, explode_variants
from nearpass.plans.catalog.element_sets import decoded
from nearpass.plans.catalog.registry import with_names_and_owners
from nearpass.plans.hits.encounters import PAIR
from nearpass.sources.owners import owners_in
from nearpass.sources.tables import read_table


def with_element_epochs(hits: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return each distinct hit with both objects' latest epochs as of the hit time, and the older epoch's age.

    The as-of join unions hits and epochs into one sorted timeline per object, avoiding a range join.
    """
    epochs = (
        decoded(catalogs)
        .select("satnum", *named(time=col("epoch"), is_hit=lit(False)))
        .distinct()
    )
    object_hits = (
        _distinct_hits_per_object(hits)
        .withColumnRenamed("hit_time", "time")
        .withColumn("is_hit", lit(True))
    )
    timeline = order_within_groups(
        object_hits.unionByName(epochs, allowMissingColumns=True),
        ["satnum"],
        ["time", "is_hit"],
    )
    hits_with_epoch = timeline.look_back(
        epoch=when(~col("is_hit"), col("time"))
    ).rows.filter("is_hit")
    pair_epochs = hits_with_epoch.groupBy(*PAIR, col("time").alias("hit_time")).agg(
        *(
            F.max(when(col("satnum") == col(side), col("epoch"))).alias(f"{side}_epoch")
            for side in PAIR
        )
    )
    has_both_epochs = col("sat1_epoch").isNotNull() & col("sat2_epoch").isNotNull()
    return pair_epochs.withColumn(
        "oldest_age_hours",
        when(
            has_both_epochs,
            elapsed_micros(least("sat1_epoch", "sat2_epoch"), "hit_time") / HOUR,
        ),
    )


def compute_peak_loads(hits: DataFrame, window_hours: int = 24) -> DataFrame:
    """Return each object's distinct hit and partner counts, and its peak hit count over a trailing window.

    Each hit emits +1 at its timestamp and -1 one window later, so the rolling count is a running sum.
    """
    delta = explode_variants(
        {"time": col("hit_time"), "change": lit(1)},
        {"time": add_micros("hit_time", window_hours * HOUR), "change": lit(-1)},
    )
    deltas_by_time = (
        _distinct_hits_per_object(hits)
        .select("satnum", delta)
        .groupBy("satnum", "time")
        .agg(*named(new_hits=count_if(col("change") > 0), change=F.sum("change")))
    )
    loads = (
        order_within_groups(deltas_by_time, ["satnum"], ["time"])
        .running_sum(load=col("change"))
        .rows.filter(col("new_hits") > 0)
    )
    peaks = loads.groupBy("satnum").agg(
        F.sum("new_hits").alias("hit_count"),
        F.max("load").alias("peak_load"),
        min_by("time", struct(-col("load"), "time")).alias("peak_time"),
    )
    partner_id = coalesce(nullif("sat1", "satnum"), nullif("sat2", "satnum"))
    partner_counts = (
        _explode_objects(hits)
        .groupBy("satnum")
        .agg(count_distinct(partner_id).alias("partners"))
    )
    return peaks.join(partner_counts, "satnum").select(
        "satnum", "hit_count", "partners", "peak_load", "peak_time"
    )


def enrich_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stored hits between catalogued objects, with both objects' names and owner countries."""
    hits = read_table(spark, tables_dir, "approach_hits").select(
        *PAIR, "hit_time", "distance_km"
    )
    owners = owners_in(read_table(spark, tables_dir, "object_registry"))
    enriched = with_names_and_owners(
        hits, read_table(spark, tables_dir, "tle_catalog"), owners, *PAIR
    )
    return enriched.select(
        *hits.columns, "sat1_name", "sat2_name", "sat1_country", "sat2_country"
    )


def hit_element_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the element set age for each stored hit, as an indicator of its reliability."""
    return with_element_epochs(
        read_table(spark, tables_dir, "approach_hits"),
        read_table(spark, tables_dir, "catalog_archive"),
    )


def object_rolling_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each object's peak hit count over a rolling 24-hour window."""
    return compute_peak_loads(read_table(spark, tables_dir, "approach_hits"))


def _explode_objects(hits: DataFrame) -> DataFrame:
    return hits.withColumn("satnum", explode(array_distinct(array(*PAIR))))


def _distinct_hits_per_object(hits: DataFrame) -> DataFrame:
    """Deduplicate hits and explode each into one row per distinct object."""
    return _explode_objects(hits.select(*PAIR, "hit_time").distinct())
