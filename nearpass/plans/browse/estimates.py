"""Fast approximate event statistics based on sketches and sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    count,
    count_if,
    date_add,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    ln,
    percentile_approx,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from nearpass.functions.times import utc_date
from nearpass.operators.ordered import top_n_per_group
from nearpass.operators.rows import named, explode_variants
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    SPEED,
    TIME,
    canonicalise_pairs,
    combined_type,
    read_valid_events,
)
from nearpass.schemas import DATE, LONG, schema
from nearpass.sources.parquet import parquet_writer
from nearpass.sources.scratch import checkpoint, new_scratch_path

DAILY_SKETCHES = schema(
    approach_date=DATE, event_count=LONG, objects=BinaryType(), pairs=BinaryType()
)

# A theta sketch of 2^14 entries takes at most 128 KB and has a standard error of 0.8%. Unlike HyperLogLog,
# it is exact for smaller sets, and its estimate does not depend on row order.
_SKETCH_BITS = 14
# Partial frequent-item sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 64


def write_daily_sketches(events: DataFrame, path: str) -> DataFrame:
    """Write the event count and theta sketches of objects and pairs per approach date, and return the table."""
    sides = canonicalise_pairs(events).select(
        utc_date(TIME).alias("approach_date"), *SIDES, posexplode(array(*SIDES))
    )
    is_first_side = col("pos") == 0
    daily_sketches = sides.groupBy("approach_date").agg(
        count_if(is_first_side).alias("event_count"),
        theta_sketch_agg("col", _SKETCH_BITS).alias("objects"),
        theta_sketch_agg(when(is_first_side, xxhash64(*SIDES)), _SKETCH_BITS).alias(
            "pairs"
        ),
    )
    parquet_writer(daily_sketches).save(path)
    return events.sparkSession.read.schema(DAILY_SKETCHES).parquet(path)


def estimate_weekly_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct objects and pairs per day and per trailing 7-day window, using only the daily sketches."""
    is_current_day = col("days_back") == 0
    windows = sketches.withColumn("days_back", explode(sequence(lit(0), lit(6))))

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, _SKETCH_BITS))

    estimates = windows.groupBy(
        date_add("approach_date", "days_back").alias("approach_date")
    ).agg(
        F.sum(when(is_current_day, col("event_count"))).alias("event_count"),
        *(
            estimate_distinct(when(is_current_day, col(name))).alias(name)
            for name in ("objects", "pairs")
        ),
        *(
            estimate_distinct(col(name)).alias(f"{name}_7d")
            for name in ("objects", "pairs")
        ),
    )
    return estimates.filter(col("event_count").isNotNull())


def estimate_percentiles(
    events: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate distance and speed percentiles per combined type, with rank error bounded by ``relative_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / relative_error)
    measures = {"distance": DISTANCE, "speed": SPEED}
    summaries = events.groupBy(combined_type().alias("combined_type")).agg(
        count("*").alias("event_count"),
        *(
            percentile_approx(column, quantiles, accuracy).alias(measure)
            for measure, column in measures.items()
        ),
    )
    by_measure = summaries.select(
        "*",
        explode_variants(
            *({"measure": lit(name), "values": col(name)} for name in measures)
        ),
    )
    pairs = arrays_zip(
        lit(list(percentiles)).alias("pct"), col("values").alias("estimate")
    )
    return by_measure.select("*", inline(pairs)).select(
        "combined_type", "measure", "pct", "event_count", "estimate"
    )


def estimate_frequent_objects(events: DataFrame, support: float = 0.002) -> DataFrame:
    """Find frequent objects in a single scan.

    Returns every object whose share of all involvements exceeds ``support``, and none below ``support / 2``.
    The frequent-items sketch is sized to keep its error below ``support / 4``.
    """
    max_tracked = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    objects = events.select(explode(array(*SIDES)).alias("satnum")).dropna()
    groups = objects.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    sketches = groups.agg(
        *named(
            sketch=expr(f"approx_top_k_accumulate(satnum, {max_tracked})"),
            size=count("*"),
        )
    )
    # Combining zero sketches raises an error, so group by a constant: empty input then yields no rows.
    merged = sketches.groupBy(lit("all")).agg(
        *named(
            sketch=expr(f"approx_top_k_combine(sketch, {max_tracked})"),
            total_involvements=F.sum("size"),
        )
    )
    top_items = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_involvements"
    )
    candidates = top_items.toDF("satnum", "involvements", "total_involvements")
    return candidates.filter(
        col("involvements") > 0.75 * support * col("total_involvements")
    )


def stratified_sample(
    events: DataFrame, max_per_type: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_per_type`` events per combined type without replacement, adding a sampling ``weight``.

    Each row gets a pseudorandom key from a hash of its values and the smallest keys are selected, so the
    sample is deterministic regardless of partitioning. Duplicate rows get separate keys.
    """
    output_cols = [
        "combined_type",
        "run_date",
        "obj1_name",
        "obj2_name",
        TIME,
        DISTANCE,
        SPEED,
        "severity_rank",
    ]
    row_counts = checkpoint(
        events.withColumn("combined_type", combined_type())
        .groupBy(*output_cols)
        .count()
    )
    keyed = row_counts.withColumn("hash", xxhash64(lit(seed), *output_cols)).withColumn(
        "lot",
        explode(_smallest_exponential_draws(col("hash"), col("count"), max_per_type)),
    )
    sampled = top_n_per_group(
        keyed, ["combined_type"], ["lot", *output_cols[1:]], max_per_type, "place"
    )
    stratum_size = F.sum("count")
    weights = row_counts.groupBy("combined_type").agg(
        (stratum_size / least(stratum_size, lit(max_per_type))).alias("weight")
    )
    return sampled.join(weights, "combined_type").select(*output_cols, "weight")


def approx_distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct objects and pairs in close approaches, per day and per trailing week."""
    return estimate_weekly_distinct(
        write_daily_sketches(
            read_valid_events(spark, tables_dir), new_scratch_path(spark, "sketches")
        )
    )


def approx_event_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate percentiles of miss distance and relative speed for each pair of object types."""
    return estimate_percentiles(read_valid_events(spark, tables_dir))


def approx_frequent_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the objects involved in a large share of all close approaches, with estimated counts."""
    return estimate_frequent_objects(read_valid_events(spark, tables_dir))


def sample_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a weighted sample for the scatter plot, stratified so that rare type pairs stay visible."""
    return stratified_sample(read_valid_events(spark, tables_dir))


def _smallest_exponential_draws(seed: Column, num_draws: Column, limit: int) -> Column:
    """Return the ``limit`` smallest of ``num_draws`` exponential draws without generating the rest.

    By Renyi's representation of order statistics, the k-th smallest of n draws is the previous one plus an
    independent exponential draw divided by (n - k + 1).
    """

    def append_next_draw(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 11) + 1) / float(2**53)
        return array_append(
            acc, element_at(acc, -1) - ln(uniform) / (num_draws - k + 1)
        )

    draw_indices = sequence(lit(1).cast("long"), least(num_draws, lit(limit)))
    return F.slice(aggregate(draw_indices, array(lit(0.0)), append_next_draw), 2, limit)
