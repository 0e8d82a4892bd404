"""Connected components, centrality and temporal reachability in the close-approach graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, explode, when

from nearpass.functions.object_types import DEBRIS
from nearpass.functions.times import utc_date
from nearpass.functions.vectors import is_finite
from nearpass.operators.graph import (
    to_bidirectional_edges,
    connected_components,
    earliest_arrivals,
    page_rank,
)
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    TIME,
    canonicalise_pairs,
    read_valid_events,
)
from nearpass.plans.hits.encounters import PAIR
from nearpass.sources.tables import read_table


def find_linked_groups(events: DataFrame, threshold_km: float = 1.0) -> DataFrame:
    """Find the connected components of objects linked by events closer than ``threshold_km``."""
    components = connected_components(
        events.filter(col(DISTANCE) < threshold_km), *SIDES
    )
    return components.selectExpr(
        "node AS satnum",
        "component AS component_id",
        "size AS component_size",
        "degree AS partners",
    )


def compute_centrality(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each object's PageRank, weighting edges by the number of days on which the pair has an approach."""
    edges = (
        canonicalise_pairs(events)
        .groupBy(*SIDES)
        .agg(count_distinct(utc_date(TIME)).alias("weight"))
    )
    return page_rank(edges, *SIDES, damping=damping).selectExpr(
        "node AS satnum", "degree AS partners", "total_weight", "score"
    )


def compute_debris_reachability(
    hits: DataFrame, threshold_km: float = 1.5
) -> DataFrame:
    """Return each object's earliest arrival time, predecessor and seed over time-ordered contact paths from debris."""
    debris_ids = array(
        *(when(col(f"{side}_object_type") == DEBRIS, col(side)) for side in PAIR)
    )
    seeds = hits.select(explode(debris_ids).alias("node")).dropna()
    contacts = hits.filter(
        is_finite("distance_km")
        & (col("distance_km") < threshold_km)
        & (col("sat1") != col("sat2"))
    )
    arrivals = earliest_arrivals(
        to_bidirectional_edges(
            contacts.withColumnRenamed("hit_time", "time"), *PAIR, "time"
        ),
        seeds,
    )
    return arrivals.selectExpr(
        "node AS satnum",
        "time AS reached_at",
        "via AS via_id",
        "seed AS seed_id",
        "hops",
    )


def encounter_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the connected components of objects linked by approaches under 1 km."""
    return find_linked_groups(read_valid_events(spark, tables_dir))


def encounter_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each object's centrality, used to prioritise objects for monitoring or removal."""
    return compute_centrality(read_valid_events(spark, tables_dir))


def cascade_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest time each object is reachable from debris via a time-ordered path of close approaches."""
    return compute_debris_reachability(read_table(spark, tables_dir, "approach_hits"))
