"""Incremental screening: add newly tracked objects to stored results without rescreening existing pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearpass.operators.lookups import prepare_lookup
from nearpass.plans.screening.events import events_of, find_hits, with_severity_rank
from nearpass.plans.screening.rules import STANDARD_RULES, ScreeningRules
from nearpass.plans.states.validation import read_valid_states
from nearpass.schemas import DOUBLE, INT, LONG, TIMESTAMP, schema
from nearpass.sources.scratch import checkpoint, new_scratch_path
from nearpass.sources.tables import read_table
from nearpass.sources.versioned import VersionedTable

DELIVERED_EVENTS = schema(
    obj1=LONG,
    obj2=LONG,
    closest_approach_time=TIMESTAMP,
    min_distance_km=DOUBLE,
    max_relative_velocity_km_s=DOUBLE,
    severity_rank=INT,
    delivery=INT,
)


def screen_delivery(
    states: DataFrame, delivery: int, rules: ScreeningRules = STANDARD_RULES
) -> DataFrame:
    """Screen a delivery's objects against each other and against earlier deliveries, and return the events.

    ``states`` must contain valid states with a ``delivery`` column: the batch number in which each object arrived.
    """
    hits = find_hits(
        states.filter(col("delivery") <= delivery),
        rules,
        involving=col("delivery") == delivery,
    )
    return events_of(hits, rules).drop("obj1_type", "obj2_type")


class RankedEvents:
    """A versioned table of ranked events, updated one delivery at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, DELIVERED_EVENTS)

    def merge(self, events: DataFrame, delivery: int) -> None:
        """Replace any stored events for ``delivery`` with ``events`` and recompute all severity ranks."""
        retained_events = (
            self.read().filter(col("delivery") != delivery).drop("severity_rank")
        )
        self._table.replace(
            with_severity_rank(
                retained_events.unionByName(
                    events.withColumn("delivery", lit(delivery))
                )
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


def incremental_rescreen(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Screen the catalogued objects, incrementally add the remaining objects, and return all events."""
    catalogued = (
        read_table(spark, tables_dir, "tle_catalog")
        .select("satnum", lit(1).alias("delivery"))
        .distinct()
    )
    states = (
        read_valid_states(spark, tables_dir)
        .drop("name")
        .join(prepare_lookup(catalogued), "satnum", "left")
    )
    states = checkpoint(states.fillna({"delivery": 2}))

    events_table = RankedEvents(
        spark, store_path or new_scratch_path(spark, "ranked-events")
    )
    for delivery in (1, 2):
        events_table.merge(screen_delivery(states, delivery), delivery)
    return events_table.read()
