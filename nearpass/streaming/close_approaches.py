"""Detect close-approach hits incrementally from a stream of state vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from nearpass.functions.vectors import position
from nearpass.operators.calendar import checkpoint_with_days
from nearpass.operators.membership import possibly_among
from nearpass.operators.proximity import (
    CELL,
    CELL_TO_DISTANCE,
    Box,
    cell_key,
    explode_to_cells,
)
from nearpass.operators.rows import named
from nearpass.plans.hits.encounters import PAIR
from nearpass.plans.screening.events import find_hits
from nearpass.plans.screening.rules import STANDARD_RULES, ScreeningRules
from nearpass.plans.states.validation import filter_valid_states
from nearpass.schemas import DOUBLE, LONG, RAW_STATES, STATES, TIMESTAMP, schema
from nearpass.sources.scratch import checkpoint, observe_metrics
from nearpass.streaming.job import StreamJob

_SEEN_STATES_SCHEMA = StructType([field for field in STATES if field.name != "name"])
_HITS_SCHEMA = schema(
    sat1=LONG,
    sat2=LONG,
    hit_time=TIMESTAMP,
    distance_km=DOUBLE,
    rel_velocity_km_s=DOUBLE,
)
# Average number of grid cells that a state's bounding box overlaps. Used only to size the Bloom filter.
_CELLS_PER_STATE = (1 + 1 / CELL_TO_DISTANCE) ** 3


class StreamingScreening(StreamJob):
    """Screens each batch of raw states against itself and against nearby states from earlier batches.

    States may arrive arbitrarily late, so a stream-stream join would need an unbounded state store. Instead, they
    are stored in a table partitioned by day. Each batch reads only the days it covers and joins only states in
    overlapping grid cells. A Bloom filter on those cells selects the states in one scan, without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ScreeningRules = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self._states = self._table("states", _SEEN_STATES_SCHEMA, "state_time")
        self._hits = self._table("hits", _HITS_SCHEMA)

    def feed(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return filter_valid_states(reader.schema(RAW_STATES).parquet(landing)).select(
            _SEEN_STATES_SCHEMA.names
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        observed_df, observation = observe_metrics(batch, states=count("*"))
        new_df, days = checkpoint_with_days(observed_df, "state_time")
        if not days or self._states.label == batch_id:
            return
        # Commit hits first, so that a retry sees the states table as it was before this batch.
        if self._hits.label != batch_id:
            nearby_df = self._within_reach(
                self._states.read(days=days), new_df, observation.get["states"]
            )
            states = nearby_df.withColumn("is_new", lit(False)).unionByName(
                new_df.withColumn("is_new", lit(True))
            )
            self._hits.append(
                find_hits(states, self.rules, involving=col("is_new")), batch_id
            )
        self._states.append(new_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per pair and timestamp, with the minimum distance and maximum relative speed seen so far."""
        aggs = named(
            distance_km=F.min("distance_km"),
            rel_velocity_km_s=F.max("rel_velocity_km_s"),
        )
        return self._hits.read().groupBy(*PAIR, "hit_time").agg(*aggs)

    def _within_reach(
        self, stored_df: DataFrame, new_df: DataFrame, new_count: int
    ) -> DataFrame:
        """Return stored states that may be near a new state, checkpointed because screening reads them repeatedly."""
        if not stored_df.inputFiles():
            return stored_df
        grid = 2 * CELL_TO_DISTANCE * self.rules.limit_km, ["state_time"]
        cells_df = explode_to_cells(
            new_df, Box.around(position(), self.rules.limit_km), *grid
        )
        expected_cells = round(_CELLS_PER_STATE * new_count)
        return checkpoint(
            possibly_among(
                stored_df,
                cell_key(position(), *grid),
                cells_df.select(CELL),
                expected_cells,
            )
        )
