"""Incrementally update encounters from a stream of hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from nearpass.functions.times import SECOND
from nearpass.operators.calendar import checkpoint_with_buckets
from nearpass.plans.hits.encounters import (
    ENCOUNTERS,
    GAP_SECONDS,
    PAIR,
    as_encounters,
    filter_valid_hits,
    merge_encounters,
)
from nearpass.schemas import HIT_FEED
from nearpass.streaming.job import StreamJob

PAIR_BUCKETS = 8


class StreamingEncounters(StreamJob):
    """Sessionizes hits into encounters. An arbitrarily late hit may extend one or merge two, replacing the old rows.

    A session window would need a watermark and therefore drop late hits. Instead, encounters are partitioned by
    date range and bucketed by pair. Each batch reads and rewrites only the days and buckets that its hits can
    affect. Increase ``pair_buckets`` for a larger feed; the bucket count is fixed by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = GAP_SECONDS,
        pair_buckets: int = PAIR_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self._encounters = self._table(
            "encounters",
            ENCOUNTERS,
            "first_time",
            "last_time",
            bucket_keys=PAIR,
            buckets=pair_buckets,
        )

    def feed(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return as_encounters(
            filter_valid_hits(reader.schema(HIT_FEED).parquet(landing))
        ).select(ENCOUNTERS.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        margin_micros = (self.gap_seconds + 1) * SECOND
        new_df, partitions = checkpoint_with_buckets(
            batch, "first_time", self._encounters.bucket(), margin_micros
        )
        if partitions and self._encounters.label != batch_id:
            merged = merge_encounters(
                self._encounters.read(days=partitions).unionByName(new_df),
                self.gap_seconds,
            )
            self._encounters.replace(merged, batch_id, days=partitions)

    def read(self) -> DataFrame:
        """Return all encounters, including those that future hits may extend."""
        return self._encounters.read()
