"""Count distinct hits per hour from a stream with duplicate and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamReader

from nearpass.functions.times import HOUR, elapsed_micros, floor_time
from nearpass.functions.vectors import is_finite
from nearpass.operators.calendar import checkpoint_with_days
from nearpass.operators.rows import named
from nearpass.schemas import DOUBLE, HIT_FEED, LONG, TIMESTAMP, schema
from nearpass.sources.scratch import checkpoint
from nearpass.streaming.job import StreamJob

_HIT_KEY_SCHEMA = schema(sat1=LONG, sat2=LONG, hit_time=TIMESTAMP)
_COUNT_COLUMNS = ("hit_count", "repeated_rows", "late_rows")
_HOURLY_HITS_SCHEMA = schema(
    hour_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, LONG), min_distance_km=DOUBLE
)


class HourlyHits(StreamJob):
    """Maintains deduplicated hourly hit counts.

    Lateness is based on each row's ``hit_time`` and ``received_at`` rather than a watermark, so the counts
    do not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: float = 2):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self._hours = self._table("hours", _HOURLY_HITS_SCHEMA)
        self._late = self._table("late", HIT_FEED)
        self._seen = self._table("seen", _HIT_KEY_SCHEMA, "hit_time")

    def feed(self, reader: DataStreamReader, landing: str) -> DataFrame:
        is_late = (
            elapsed_micros("hit_time", "received_at") > self.late_after_hours * HOUR
        )
        return reader.schema(HIT_FEED).parquet(landing).withColumn("is_late", is_late)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The deduplication keys are committed last, so retrying an incomplete batch treats the same hits as new.
        if self._seen.label == batch_id:
            return
        is_on_time = ~col("is_late")
        with_counted_time = batch.withColumn(
            "counted_time", when(is_on_time, col("hit_time"))
        )
        new_df, days = checkpoint_with_days(with_counted_time, "counted_time")
        seen_keys = self._seen.read(days=days)
        min_dist = F.min(
            when(is_on_time & is_finite("distance_km"), col("distance_km"))
        )
        hits = checkpoint(
            new_df.groupBy(*_HIT_KEY_SCHEMA.names)
            .agg(
                *named(
                    timely_rows=count_if(is_on_time),
                    late_rows=count_if("is_late"),
                    min_distance_km=min_dist,
                )
            )
            .join(
                seen_keys.withColumn("was_seen", lit(True)),
                _HIT_KEY_SCHEMA.names,
                "left",
            )
            .withColumn(
                "hit_count",
                ((col("timely_rows") > 0) & col("was_seen").isNull()).cast("long"),
            )
        )
        if self._late.label != batch_id:
            self._late.append(new_df.filter("is_late"), batch_id)
        if self._hours.label != batch_id:
            self._hours.replace(self._with_added(hits), batch_id)
        self._seen.append(hits.filter(col("hit_count") > 0), batch_id)

    def read(self) -> DataFrame:
        """Return hourly counts of distinct on-time hits, duplicates and late rows, and the minimum on-time distance."""
        return self._hours.read()

    def late_rows(self) -> DataFrame:
        """Return the unmodified rows that arrived too late to count as hits."""
        return self._late.read()

    def _with_added(self, hits: DataFrame) -> DataFrame:
        increments = hits.withColumns(
            {
                "hour_start": floor_time("hit_time", HOUR),
                "repeated_rows": col("timely_rows") - col("hit_count"),
            }
        )
        by_hour = (
            self._hours.read()
            .unionByName(increments.select(_HOURLY_HITS_SCHEMA.names))
            .groupBy("hour_start")
        )
        return by_hour.agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("min_distance_km").alias("min_distance_km")
        )
