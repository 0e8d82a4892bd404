"""Per-run key metrics, updated incrementally as events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, max_by
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from nearpass.functions.times import day_start
from nearpass.operators.calendar import checkpoint_with_days
from nearpass.plans.browse.cleaning import filter_valid_events
from nearpass.plans.browse.figures import key_figure_aggregates, satellite_names
from nearpass.schemas import (
    DATE,
    DOUBLE,
    EVENTS,
    LONG,
    STRING,
    TIMESTAMP,
    with_run_date_field,
    schema,
)
from nearpass.session import SHUFFLE_PARTITIONS
from nearpass.streaming.job import StreamJob

_AGGREGATE_TYPES = {
    "conjunctions": LONG,
    "avg_distance_km": DOUBLE,
    "avg_velocity_km_s": DOUBLE,
    "min_distance_km": DOUBLE,
    "upcoming_24h": LONG,
}
_KEY_METRICS_SCHEMA = schema(run_date=DATE, **_AGGREGATE_TYPES, unique_satellites=LONG)
_COUNTED_SATELLITES_SCHEMA = schema(run_start=TIMESTAMP, satellite=STRING)


class StreamingKeyMetrics(StreamJob):
    """A streaming aggregation without a watermark, so late events are never dropped.

    The state store holds one entry of running totals per run, and one entry per run and satellite name. Unlike
    streaming deduplication, aggregation combines rows before the shuffle, so a hot key (a name in a third of
    all events) causes no skew. A name is counted in the micro-batch that first writes it to a stored table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._figures = self._table("figures", _KEY_METRICS_SCHEMA)
        self._counted = self._table(
            "satellites", _COUNTED_SATELLITES_SCHEMA, "run_start"
        )

    def start(
        self,
        input_dir: str,
        *,
        keep_running: bool = True,
        files_per_batch: int | None = None
    ) -> StreamingQuery:
        # Every state partition writes files in every micro-batch, and AQE cannot coalesce them, so default to one
        # partition per core. The query copies the session config on start, so the override can be temporary.
        is_unset = self.spark.conf.get(SHUFFLE_PARTITIONS, None) is None
        if is_unset:
            self.spark.conf.set(
                SHUFFLE_PARTITIONS, self.spark.sparkContext.defaultParallelism
            )
        try:
            return super().start(
                input_dir, keep_running=keep_running, files_per_batch=files_per_batch
            )
        finally:
            if is_unset:
                self.spark.conf.unset(SHUFFLE_PARTITIONS)

    def feed(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        events_df = filter_valid_events(
            reader.schema(with_run_date_field(EVENTS)).parquet(input_dir)
        )
        exploded_df = events_df.withColumn(
            "satellite", explode(array_append(satellite_names(), None))
        )
        agg_exprs = key_figure_aggregates(
            now=day_start("run_date"), is_event=col("satellite").isNull()
        )
        return exploded_df.groupBy("run_date", "satellite").agg(*agg_exprs)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when the batch is evaluated, so materialise it even if it has already been written.
        updates_df, days = checkpoint_with_days(
            batch_df.withColumn("run_start", day_start("run_date")), "run_start"
        )
        # Counted satellites are committed last, so a retry before that commit detects the same new names.
        if self._counted.label == batch_id:
            return
        new_df = updates_df.join(
            self._counted.read(days=days), _COUNTED_SATELLITES_SCHEMA.names, "left_anti"
        )
        is_satellite = col("satellite").isNotNull()
        if self._figures.label != batch_id:
            delta_df = new_df.withColumn(
                "unique_satellites", is_satellite.cast("long")
            ).select(_KEY_METRICS_SCHEMA.names)
            latest_totals = (
                max_by(name, "conjunctions").alias(name) for name in _AGGREGATE_TYPES
            )
            grouped_by_run = (
                self._figures.read().unionByName(delta_df).groupBy("run_date")
            )
            satellite_count = F.sum("unique_satellites").alias("unique_satellites")
            self._figures.replace(
                grouped_by_run.agg(*latest_totals, satellite_count), batch_id
            )
        self._counted.append(new_df.filter(is_satellite), batch_id)

    def read(self) -> DataFrame:
        return self._figures.read()
