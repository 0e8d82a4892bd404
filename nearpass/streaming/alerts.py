"""Alert owners to very close hits, suppressing repeat alerts for a pair that stays close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from nearpass.functions.times import HOUR, add_micros, utc_date
from nearpass.functions.vectors import is_finite
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.throttle import throttle
from nearpass.plans.catalog.registry import countries
from nearpass.plans.hits.encounters import PAIR
from nearpass.schemas import DOUBLE, HIT_FEED, LONG, STRING, TIMESTAMP, schema
from nearpass.sources.scratch import checkpoint, checkpoint_with_metrics
from nearpass.streaming.job import StreamJob

_ALERTS_SCHEMA = schema(
    sat1=LONG,
    sat2=LONG,
    received_at=TIMESTAMP,
    country=STRING,
    hit_time=TIMESTAMP,
    distance_km=DOUBLE,
)
_TIEBREAK_COLUMNS = ("distance_km", "hit_time")
_CANDIDATE_COLUMNS = (*PAIR, "received_at", *_TIEBREAK_COLUMNS)


class OwnerAlerts(StreamJob):
    """Generates alerts from hits that arrive in ``received_at`` order. ``owners`` has ``satnum`` and ``owner`` columns.

    Stored alerts determine which pairs are suppressed, so suppression survives restarts. The next batch may contain
    a closer hit with the latest ``received_at``, so alerts with that timestamp stay in a pending table until a later
    timestamp arrives. Each alert is then appended once and never updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        owners: DataFrame,
        limit_km: float = 1.0,
        silence_hours: float = 6,
    ):
        super().__init__(spark, folder)
        self.limit_km = limit_km
        self._silence = round(silence_hours * HOUR)
        self._countries = prepare_lookup(countries(owners).select("satnum", "country"))
        self._alerts = self._table("alerts", _ALERTS_SCHEMA, "received_at")
        self._pending = self._table("pending", _ALERTS_SCHEMA)

    def feed(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return reader.schema(HIT_FEED).parquet(landing).select(*_CANDIDATE_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The pending table is committed last, so retrying an incomplete batch starts from the same pending alerts.
        if self._pending.label == batch_id:
            return
        candidates, time_bounds = checkpoint_with_metrics(
            batch.select(*_CANDIDATE_COLUMNS).union(
                self._pending.read().select(*_CANDIDATE_COLUMNS)
            ),
            since=utc_date(F.min(add_micros("received_at", -self._silence))).cast(
                "string"
            ),
            latest=F.max(unix_micros("received_at")),
        )
        if time_bounds["latest"] is None:
            return
        close_hits = candidates.filter(
            is_finite("distance_km") & (col("distance_km") < self.limit_km)
        )
        history = self._alerts.read(date.fromisoformat(time_bounds["since"])).select(
            *_CANDIDATE_COLUMNS
        )
        throttled = throttle(
            history.unionByName(close_hits),
            PAIR,
            "received_at",
            _TIEBREAK_COLUMNS,
            self._silence,
        )
        alerts = checkpoint(
            self._addressed(
                throttled.join(history, list(_CANDIDATE_COLUMNS), "left_anti")
            )
        )
        is_final = unix_micros("received_at") < time_bounds["latest"]
        if self._alerts.label != batch_id:
            self._alerts.append(alerts.filter(is_final), batch_id)
        self._pending.replace(alerts.filter(~is_final), batch_id)

    def read(self) -> DataFrame:
        """Return one row per alert and country, including pending alerts. An unknown owner is an empty string."""
        is_partial_commit = self._pending.label != self._alerts.label
        return (
            self.final_alerts()
            if is_partial_commit
            else self.final_alerts().union(self._pending.read())
        )

    def final_alerts(self) -> DataFrame:
        """Read the append-only table of finalized alerts."""
        return self._alerts.read()

    def _addressed(self, alerts: DataFrame) -> DataFrame:
        for sat_col in PAIR:
            alerts = alerts.join(
                self._countries.toDF(sat_col, f"{sat_col}_country"), sat_col, "left"
            )
        recipients = array_distinct(
            array(*(coalesce(f"{sat_col}_country", lit("")) for sat_col in PAIR))
        )
        return alerts.withColumn("country", explode(recipients))
