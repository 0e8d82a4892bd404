"""Maintain a table of the latest forecast for every point in time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nearpass.functions.times import midnight, utc_date
from nearpass.plans.browse.cleaning import TIME, read_valid_events
from nearpass.plans.daily.publishing import published_dates
from nearpass.schemas import DATE, DOUBLE, LONG, TIMESTAMP, schema
from nearpass.sources.scratch import new_scratch_path
from nearpass.sources.tables import read_table
from nearpass.sources.versioned import VersionedTable

FORECAST = schema(
    run_date=DATE,
    obj1=LONG,
    obj2=LONG,
    closest_approach_time=TIMESTAMP,
    min_distance_km=DOUBLE,
    max_relative_velocity_km_s=DOUBLE,
)


class CurrentForecast:
    """A stored event table in which each run overwrites all older forecasts from its run date onward."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, FORECAST, time_column=TIME)

    @property
    def last_run(self) -> date | None:
        """The date of the last merged run, or None if no run has been merged."""
        label = self._table.label
        return date.fromisoformat(label) if label else None

    def merge(self, events: DataFrame) -> None:
        """Merge valid events in run date order, with one commit per run.

        Only the days affected by a run are rewritten. The last merged run can be merged again, but an older
        run raises ``ValueError`` because it would delete newer forecasts.
        """
        for run_date, first_day in sorted(
            events.groupBy("run_date").agg(utc_date(F.min(TIME))).collect()
        ):
            if run_date < (self.last_run or run_date):
                raise ValueError(
                    f"the run of {run_date} is older than the merged run of {self.last_run}"
                )
            start_date = min(run_date, first_day)
            is_current_run = col("run_date") == run_date
            retained = self._table.read(start_date).filter(
                (col(TIME) < midnight(run_date)) & ~is_current_run
            )
            merged = retained.unionByName(
                events.filter(is_current_run).select(FORECAST.names)
            )
            self._table.replace(merged, run_date.isoformat(), start_date)

    def read(self) -> DataFrame:
        return self._table.read()


def merge_current_forecast(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Incrementally merge published runs into the table at ``store_path`` (default: a new table) and return it.

    Resumes from the last merged run, inclusive.
    """
    forecast = CurrentForecast(
        spark, store_path or new_scratch_path(spark, "current-forecast")
    )
    high_watermark = forecast.last_run or date.min
    pending_runs = [
        day
        for day in published_dates(read_table(spark, tables_dir, "run_log"))
        if day >= high_watermark
    ]
    forecast.merge(
        read_valid_events(spark, tables_dir).filter(col("run_date").isin(pending_runs))
    )
    return forecast.read()
