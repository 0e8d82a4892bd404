"""Build the panels of a dashboard page as tables that any front end can render."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nearpass.functions.times import as_utc
from nearpass.operators.ordered import top_n_per_group, order_within_groups
from nearpass.plans.browse.cleaning import normalise
from nearpass.plans.browse.figures import (
    compute_facets,
    histograms,
    key_figures,
    scatter_points,
)
from nearpass.plans.browse.filters import DISPLAY_ORDER, DEFAULT_FILTER, EventFilter
from nearpass.plans.browse.ranking import most_involved
from nearpass.plans.daily.publishing import latest_published
from nearpass.schemas import EVENTS
from nearpass.session import run_concurrently
from nearpass.sources.parquet import parquet_writer
from nearpass.sources.scratch import checkpoint, new_scratch_path
from nearpass.sources.tables import read_table

# Column headers for the report table.
DISPLAY_NAMES = {
    "obj1": "Object A ID",
    "obj1_name": "Object A",
    "obj1_type": "Object A Type",
    "obj2": "Object B ID",
    "obj2_name": "Object B",
    "obj2_type": "Object B Type",
    "closest_approach_time": "Closest Approach Time",
    "min_distance_km": "Min Distance (km)",
    "max_relative_velocity_km_s": "Max Relative Velocity (km/s)",
    "severity_rank": "Severity Rank",
    "obj1_country": "Object A Country",
    "obj2_country": "Object B Country",
    "combined_type": "Combined Type",
}


@dataclass(frozen=True)
class Dashboard:
    """``rows`` holds the displayed events with their ``row_no``; ``panels`` maps panel names to DataFrames."""

    rows: DataFrame
    panels: dict[str, DataFrame]

    def save(self, output_dir: str) -> None:
        """Write one Parquet table per panel, overwriting existing data."""
        write_tasks = [
            partial(parquet_writer(panel).save, f"{output_dir}/{name}")
            for name, panel in self.panels.items()
        ]
        run_concurrently(self.rows.sparkSession, write_tasks)


def filter_and_sort_events(events: DataFrame, event_filter: EventFilter) -> DataFrame:
    """Filter valid events, number them from 1 in display order and apply the filter's ``top_n`` limit."""
    filtered = event_filter.apply(events)
    sort_cols = [name for name in DISPLAY_ORDER if name in events.columns]
    if event_filter.top_n is None:
        numbered = (
            order_within_groups(filtered, [], sort_cols).row_number("row_no").rows
        )
    else:
        numbered = top_n_per_group(
            filtered, [], sort_cols, event_filter.top_n, "row_no"
        )
    return numbered.select("row_no", *events.columns)


def build_dashboard(
    events: DataFrame,
    event_filter: EventFilter = DEFAULT_FILTER,
    now: datetime | None = None,
) -> Dashboard:
    """Build a dashboard page from stored events.

    Risk scores and filter facets are computed over all valid events. KPIs and charts cover only the
    displayed rows, after the limit is applied.
    """
    normalised = normalise(events).select(*EVENTS.names, "combined_type", "risk_score")
    rows = checkpoint(filter_and_sort_events(normalised, event_filter))
    panels = {
        "filter_choices": compute_facets(normalised),
        "key_figures": key_figures(rows, lit(as_utc(now or datetime.now(UTC)))),
        "report": rows.drop("risk_score").withColumnsRenamed(DISPLAY_NAMES),
        "scatter": scatter_points(rows),
        "histograms": histograms(rows),
        "most_involved": most_involved(rows),
    }
    return Dashboard(rows, panels)


def dashboard_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the default dashboard view of the latest published run and return its rows."""
    archive, run_log = (
        read_table(spark, tables_dir, name)
        for name in ("conjunction_archive", "run_log")
    )
    dashboard = build_dashboard(latest_published(archive, run_log))
    dashboard.save(output_dir or new_scratch_path(spark, "dashboard"))
    return dashboard.rows
