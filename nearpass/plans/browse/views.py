"""Apply saved views to the events, evaluating multiple filters per scan.

Views are treated as configuration: each becomes a predicate with literal values, and an event is duplicated
only for the views it matches. This avoids a cross join between events and views.
"""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from nearpass.functions.times import as_utc
from nearpass.operators.ordered import top_n_per_group, order_within_groups
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    SPEED,
    TIME,
    read_valid_events,
)
from nearpass.plans.browse.figures import key_figures
from nearpass.plans.browse.filters import (
    DISPLAY_ORDER,
    EventFilter,
    with_filter_columns,
)
from nearpass.sources.tables import read_table

Views = Mapping[int, EventFilter]

# More predicates than this in one projection would generate a method too large for the JVM to compile.
_VIEWS_PER_SCAN = 16
_ROW_COLUMNS = ("run_date", *SIDES, TIME, DISTANCE, SPEED, "severity_rank")


def load_views(saved_views: DataFrame) -> dict[int, EventFilter]:
    """Collect the saved views table into a mapping from ``view_id`` to its filter."""
    settings = (row.asDict() for row in saved_views.collect())
    return {view.pop("view_id"): EventFilter(**view) for view in settings}


def rows_by_view(events: DataFrame, views: Views) -> DataFrame:
    """Return the events displayed by each view, numbered from 1 in display order."""
    limited, unlimited = _split_views_by_limit(views)
    output_cols = ["view_id", "row_no", *_ROW_COLUMNS]
    sort_cols = [name for name in DISPLAY_ORDER if name in _ROW_COLUMNS]
    ordered = order_within_groups(
        _match_views(events, unlimited).select("view_id", *_ROW_COLUMNS),
        ["view_id"],
        sort_cols,
    )
    return (
        ordered.row_number("row_no")
        .rows.select(output_cols)
        .unionByName(_top_matches(events, limited).select(output_cols))
    )


def key_figures_by_view(events: DataFrame, views: Views, now: datetime) -> DataFrame:
    """Compute KPIs over the events displayed by each view, including views with no events."""
    limited, unlimited = _split_views_by_limit(views)
    view_events = _match_views(events, unlimited).unionByName(
        _top_matches(events, limited).drop("row_no")
    )
    kpis = key_figures(view_events, lit(as_utc(now)), ["view_id"])
    view_ids = events.sparkSession.tvf.explode(
        lit(list(views)).cast("array<bigint>")
    ).toDF("view_id")
    return view_ids.join(kpis, "view_id", "left").fillna(
        0, ["conjunctions", "upcoming_24h", "unique_satellites"]
    )


def filter_saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every saved view to the events of all runs and return the resulting rows."""
    return rows_by_view(
        read_valid_events(spark, tables_dir),
        load_views(read_table(spark, tables_dir, "saved_views")),
    )


def saved_view_kpis(
    spark: SparkSession,
    tables_dir: str,
    now: datetime = datetime(2026, 1, 3, tzinfo=UTC),
) -> DataFrame:
    """Compute the six KPIs for every saved view as of ``now``."""
    return key_figures_by_view(
        read_valid_events(spark, tables_dir),
        load_views(read_table(spark, tables_dir, "saved_views")),
        now,
    )


def _split_views_by_limit(views: Views) -> Iterator[Views]:
    for is_limited in (True, False):
        yield {
            view_id: view
            for view_id, view in views.items()
            if (view.top_n is not None) == is_limited
        }


def _match_views(events: DataFrame, views: Views) -> DataFrame:
    """Return one row per event and matching view, tagged with the ``view_id``."""
    spark = events.sparkSession

    def match_batch(view_batch: tuple[tuple[int, EventFilter], ...]) -> DataFrame:
        matched_ids = array(
            *(when(view.condition(spark), view_id) for view_id, view in view_batch)
        )
        exploded = with_filter_columns(events).select(
            *events.columns, explode(matched_ids.cast("array<bigint>")).alias("view_id")
        )
        return exploded.filter(col("view_id").isNotNull())

    return reduce(
        DataFrame.unionByName,
        map(match_batch, list(batched(views.items(), _VIEWS_PER_SCAN)) or [()]),
    )


def _top_matches(events: DataFrame, views: Views) -> DataFrame:
    limits = {view_id: view.top_n for view_id, view in views.items()}
    limit_by_view = map_from_arrays(lit(list(limits)), lit(list(limits.values()))).cast(
        "map<bigint,int>"
    )
    top_events = top_n_per_group(
        _match_views(events, views),
        ["view_id"],
        DISPLAY_ORDER,
        max(limits.values(), default=0),
        "row_no",
    )
    return top_events.filter(col("row_no") <= try_element_at(limit_by_view, "view_id"))
