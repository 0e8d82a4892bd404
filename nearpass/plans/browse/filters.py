"""The dashboard's filter settings."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from nearpass.functions.text import WHITE_SPACE
from nearpass.functions.times import DAY, day_start, add_micros
from nearpass.plans.browse.cleaning import (
    DISTANCE,
    SIDES,
    SPEED,
    TIME,
    side_countries,
    side_types,
)

# Sort by rank, then distance. The other columns are tie-breakers that make ordering and limits deterministic.
DISPLAY_ORDER = (
    "severity_rank",
    DISTANCE,
    TIME,
    "obj1",
    "obj2",
    SPEED,
    "run_date",
    "obj1_name",
    "obj2_name",
    "obj1_type",
    "obj2_type",
    "obj1_country",
    "obj2_country",
)

_TYPES, _COUNTRIES, _NAMES = (
    [f"_{side}_{field}" for side in SIDES] for field in ("type", "country", "name")
)


def with_filter_columns(events: DataFrame) -> DataFrame:
    """Add normalised type, country and name columns that multiple filter predicates can reuse."""
    normalised_cols = [
        *side_types(),
        *side_countries(),
        *(lower(f"{side}_name") for side in SIDES),
    ]
    return events.withColumns(
        dict(zip(_TYPES + _COUNTRIES + _NAMES, normalised_cols, strict=True))
    )


@dataclass(frozen=True)
class EventFilter:
    """Event filter criteria. Fields set to None are ignored, but events with a null rank are always excluded.

    Either side may match ``object_types``, ``countries`` or ``search_text``; an empty collection matches
    nothing. The search is case-insensitive and is a regular expression unless ``literal_search`` is set. Dates
    are UTC and all bounds are inclusive. ``top_n`` limits the rows after sorting.
    """

    object_types: Collection[str] | None = None
    countries: Collection[str] | None = None
    search_text: str | None = None
    start_date: date | None = None
    end_date: date | None = None
    max_distance_km: float | None = None
    max_speed_km_s: float | None = None
    max_rank: int | None = None
    top_n: int | None = None
    literal_search: bool = False
    require_country: bool = False

    def apply(self, events: DataFrame) -> DataFrame:
        """Filter valid events without applying ``top_n``. Bounds are literals, which allows predicate pushdown."""
        return (
            with_filter_columns(events)
            .filter(self.condition(events.sparkSession))
            .select(events.columns)
        )

    def condition(self, spark: SparkSession) -> Column:
        """Return the filter as a predicate on the output of :func:`with_filter_columns`."""
        return reduce(and_, self._tests(spark), col("severity_rank").isNotNull())

    def _tests(self, spark: SparkSession) -> Iterator[Column]:
        for column, upper_bound in (
            (DISTANCE, self.max_distance_km),
            (SPEED, self.max_speed_km_s),
            ("severity_rank", self.max_rank),
        ):
            if upper_bound is not None:
                yield col(column) <= upper_bound
        if self.start_date is not None:
            yield col(TIME) >= day_start(lit(self.start_date))
        if self.end_date is not None:
            yield col(TIME) < add_micros(day_start(lit(self.end_date)), DAY)
        for columns, allowed_values in (
            (_TYPES, self.object_types),
            (_COUNTRIES, self.countries),
        ):
            if allowed_values is not None:
                yield reduce(
                    or_,
                    (
                        col(col_name).isin(sorted(set(allowed_values) - {None}))
                        for col_name in columns
                    ),
                )
        if self.require_country:
            yield reduce(or_, (col(country) != "" for country in _COUNTRIES))
        if pattern := (self.search_text or "").strip(WHITE_SPACE).lower():
            yield reduce(
                or_, (self._finds(spark, pattern, col(name)) for name in _NAMES)
            )

    def _finds(self, spark: SparkSession, pattern: str, name: Column) -> Column:
        if self.literal_search:
            return name.contains(pattern)
        return name.rlike(pattern) if _is_valid_regex(spark, pattern) else lit(False)


# The dashboard selects every known country by default, which excludes events with no country.
DEFAULT_FILTER = EventFilter(require_country=True)


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Check that the pattern compiles as a Java regex; an invalid one would fail the whole job on the executors."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True
