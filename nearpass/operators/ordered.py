"""Window functions that scale to groups of any size, including an entire table.

Spark sorts each window partition in a single task. This module splits oversized groups into slices at
sampled range boundaries. Each function runs as a regular window within each slice and is then adjusted
using one summary row per slice. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from nearpass.operators.rows import with_pushdown_barrier, named
from nearpass.session import shuffle_partitions
from nearpass.sources.scratch import checkpoint_with_metrics

# These bound the collected sample (slices times samples per slice) and the broadcast summaries (two per boundary).
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_MIN_SLICES = 4
_SLICES_PER_PARTITION = 4
_MIN_ROWS_PER_SLICE = 10_000

# Up to this limit Spark keeps a top-k per map task, so a large group is never shuffled in full.
_PARTIAL_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

_ROW, _GROUP, _SLICE = "_row", "_group", "_slice"


def order_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_slices: int | None = None,
) -> OrderedGroups:
    """Group rows by ``keys`` and sort each group by ``order_by``, ascending with nulls first.

    Ties are broken in an arbitrary but fixed order. The key and sort columns may be integers, doubles,
    strings, booleans, dates or timestamps. The input is checkpointed because it is read more than once.
    ``num_slices`` is the target number of equal-sized slices across the table; the default is derived
    from ``spark.sql.shuffle.partitions``.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        df.withColumn(_ROW, monotonically_increasing_id()), rows=count("*")
    )
    if num_slices is None:
        target_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
        num_slices = max(
            _MIN_SLICES,
            min(target_slices, metrics["rows"] // _MIN_ROWS_PER_SLICE, MAX_SLICES),
        )
    position_cols = {
        "key": _sort_key(checkpointed_df, keys),
        "at": _sort_key(checkpointed_df, [*order_by, _ROW]),
    }
    positions_df = checkpointed_df.select(*named(**position_cols))
    boundaries = _sample_slice_boundaries(positions_df, metrics["rows"], num_slices)
    return OrderedGroups(
        _assign_slices(checkpointed_df, position_cols, boundaries, positions_df.schema),
        tuple(keys),
        tuple(order_by),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``output_col``."""
    if limit >= int(df.sparkSession.conf.get(_PARTIAL_TOP_K_SETTING)):
        return (
            order_within_groups(df, keys, order_by)
            .row_number(output_col)
            .rows.filter(col(output_col) <= limit)
        )
    if not keys:
        row_struct = struct(
            struct(*order_by).alias("order"), struct(*df.columns).alias("values")
        )
        top_df = (
            df.orderBy(*order_by)
            .limit(max(limit, 0))
            .select(posexplode(sort_array(collect_list(row_struct))))
        )
        return top_df.select(
            "col.values.*", (col("pos") + 1).cast("long").alias(output_col)
        )
    numbered_df = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window functions over ordered groups. Each method adds columns; ``rows`` returns the result."""

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_ROW, _GROUP, _SLICE)

    def row_number(
        self, output_col: str, group_size: str | None = None
    ) -> OrderedGroups:
        """Add a 1-based row number within each group and, optionally, the group's row count."""
        local = {output_col: F.row_number().over(self._in_slice())}
        carried = {output_col: F.sum("size").over(_preceding_slices_window())}
        if group_size:
            local[group_size] = count("*").over(_unbounded_frame(self._in_slice()))
            carried[group_size] = F.sum("size").over(
                _unbounded_frame(_slice_window())
            ) - col("size")
        return self._extend(local, {"size": count("*")}, carried, _add_offset)

    def dense_rank(self, output_col: str, greatest: str | None = None) -> OrderedGroups:
        """Add the dense rank by the first sort column within each group and, optionally, the group's maximum rank."""
        sort_col = col(self._order[0])
        has_null = bool_or(sort_col.isNull())
        aggregations = {
            "values": count_distinct(sort_col) + has_null.cast("long"),
            "low": when(~has_null, F.min(sort_col)),
            "high": F.max(sort_col),
        }
        # Tied values may span a slice boundary. Count them only in the slice where they first appear.
        has_previous_slice = lag(_SLICE).over(_slice_window()).isNotNull()
        boundary_tie = (
            has_previous_slice
            & lag("high").over(_slice_window()).eqNullSafe(col("low"))
        ).cast("long")
        summary_df = self._summarise(aggregations).withColumn(
            "begun", col("values") - boundary_tie
        )
        carried = {
            "_offset": F.sum("begun").over(_slice_window()) - col("values"),
            "_greatest": F.sum("begun").over(_unbounded_frame(_slice_window())),
        }
        window = self._slice().orderBy(sort_col)
        ranked_df = _join_slices(
            self._sliced.withColumn(output_col, F.dense_rank().over(window)),
            summary_df,
            carried,
        )
        if greatest:
            ranked_df = ranked_df.withColumn(
                greatest,
                coalesce("_greatest", F.max(output_col).over(_unbounded_frame(window))),
            )
        return replace(
            self,
            _sliced=ranked_df.withColumn(
                output_col, _add_offset(col(output_col), col("_offset"))
            ).drop(*carried),
        )

    def running_sum(self, **exprs: Column) -> OrderedGroups:
        """Add cumulative sums of non-null expressions within each group, including the current row."""
        window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._extend(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()},
            {name: F.sum(expr) for name, expr in exprs.items()},
            {name: F.sum(name).over(_preceding_slices_window()) for name in exprs},
            _add_offset,
        )

    def look_back(self, *, inclusive: bool = False, **values: Column) -> OrderedGroups:
        """Add the last non-null values before each row: a lag or, if ``inclusive``, an as-of lookup."""
        return self._nearest(values, inclusive, descending=False)

    def look_ahead(self, *, inclusive: bool = False, **values: Column) -> OrderedGroups:
        """Add the first non-null values after each row; the forward counterpart of :meth:`look_back`."""
        return self._nearest(values, inclusive, descending=True)

    def median(self, output_col: str) -> OrderedGroups:
        """Add each group's exact median of the first sort column, which must not contain nulls."""
        numbered = self.row_number("_number", group_size="_size")
        middle_value = when(
            F.abs(2 * col("_number") - col("_size") - 1) <= 1, col(self._order[0])
        )
        group_window = _unbounded_frame(_slice_window())
        with_median = numbered._extend(
            {output_col: avg(middle_value).over(_unbounded_frame(self._in_slice()))},
            {"total": F.sum(middle_value), "found": count(middle_value)},
            {
                output_col: F.sum("total").over(group_window)
                / F.sum("found").over(group_window)
            },
            lambda local, carried: coalesce(carried, local),
        )
        return replace(self, _sliced=with_median._sliced.drop("_number", "_size"))

    def _nearest(
        self, values: dict[str, Column], inclusive: bool, descending: bool
    ) -> OrderedGroups:
        window = self._in_slice(descending).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        last_by = min_by if descending else max_by
        sort_key = struct(*self._order, _ROW)
        return self._extend(
            {
                name: last(value, ignorenulls=True).over(window)
                for name, value in values.items()
            },
            {
                name: last_by(value, when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            {
                name: last(name, ignorenulls=True).over(
                    _preceding_slices_window(descending)
                )
                for name in values
            },
            coalesce,
        )

    def _extend(
        self,
        local: dict[str, Column],
        aggregations: dict[str, Column],
        carried: dict[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add columns that combine a per-slice window (``local``) with a window over slice summaries (``carried``)."""
        carried_aliases = {name: f"_carried_{name}" for name in carried}
        joined_df = _join_slices(
            self._sliced.withColumns(local),
            self._summarise(aggregations),
            {carried_aliases[name]: column for name, column in carried.items()},
        )
        combined_df = joined_df.withColumns(
            {name: combine(col(name), col(carried_aliases[name])) for name in local}
        )
        return replace(self, _sliced=combined_df.drop(*carried_aliases.values()))

    def _summarise(self, aggregations: dict[str, Column]) -> DataFrame:
        """Aggregate split groups to one row per slice. If no group was split, the optimizer prunes this branch."""
        return (
            self._sliced.filter(col(_GROUP).isNotNull())
            .groupBy(_GROUP, _SLICE)
            .agg(*named(**aggregations))
        )

    def _slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _GROUP, _SLICE)

    def _in_slice(self, descending: bool = False) -> WindowSpec:
        return self._slice().orderBy(
            *map(desc if descending else asc, (*self._order, _ROW))
        )


def _slice_window(descending: bool = False) -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(
        desc(_SLICE) if descending else asc(_SLICE)
    )


def _preceding_slices_window(descending: bool = False) -> WindowSpec:
    return _slice_window(descending).rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(local: Column, carried: Column) -> Column:
    return local + coalesce(carried, lit(0))


def _join_slices(
    df: DataFrame, summary_df: DataFrame, carried: dict[str, Column]
) -> DataFrame:
    return df.join(
        broadcast(summary_df.select(_GROUP, _SLICE, *named(**carried))),
        [_GROUP, _SLICE],
        "left",
    )


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct that sorts like ``columns``, using only numbers and strings so it round-trips through JSON."""
    converters = {"timestamp": unix_micros, "date": unix_date}
    dtypes = dict(df.dtypes)
    fields = {name: converters.get(dtypes[name], col)(name) for name in columns}
    return struct(*named(**(fields or {"all": lit(0)})))


def _spark_sort_key(value: Any) -> tuple:
    """Return a Python sort key matching Spark's ordering: null, then regular values, then NaN."""
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _group_sort_key(place: Row) -> list[tuple]:
    return [_spark_sort_key(value) for value in place.key]


def _sample_slice_boundaries(
    positions_df: DataFrame, row_count: int, num_slices: int
) -> list[Row]:
    """Sample evenly spaced boundaries in sort order, keeping only those in groups larger than half a slice."""
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    sample = positions_df.sample(fraction, seed=0).collect()
    sample.sort(
        key=lambda place: (
            _group_sort_key(place),
            [_spark_sort_key(value) for value in place.at],
        )
    )
    stride = max(2, len(sample) // num_slices)
    return [
        sample[index]
        for index in range(stride, len(sample), stride)
        if _group_sort_key(sample[index])
        == _group_sort_key(sample[index - stride // 2])
    ]


def _assign_slices(
    df: DataFrame,
    place: dict[str, Column],
    boundaries: list[Row],
    position_schema: StructType,
) -> DataFrame:
    """Add each row's slice index by binary search over ``boundaries``, plus a group ID if its group is split."""
    if not boundaries:
        return df.withColumns({_SLICE: lit(0), _GROUP: lit(None).cast("int")})
    entries = [
        {"place": boundary.asDict(recursive=True), "group": group_id}
        for group_id, (_, group_boundaries) in enumerate(
            groupby(boundaries, _group_sort_key)
        )
        for boundary in group_boundaries
    ]
    entry_schema = (
        StructType().add("place", position_schema).add("group", IntegerType())
    )
    # Use a scalar subquery so the boundaries are parsed once per job and reused by the generated code.
    parsed = from_json(lit(json.dumps(entries)), ArrayType(entry_schema))
    boundary_array = df.sparkSession.range(1, numPartitions=1).select(parsed).scalar()
    slice_index = col(_SLICE)

    def get_matching_group_id(boundary: Column) -> Column:
        return when(boundary["place"]["key"] == col("_place.key"), boundary["group"])

    sliced_df = df.withColumns(
        {"_cuts": boundary_array, "_place": struct(*named(**place)), _SLICE: lit(0)}
    )
    for stride in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        reached_boundary = get("_cuts", slice_index + (stride - 1))["place"] <= col(
            "_place"
        )
        sliced_df = sliced_df.withColumn(
            _SLICE, when(reached_boundary, slice_index + stride).otherwise(slice_index)
        )
    # For any row in a split group, the previous or next boundary belongs to the same group.
    group_id_col = coalesce(
        get_matching_group_id(get("_cuts", slice_index - 1)),
        get_matching_group_id(get("_cuts", slice_index)),
    )
    return with_pushdown_barrier(
        sliced_df, **{_SLICE: slice_index, _GROUP: group_id_col}
    ).drop("_cuts", "_place")
