"""Grid-based spatial self-join that finds nearby rows without comparing all pairs.

Each row is replicated to the grid cells that its bounding box intersects. Rows with overlapping boxes share a
cell, so an equi-join on the cell finds them. Both sides of the join are the same rows, so Spark shuffles
them once. To avoid duplicates, a pair is emitted only in the first cell that its rows share.

Skewed cells are detected by sampling and handled separately: duplicate rows are collapsed, rows that cannot
match are never compared, and the rest are compared in bounded-size tiles distributed across the cluster.
Sampling affects only how a cell is processed, never the result.

Large state tables are prefiltered by :mod:`nearpass.operators.sieve`, so that only states that may have a
neighbour are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from nearpass.functions.vectors import Vector, position, velocity
from nearpass.operators.lookups import broadcast_if_small, fixed_row_bytes
from nearpass.operators.sieve import possibly_near_others
from nearpass.operators.tiling import (
    OTHER_STRIP,
    OWN_STRIP,
    ROUNDING_MARGIN,
    explode_to_tiles,
)
from nearpass.sources.scratch import checkpoint_with_metrics

# At this ratio of cell width to search distance, a point is replicated to 1.4 cells on average.
CELL_TO_DISTANCE = 8.0
# Cells with roughly this many rows or more are split into tiles with this many rows per side.
TILE_ROWS = 4096
SAMPLES_PER_TILE = 16
# Below this row count, shuffling all states is faster than prefiltering them.
PREFILTER_MIN_ROWS = 500_000

CELL = "_cell"
# Bitmask columns. Two rows can pair only if they have no set bits in common in either mask.
_SPILLED = "_spilled"
_LACKS = "_lacks"

Preparation = Callable[[DataFrame], DataFrame]
Sampler = Callable[[float], DataFrame]
Prefilter = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True, eq=False)
class Box:
    """An axis-aligned bounding box: each row's minimum and maximum coordinate on every axis."""

    low: Sequence[Column]
    high: Sequence[Column]

    @classmethod
    def around(cls, centre: Vector, radius: Column | float) -> "Box":
        radius = radius * ROUNDING_MARGIN
        return cls(
            [value - radius for value in centre], [value + radius for value in centre]
        )

    @property
    def extents(self) -> list[tuple[Column, Column]]:
        return list(zip(self.low, self.high, strict=True))


@dataclass(frozen=True, eq=False)
class PairRule:
    """The join conditions for pairing two rows, ``a`` and ``b``.

    The rows must match on ``keys``, have ``a < b`` in the column ``ascending``, and satisfy ``where``, which must
    imply that their boxes overlap. Each condition in ``either`` must hold for at least one row. If ``differing``
    gives a vector and a threshold, ``where`` must also imply that their vectors differ by more than the threshold.
    """

    keys: Sequence[str]
    ascending: str
    where: Column
    either: Sequence[Column] = ()
    differing: tuple[Vector, float] | None = None


def relative_speed() -> Column:
    """Return the speed of state ``b`` relative to state ``a``, in km/s."""
    return (velocity("b") - velocity("a")).length()


def find_close_pairs(
    states: DataFrame,
    limit_km: float,
    *,
    min_speed_km_s: float | None = None,
    either: Sequence[Column] = (),
    prepare: Preparation | None = None,
    sampler: Sampler | None = None,
    cell_km: float | None = None,
    tile_rows: int = TILE_ROWS,
    sieve_from_rows: int | None = PREFILTER_MIN_ROWS,
    by_orbit: bool = False,
) -> DataFrame:
    """Pair states of different objects at the same ``state_time`` that meet the distance and relative speed limits.

    See :func:`overlap_join` for ``prepare``, ``sampler`` and the output schema. ``a`` has the lower ``satnum``, and
    ``distance_km`` is added. Inputs with roughly ``sieve_from_rows`` states or more get a two-pass prefilter to
    reduce the shuffle; None disables it. ``by_orbit`` hints that similar orbits are in adjacent rows, which makes
    prefiltering cheaper and never affects the result.
    """
    if not limit_km > 0:
        raise ValueError(f"the distance limit must be positive, not {limit_km}")
    distance = (position("b") - position("a")).length()
    predicate = distance < limit_km
    min_difference = None
    if min_speed_km_s is not None:
        predicate = predicate & (relative_speed() > min_speed_km_s)
        min_difference = (velocity(), min_speed_km_s)
    rule = PairRule(["state_time"], "satnum", predicate, either, min_difference)
    box = Box.around(position(), limit_km / 2)
    cell_width = cell_km or CELL_TO_DISTANCE * limit_km

    def prefilter_if_large(df: DataFrame, expected_rows: int) -> DataFrame:
        if expected_rows < sieve_from_rows:
            return df
        return possibly_near_others(
            df, limit_km, min_speed_km_s, expected_rows, by_orbit
        )

    prefilter = None if sieve_from_rows is None else prefilter_if_large
    pairs = overlap_join(
        states, box, cell_width, rule, prepare, tile_rows, sampler, prefilter
    )
    return pairs.withColumn("distance_km", distance)


def overlap_join(
    df: DataFrame,
    box: Box,
    cell_width: float,
    rule: PairRule,
    prepare: Preparation | None = None,
    tile_rows: int = TILE_ROWS,
    sampler: Sampler | None = None,
    prefilter: Prefilter | None = None,
) -> DataFrame:
    """Return matching pairs as structs ``a`` and ``b``, with ``copies``, the number of identical pairs represented.

    ``prepare`` is a row-wise preprocessing step, such as parsing and validation. Passing it here lets skew detection
    apply it to the sampled rows only. Sampling still computes or scans the full input, unless ``sampler`` provides
    a cheaper way to get a given fraction of it. ``prefilter`` receives the prepared rows and their estimated count,
    and may drop any row that has no match.
    """
    fraction = min(1.0, SAMPLES_PER_TILE / tile_rows)
    sample = sampler(fraction) if sampler else df.sample(fraction, seed=0)
    if prefilter:
        # The sample is used to size the prefilter and to detect skew. Checkpoint it so it is computed only once.
        sample, metrics = checkpoint_with_metrics(sample, rows=count("*"))
    if prepare:
        df, sample = prepare(df), prepare(sample)
    if prefilter:
        df = prefilter(df, round(metrics["rows"] / fraction))
    unmet_mask = reduce(
        add,
        (
            when(condition, 0).otherwise(1 << bit)
            for bit, condition in enumerate(rule.either)
        ),
        lit(0),
    )
    gridded = explode_to_cells(df, box, cell_width, rule.keys).withColumn(
        _LACKS, unmet_mask
    )

    def join_pairs(left: DataFrame, right: DataFrame, copies: Column) -> DataFrame:
        # The planner's size estimate ignores exploded rows, so force a sort-merge join to prevent a broadcast.
        joined = left.alias("a").join(
            right.hint("merge").alias("b"), _pair_condition(rule)
        )
        sides = (
            struct(*(f"{side}.{name}" for name in df.columns)).alias(side)
            for side in "ab"
        )
        return joined.select(*sides, copies.cast("long").alias("copies"))

    skewed_cells = find_skewed_cells(
        explode_to_cells(sample, box, cell_width, rule.keys), fraction * tile_rows
    )
    if skewed_cells is None:
        return join_pairs(gridded, gridded, lit(1))
    non_skewed = gridded.join(skewed_cells, CELL, "left_anti")
    left, right = _build_tiled_join_sides(
        gridded.join(skewed_cells, CELL, "left_semi"), box, cell_width, rule, tile_rows
    )
    return join_pairs(non_skewed, non_skewed, lit(1)).unionByName(
        join_pairs(left, right, col("a._copies") * col("b._copies"))
    )


def explode_to_cells(
    df: DataFrame, box: Box, cell_width: Column | float, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row to every cell that its box intersects, adding ``CELL``, a hash of the keys and the cell.

    Also adds a bitmask column with one bit per axis, set if the box starts in an earlier cell on that axis.
    """
    axes = range(len(box.low))
    first_cell = {f"_first{axis}": floor(box.low[axis] / cell_width) for axis in axes}
    cell_counts = {
        f"_count{axis}": floor(box.high[axis] / cell_width) - col(f"_first{axis}") + 1
        for axis in axes
    }
    cell_indices = sequence(
        lit(0), reduce(mul, map(col, cell_counts)).cast("int") - 1, lit(1)
    )
    offsets = [
        expr(" div ".join(["_nth", *list(cell_counts)[:axis]]) + f" % _count{axis}")
        for axis in axes
    ]
    cell_columns = {
        CELL: xxhash64(
            *keys,
            *(
                col(name) + offset
                for name, offset in zip(first_cell, offsets, strict=True)
            ),
        ),
        _SPILLED: reduce(
            add, (when(offsets[axis] > 0, 1 << axis).otherwise(0) for axis in axes)
        ),
    }
    exploded = (
        df.withColumns(first_cell)
        .withColumns(cell_counts)
        .withColumn("_nth", explode(cell_indices))
    )
    return exploded.withColumns(cell_columns).drop(*first_cell, *cell_counts, "_nth")


def cell_key(point: Vector, cell_width: Column | float, keys: Sequence[str]) -> Column:
    """Return the ``CELL`` key of the cell containing a point, consistent with :func:`explode_to_cells`."""
    return xxhash64(*keys, *(floor(value / cell_width) for value in point))


def _pair_condition(rule: PairRule) -> Column:
    conditions = [
        f"a.{CELL} = b.{CELL}",
        # Guard against hash collisions. An equality predicate would become a second sort key,
        # and Spark only uses its fast radix sort with a single key.
        *(f"a.{key} <= b.{key} AND a.{key} >= b.{key}" for key in rule.keys),
        f"a.{rule.ascending} < b.{rule.ascending}",
        *(f"(a.{mask} & b.{mask}) = 0" for mask in (_SPILLED, _LACKS)),
    ]
    return reduce(and_, map(expr, conditions)) & rule.where


def find_skewed_cells(sample: DataFrame, samples_per_tile: float) -> DataFrame | None:
    """Return a lookup of the cells with more than ``samples_per_tile`` sampled rows, or None if there are none."""
    cells = (
        sample.groupBy(CELL)
        .count()
        .filter(col("count") > samples_per_tile)
        .select(CELL)
    )
    skewed_cells, metrics = checkpoint_with_metrics(cells, cells=count("*"))
    return (
        broadcast_if_small(
            skewed_cells, metrics["cells"] * fixed_row_bytes(skewed_cells)
        )
        if metrics["cells"]
        else None
    )


def _build_tiled_join_sides(
    df: DataFrame, box: Box, cell_width: float, rule: PairRule, tile_rows: int
) -> list[DataFrame]:
    """Build both join sides for skewed cells, replacing ``CELL`` with a key for one tile of the cell.

    For one satellite passing through a debris cloud or a docked swarm, this takes one comparison per member of the
    cloud or swarm.
    """
    deduplicated = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    tiled = explode_to_tiles(
        deduplicated,
        CELL,
        cell_width,
        box.extents,
        col(_LACKS),
        rule.differing,
        tile_rows,
    )
    return [
        tiled.withColumn(CELL, xxhash64(*tile))
        for tile in ((OWN_STRIP, OTHER_STRIP), (OTHER_STRIP, OWN_STRIP))
    ]
