"""Each object's closest pass by any other, with no limit on the distance.

A grid join needs a search distance, and no single one suits both a docked capsule and a lone satellite.
So each object first gets a bound of its own: the distance to its neighbours along a space-filling curve,
which is the distance to some other object and seldom much above the least. One exact join then searches
within each object's bound, on a grid whose cell width suits that bound.

Every state is a target on the grid of each width, so each grid costs a copy of the states. But a wider grid
finds the same passes. All narrow bounds therefore share the widest grid on which most cells are still small, and
there a state is shuffled once, as both probe and target. A sample picks that grid and never changes the result.

Wider bounds keep their own grids, and so do the states in crowded cells of the shared one. Where a width has few
probes, those are broadcast and its targets stay where they are. On the other grids, targets are shuffled only from
areas that probes reach, and crowded cells are cut into tiles.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from nearpass.functions.vectors import position
from nearpass.operators.lookups import prepare_lookup, broadcast_limit, fixed_row_bytes
from nearpass.operators.ordered import order_within_groups
from nearpass.operators.proximity import (
    CELL,
    SAMPLES_PER_TILE,
    TILE_ROWS,
    Box,
    cell_key,
    find_skewed_cells,
    explode_to_cells,
)
from nearpass.operators.rows import named, explode_variants
from nearpass.schemas import POSITION
from nearpass.sources.scratch import checkpoint, checkpoint_with_metrics

# Cell widths are powers of this number, in km, and at least this many times the bound.
_GRID_RATIO = 8.0
_CELL_TO_BOUND = 3.0
_MAX_CELLS_PER_PROBE = 8
# An area is a cell of at least this width at any time, so that there are few of them.
_MIN_AREA_WIDTH_KM = 1024.0
# A cell is small up to this share of a tile: a few hundred comparisons cost about as much as one more shuffled row.
_SMALL_CELL = 1 / 8

# The curve resolves 1/16 km within 65,536 km of the origin. Beyond that the bounds only get looser.
_CURVE_BITS = 21
_CURVE_STEPS_PER_KM = 16.0
# Shifts and masks that move bit n of a 21-bit number to bit 3n.
_BIT_INTERLEAVE_STEPS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def nearest_passes(states: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """For each ``satnum`` that shares an instant with another: ``nearest_id``, ``state_time``, ``distance_km``.

    Ties go to the earliest instant, then the smallest other object.
    """
    is_repeat = ~col("leads_spot") & (col("satnum") == col("previous_id"))
    points = checkpoint(_z_order_distances(states).filter(~is_repeat))
    bounds = prepare_lookup(_compute_search_bounds(points))
    bounded = points.join(bounds, "satnum")
    reached = explode_to_cells(bounded, _search_box(), _area_width(), ["width"])
    areas = prepare_lookup(reached.groupBy("width", col(CELL).alias("area")).count())
    rare, common = _split_broadcast_widths(
        areas, _MAX_CELLS_PER_PROBE * fixed_row_bytes(_build_probes(bounded, []))
    )

    fraction = min(1.0, SAMPLES_PER_TILE / tile_rows)
    sample = checkpoint(points.sample(fraction, seed=0))
    samples_per_tile = fraction * tile_rows
    narrow, wide = _split_shared_grid_widths(
        sample, common, _SMALL_CELL * samples_per_tile
    )
    crowded = (
        find_skewed_cells(
            _assign_shared_grid_cells(sample, bounds, narrow), samples_per_tile
        )
        if narrow
        else None
    )

    def reached_targets(rows: DataFrame, widths: list[float]) -> DataFrame:
        targets = _build_targets(rows, widths).withColumn(
            "area", cell_key(position(), _area_width(), ["width"])
        )
        return targets.join(areas, ["width", "area"], "left_semi").select(
            CELL, "state_time", "satnum", *POSITION
        )

    def shuffled_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        probes = _build_probes(rows.join(bounds, "satnum"), wide)
        targets = reached_targets(rows, wide)
        if crowded is None:
            return probes, targets
        in_crowds = _assign_shared_grid_cells(rows, bounds, narrow).join(
            crowded, CELL, "left_semi"
        )
        return probes.union(_build_probes(in_crowds, narrow)), targets.union(
            reached_targets(in_crowds, narrow)
        )

    probes, targets = _tile_skewed_cells(
        shuffled_sides(points), shuffled_sides(sample), samples_per_tile
    )
    found = _join_neighbours(probes, targets.hint("merge")).union(
        _join_neighbours(
            broadcast(_build_probes(bounded, rare)), _build_targets(points, rare)
        )
    )
    if narrow:
        placed = _assign_shared_grid_cells(points, bounds, narrow)
        found = found.union(
            _self_join_neighbours(
                placed if crowded is None else placed.join(crowded, CELL, "left_anti")
            )
        )
    best = found.groupBy("satnum").agg(
        F.min(struct("distance_km", "state_time", "nearest_id")).alias("best")
    )
    return best.select(
        "satnum", "best.nearest_id", "best.state_time", "best.distance_km"
    )


def _search_box() -> Box:
    return Box.around(position(), col("bound"))


def _area_width() -> Column:
    return greatest("width", lit(_MIN_AREA_WIDTH_KM))


def _split_broadcast_widths(
    areas: DataFrame, bytes_per_probe: int
) -> tuple[list[float], list[float]]:
    """The least used widths whose probes together fit the broadcast limit, and the other widths."""
    used = sorted(
        areas.groupBy("width")
        .agg(F.sum("count").alias("probes"))
        .select("probes", "width")
        .collect()
    )
    totals = accumulate(row.probes * bytes_per_probe for row in used)
    widths = [row.width for row in used]
    fitting = sum(total <= broadcast_limit(areas.sparkSession) for total in totals)
    return widths[:fitting], widths[fitting:]


def _split_shared_grid_widths(
    sample: DataFrame, widths: list[float], most_others: float
) -> tuple[list[float], list[float]]:
    """The widths that share the grid of the widest among them, if several can, and the other widths.

    On that grid, at least half of the sampled states have no more than ``most_others`` beside them in their cell.
    """
    if len(widths) < 2:
        return [], widths
    cells = _replicate_across_grids(sample, widths).groupBy("width", CELL).count()
    in_large_cells = F.sum(when(col("count") - 1 > most_others, col("count"))) / F.sum(
        "count"
    )
    too_wide = (
        cells.groupBy("width")
        .agg(in_large_cells.alias("share"))
        .filter(col("share") > 0.5)
        .collect()
    )
    narrow = [width for width in widths if all(width < row.width for row in too_wide)]
    return (
        (narrow, [width for width in widths if width not in narrow])
        if len(narrow) > 1
        else ([], widths)
    )


def _assign_shared_grid_cells(
    points: DataFrame, bounds: DataFrame, widths: list[float]
) -> DataFrame:
    # An object of another width is only a target here, so it has no bound and lies in one cell.
    bounded = points.join(bounds.filter(col("width").isin(widths)), "satnum", "left")
    return explode_to_cells(
        bounded,
        Box.around(position(), coalesce("bound", lit(0.0))),
        max(widths),
        ["state_time"],
    )


def _build_probes(bounded: DataFrame, widths: list[float]) -> DataFrame:
    chosen = bounded.filter(col("width").isin(widths))
    placed = explode_to_cells(
        chosen, _search_box(), col("width"), ["state_time", "width"]
    )
    return placed.select(CELL, "state_time", "satnum", *POSITION, "bound")


def _build_targets(points: DataFrame, widths: list[float]) -> DataFrame:
    # Of objects at one spot only the smallest is a target, so a docked stack makes no pairs among the rest.
    return _replicate_across_grids(points.filter("leads_spot"), widths)


def _replicate_across_grids(points: DataFrame, widths: list[float]) -> DataFrame:
    copies = points.withColumn("width", explode(lit(widths).cast("array<double>")))
    return copies.withColumn(
        CELL, cell_key(position(), col("width"), ["state_time", "width"])
    )


def _tile_skewed_cells(
    sides: Sequence[DataFrame], samples: Sequence[DataFrame], samples_per_strip: float
) -> Sequence[DataFrame]:
    """Deal both sides of each crowded cell into strips, and let ``CELL`` name a pair of strips."""
    sampled = DataFrame.union(
        *(
            rows.select(CELL, lit(side).alias("side"))
            for side, rows in enumerate(samples)
        )
    )
    counts = (
        floor(count_if(col("side") == side) / samples_per_strip) + 1 for side in (0, 1)
    )
    crowded = (
        sampled.groupBy(CELL)
        .agg(array(*counts).alias("strips"))
        .filter(array_max("strips") > 1)
    )
    crowded, measured = checkpoint_with_metrics(crowded, cells=count("*"))
    if not measured["cells"]:
        return sides

    def tiles(side: int) -> DataFrame:
        own, other = (
            coalesce(col("strips")[index], lit(1)) for index in (side, 1 - side)
        )
        rows = sides[side].join(prepare_lookup(crowded), CELL, "left")
        rows = rows.withColumn(
            "other", explode(sequence(lit(0).cast("long"), other - 1))
        )
        strips = [pmod(xxhash64("satnum", *POSITION), own), col("other")]
        return rows.withColumn(CELL, xxhash64(CELL, strips[side], strips[1 - side]))

    return tiles(0), tiles(1)


def _join_neighbours(probes: DataFrame, targets: DataFrame) -> DataFrame:
    distance = (position("b") - position("a")).length()
    return (
        probes.alias("a")
        .join(targets.alias("b"), [CELL, "state_time"])
        .filter((col("a.satnum") != col("b.satnum")) & (distance <= col("a.bound")))
        .select(
            _explode_both_directions("a.satnum", "b.satnum"),
            "state_time",
            distance.alias("distance_km"),
        )
    )


def _self_join_neighbours(placed: DataFrame) -> DataFrame:
    """Like :func:`_passes`, for rows in both roles. The two sides use the same columns and so share one shuffle."""
    distance = (position("b") - position("a")).length()
    reach = greatest(
        when(col("b.leads_spot"), col("a.bound")),
        when(col("a.leads_spot"), col("b.bound")),
    )
    return (
        placed.alias("a")
        .join(placed.hint("merge").alias("b"), [CELL, "state_time"])
        .filter((distance <= reach) & (col("a.satnum") < col("b.satnum")))
        .select(
            _explode_both_directions("a.satnum", "b.satnum"),
            "state_time",
            distance.alias("distance_km"),
        )
    )


def _explode_both_directions(one: str, other: str) -> Column:
    return explode_variants(
        *(
            {"satnum": col(own), "nearest_id": col(far)}
            for own, far in ((one, other), (other, one))
        )
    )


def _z_order_distances(states: DataFrame) -> DataFrame:
    """Sort each instant's states along a Z-order curve, and measure each against the one before it."""
    half = 1 << (_CURVE_BITS - 1)
    steps = {
        f"_{name}": floor(
            greatest(least(col(name) * _CURVE_STEPS_PER_KM, lit(half - 1)), lit(-half))
            + half
        )
        for name in POSITION
    }
    rows = states.withColumns(steps)
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        rows = rows.withColumns(
            {
                name: shiftleft(name, shift).bitwiseOR(col(name)).bitwiseAND(mask)
                for name in steps
            }
        )
    curve = sum(shiftleft(name, axis) for axis, name in enumerate(steps))
    rows = rows.select("satnum", "state_time", *POSITION, curve.alias("curve"))

    ordered = order_within_groups(rows, ["state_time"], ["curve", *POSITION, "satnum"])
    step = (position() - position("previous")).length()
    return ordered.look_back(previous=struct("satnum", *POSITION)).rows.select(
        "satnum",
        "state_time",
        *POSITION,
        *named(
            previous_id=col("previous.satnum"),
            step_km=step,
            leads_spot=~step.eqNullSafe(0.0),
        ),
    )


def _compute_search_bounds(points: DataFrame) -> DataFrame:
    passes = points.filter(col("satnum") != col("previous_id")).select(
        _explode_both_directions("satnum", "previous_id"), "step_km"
    )
    level = ceil(log(_GRID_RATIO, greatest(col("bound") * _CELL_TO_BOUND, lit(1.0))))
    return (
        passes.groupBy("satnum")
        .agg(F.min("step_km").alias("bound"))
        .withColumn("width", F.pow(_GRID_RATIO, level))
    )
