"""Exact density-based clustering (DBSCAN) of 2D points, without enumerating point pairs in dense regions.

This follows the grid method of Gunawan (2013) and of Gan and Tao (2015). Cells are small enough that all
points in a cell are neighbours. A dense cell therefore contains only core points, and neighbour counts are
needed only for points in sparse cells. Clusters are connected components of a graph of cells rather than points.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
)

from nearpass.operators.graph import connected_components
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

# A cell's diagonal is just under the neighbour distance of 1, so neighbours are at most two cells apart.
_CELL_SIDE = 0.7
_NEIGHBOUR_OFFSETS = [-2, -1, 0, 1, 2]
_CELL_COLUMNS = ["cell_x", "cell_y"]
_SPLITS_PER_AXIS = 8


def density_clusters(points: DataFrame, min_neighbours: int) -> DataFrame:
    """Cluster points with a unique ``id`` and coordinates ``x``, ``y``, using a neighbour distance (epsilon) of 1.

    Returns ``id``, ``is_core`` and ``cluster``. A core point has at least ``min_neighbours`` neighbours, including
    itself. Each cluster is labelled with its smallest core point id. Border points take the smallest label among
    their core neighbours, and noise points have a null ``cluster``.
    """
    points = checkpoint(
        points.withColumns(
            {f"cell_{axis}": floor(col(axis) / _CELL_SIDE) for axis in "xy"}
        )
    )
    sparse_cells = prepare_lookup(
        points.groupBy(*_CELL_COLUMNS)
        .count()
        .filter(col("count") < min_neighbours)
        .select(_CELL_COLUMNS)
    )
    # Each point has a bounded number of sparse-cell points nearby, so this join is linear in the input size.
    neighbours = checkpoint(
        _replicate_to_nearby_cells(
            points.join(sparse_cells, _CELL_COLUMNS, "left_semi")
        )
        .alias("a")
        .join(points.alias("b"), _CELL_COLUMNS)
        .filter(_within_reach(col("a.x") - col("b.x"), col("a.y") - col("b.y")))
        .select("a.id", col("b.id").alias("neighbour"))
    )
    non_core_ids = prepare_lookup(
        neighbours.groupBy("id")
        .count()
        .filter(col("count") < min_neighbours)
        .select("id")
    )
    core_labels = checkpoint(
        _cluster_core(points.join(non_core_ids, "id", "left_anti"))
    )

    candidate_labels = neighbours.join(non_core_ids, "id").join(
        core_labels.withColumnRenamed("id", "neighbour"), "neighbour", "left"
    )
    non_core_labels = candidate_labels.groupBy("id").agg(
        F.min("cluster").alias("cluster")
    )
    return core_labels.withColumn("is_core", lit(True)).unionByName(
        non_core_labels.withColumn("is_core", lit(False))
    )


def _within_reach(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy <= 1.0


def _replicate_to_nearby_cells(df: DataFrame) -> DataFrame:
    for axis in _CELL_COLUMNS:
        df = (
            df.withColumn("_by", explode(lit(_NEIGHBOUR_OFFSETS)))
            .withColumn(axis, col(axis) + col("_by"))
            .drop("_by")
        )
    return df


def _bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    """Return each group's bounding box and representative point: the one with the smallest id, used as the box id."""
    bounds = {
        f"{name}_{axis}": agg_fn(axis)
        for axis in "xy"
        for name, agg_fn in (("low", F.min), ("high", F.max))
    }
    return points.groupBy(*keys).agg(
        *named(
            box=F.min("id"), at_x=min_by("x", "id"), at_y=min_by("y", "id"), **bounds
        )
    )


def _cluster_core(core_points: DataFrame) -> DataFrame:
    cells = prepare_lookup(_bounding_boxes(core_points, *_CELL_COLUMNS))
    points_with_boxes = core_points.join(cells, _CELL_COLUMNS)
    cell_pairs = (
        _replicate_to_nearby_cells(cells)
        .alias("a")
        .join(cells.alias("b"), _CELL_COLUMNS)
        .filter(col("a.box") < col("b.box"))
    )
    links = _linked_cells(
        points_with_boxes,
        cell_pairs.withColumns({"one": col("a.box"), "other": col("b.box")}),
    )
    components = prepare_lookup(
        connected_components(links, "one", "other").select(
            col("node").alias("box"), "component"
        )
    )
    return points_with_boxes.join(components, "box", "left").select(
        "id", coalesce("component", "box").alias("cluster")
    )


def _linked_cells(points_with_boxes: DataFrame, box_pairs: DataFrame) -> DataFrame:
    """Return the cell pairs (``one``, ``other``) connected by at least one pair of neighbouring points.

    A pair of boxes is resolved if their representative points are neighbours or the boxes are more than 1 apart.
    Unresolved boxes are subdivided and compared again until every pair is resolved. This terminates because
    pairs of zero-extent boxes always resolve.
    """
    gap_x, gap_y = (
        expr(f"greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)")
        for axis in "xy"
    )
    is_linked = _within_reach(
        col("a.at_x") - col("b.at_x"), col("a.at_y") - col("b.at_y")
    )
    child_keys = {
        f"part_{axis}": expr(
            f"nvl(floor(try_divide({axis} - low_{axis}, high_{axis} - low_{axis}) * {_SPLITS_PER_AXIS}), 0)"
        )
        for axis in "xy"
    }
    links = []
    while True:
        candidate_pairs = box_pairs.filter(_within_reach(gap_x, gap_y)).select(
            "one",
            "other",
            *named(box_a=col("a.box"), box_b=col("b.box"), linked=is_linked),
        )
        candidate_pairs, _ = materialize_to_parquet(candidate_pairs)
        links.append(candidate_pairs.filter("linked").select("one", "other"))
        unresolved_pairs, metrics = checkpoint_with_metrics(
            candidate_pairs.join(links[-1], ["one", "other"], "left_anti"), n=count("*")
        )
        if not metrics["n"]:
            return reduce(DataFrame.unionByName, links)

        boxes_to_split = prepare_lookup(
            unresolved_pairs.select(
                explode(array("box_a", "box_b")).alias("box")
            ).distinct()
        )
        points, _ = materialize_to_parquet(
            points_with_boxes.join(boxes_to_split, "box").select(
                "id", "x", "y", *named(parent=col("box"), **child_keys)
            )
        )
        child_boxes = prepare_lookup(_bounding_boxes(points, "parent", *child_keys))
        points_with_boxes = points.join(child_boxes, ["parent", *child_keys])
        box_pairs = unresolved_pairs.join(
            child_boxes.alias("a"), col("a.parent") == col("box_a")
        ).join(child_boxes.alias("b"), col("b.parent") == col("box_b"))
