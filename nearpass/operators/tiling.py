"""Split the comparisons within skewed cells into tiles of bounded size.

A dense group of rows with similar position and velocity, such as a docked swarm, forms a cluster; the remaining
rows in a cell form one cluster per bitmask value. Two clusters are compared only if their bitmasks, bounding boxes
and velocity ranges allow a match, so a swarm is never compared with itself or with a distant or co-moving swarm.
Each cluster is hash-partitioned into strips, and a tile is a pair of strips.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from nearpass.functions.vectors import Vector
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.sources.scratch import checkpoint

OWN_STRIP = "_own_strip"
OTHER_STRIP = "_other_strip"
ROUNDING_MARGIN = 1.0 + 1e-9

_BINS_PER_AXIS = 8
# A bin must fill this fraction of a strip to get its own cluster, so that clusters do not greatly outnumber strips.
_MIN_FILL_RATIO = 0.25


def explode_to_tiles(
    df: DataFrame,
    cell_col: str,
    cell_width: Column | float,
    extents: Sequence[tuple[Column, Column]],
    unmet_mask: Column,
    min_difference: tuple[Vector, float] | None,
    strip_rows: int,
) -> DataFrame:
    """Replicate each row for every strip it must be compared with, adding ``OWN_STRIP`` and ``OTHER_STRIP``.

    Two rows in the same cell must be compared if their ``extents`` overlap on every axis, they share no set bits in
    ``unmet_mask`` and, if ``min_difference`` gives a vector and a threshold, their vectors differ by more than that.
    """
    vector, threshold = min_difference or ((), 0.0)
    bins = [floor(low / cell_width * _BINS_PER_AXIS) for low, _ in extents]
    bins += [floor(try_divide(component, lit(threshold / 2))) for component in vector]
    cluster_keys = [cell_col, "_kind", "_spot"]
    binned = checkpoint(df.withColumns({"_kind": unmet_mask, "_spot": xxhash64(*bins)}))
    dense_bins = (
        binned.groupBy(cluster_keys)
        .agg((count("*") >= _MIN_FILL_RATIO * strip_rows).alias("_dense"))
        .filter("_dense")
    )
    clustered = binned.join(
        prepare_lookup(dense_bins), cluster_keys, "left"
    ).withColumn("_spot", expr("if(_dense, _spot, 0)"))

    ranges = list(enumerate([*extents, *zip(vector, vector)]))
    bounds = {f"low{n}": F.min(low) for n, (low, _) in ranges} | {
        f"high{n}": F.max(high) for n, (_, high) in ranges
    }
    clusters = checkpoint(
        clustered.groupBy(cluster_keys).agg(
            *named(_strips=ceil(count("*") / strip_rows), **bounds)
        )
    )
    conditions = [
        expr(f"a.low{n} <= b.high{n} AND b.low{n} <= a.high{n}")
        for n in range(len(extents))
    ]
    conditions.append(expr("(a._kind & b._kind) = 0"))
    if min_difference:
        spans = (
            expr(f"greatest(a.high{n} - b.low{n}, b.high{n} - a.low{n})")
            for n, _ in ranges[len(extents) :]
        )
        conditions.append(
            sqrt(reduce(add, (span * span for span in spans))) * ROUNDING_MARGIN
            > threshold
        )
    cluster_pairs = (
        clusters.alias("a")
        .join(clusters.alias("b"), cell_col)
        .filter(reduce(and_, conditions))
    )
    other_cluster = struct("b._kind", "b._spot", "b._strips").alias("_other")
    paired = clustered.join(
        prepare_lookup(
            cluster_pairs.select(
                cell_col, "a._kind", "a._spot", "a._strips", other_cluster
            )
        ),
        cluster_keys,
    )

    exploded = paired.withColumn(
        "_nth", explode(sequence(lit(0).cast("long"), col("_other._strips") - 1))
    )
    return exploded.select(
        *df.columns,
        xxhash64(*cluster_keys, pmod(xxhash64(*df.columns), col("_strips"))).alias(
            OWN_STRIP
        ),
        xxhash64(cell_col, "_other._kind", "_other._spot", "_nth").alias(OTHER_STRIP),
    )
