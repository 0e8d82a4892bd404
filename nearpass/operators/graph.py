"""Iterative graph algorithms built from joins and aggregations.

Edges have the columns ``src`` and ``dst``. A node's neighbours are never collected into one row: they are
reduced with map-side partial aggregation, so a hub costs no more than its edges. Every iteration is
written to the shared checkpoint directory, so losing an executor recomputes at most one iteration.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from nearpass.errors import NearpassError
from nearpass.operators.lookups import (
    prepare_lookup,
    broadcast_if_small,
    fixed_row_bytes,
)
from nearpass.operators.rows import named, explode_variants
from nearpass.session import shuffle_partitions
from nearpass.sources.scratch import (
    checkpoint,
    checkpoint_partitioned_by,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

EDGES_PER_LANE = 100_000

_MAX_PAGE_RANK_PASSES = 1000
_EDGES_PER_TASK = 250_000
_MAX_LOGGED_HOPS = 16


def to_bidirectional_edges(
    links: DataFrame, one: str, other: str, *kept: str
) -> DataFrame:
    """Expand each undirected link between the columns ``one`` and ``other`` into two directed edges."""
    endpoints = col(one), col(other)
    return links.select(
        explode_variants(
            {"src": endpoints[0], "dst": endpoints[1]},
            {"src": endpoints[1], "dst": endpoints[0]},
        ),
        *kept,
    )


class Adjacency:
    """A pre-partitioned, salted edge table for iterative message passing.

    Edges are shuffled once, by source and salt bucket (``lane``). A hub gets buckets in proportion to its degree,
    and its value is replicated to each. ``sources`` holds every ``src`` with its ``degree`` and the requested
    aggregates.
    """

    def __init__(
        self,
        edges: DataFrame,
        edges_per_bucket: int = EDGES_PER_LANE,
        **aggregates: Column,
    ):
        bucket_count = ceil(col("degree") / edges_per_bucket)
        sources = edges.groupBy("src").agg(*named(degree=count("*"), **aggregates))
        metric_exprs = {
            "sources": count("*"),
            "edges": F.sum("degree"),
            "extra_lanes": F.sum(bucket_count - 1),
        }
        self.sources, metrics = checkpoint_with_metrics(sources, **metric_exprs)
        self.source_count = metrics["sources"]
        self._extra_lanes = metrics["extra_lanes"] or 0
        hubs = self.sources.filter(bucket_count > 1).select(
            "src", bucket_count.alias("lanes")
        )
        # The optimizer eliminates joins against a table that it knows is empty.
        self._hubs = prepare_lookup(hubs) if self._extra_lanes else hubs.limit(0)
        salt = pmod(xxhash64(*edges.columns), col("lanes")).alias("lane")
        partition_count = min(
            shuffle_partitions(edges.sparkSession),
            1 + (metrics["edges"] or 0) // edges_per_bucket,
        )
        self._edges = checkpoint_partitioned_by(
            self._with_lanes(edges).select(*edges.columns, salt),
            partition_count,
            "src",
            "lane",
        )

    def send(self, values: DataFrame, value_count: int) -> DataFrame:
        """Join ``values`` (one row per ``src``, at most ``value_count`` rows) to each source's outgoing edges."""
        all_salts = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
        salted_values = self._with_lanes(values).select(
            *values.columns, all_salts.alias("lane")
        )
        hinted_values = broadcast_if_small(
            salted_values,
            (value_count + self._extra_lanes) * fixed_row_bytes(salted_values),
        )
        return hinted_values.join(self._edges, ["src", "lane"]).drop("lane")

    def _with_lanes(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._hubs, "src", "left").fillna({"lanes": 1})


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Return each linked ``node`` with its ``degree`` and its component's smallest node (``component``) and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of
    its neighbourhood with the lowest hash. This shrinks any graph, including long chains, by a constant
    factor per iteration, so the number of iterations is logarithmic and each is cheaper than the last.
    """
    edges, edge_count = materialize_to_parquet(
        _simplify_edges(to_bidirectional_edges(links, one, other))
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(count("*").alias("degree"))
    contractions = []
    while edge_count:
        # The graph shrinks quickly, so scale down the number of tasks and output files to match.
        partition_count = 1 + edge_count // _EDGES_PER_TASK
        representatives, node_count = materialize_to_parquet(
            _choose_representatives(edges, len(contractions)).coalesce(partition_count)
        )
        contractions.append((representatives, node_count))
        contracted = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "src", representatives, node_count),
                "dst",
                representatives,
                node_count,
            )
        )
        edges, edge_count = materialize_to_parquet(contracted.coalesce(partition_count))

    # Compose the mappings in reverse order, so each join is only as large as the graph was in that iteration.
    labels, node_count = (
        contractions.pop() if contractions else (_choose_representatives(edges, 0), 0)
    )
    for representatives, row_count in reversed(contractions):
        labels = _relabel_nodes(representatives, "leader", labels, node_count)
        node_count = row_count
    nodes, _ = materialize_to_parquet(
        degrees.join(labels, "node").coalesce(1 + node_count // _EDGES_PER_TASK)
    )
    components = nodes.groupBy("leader").agg(
        *named(component=F.min("node"), size=count("*"))
    )
    return nodes.join(prepare_lookup(components), "leader").drop("leader")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(col("src") != col("dst")).distinct()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose the representative that each node merges into.

    On even iterations no node chooses itself, so all leaves of a hub merge at once.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(lit(iteration), column)

    representatives = edges.groupBy(col("src").alias("node")).agg(
        min_by("dst", hash_node("dst")).alias("leader")
    )
    if iteration % 2 == 0:
        return representatives
    return representatives.withColumn(
        "leader",
        when(hash_node("leader") < hash_node("node"), col("leader")).otherwise(
            col("node")
        ),
    )


def _relabel_nodes(
    rows: DataFrame, column: str, representatives: DataFrame, node_count: int
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("_moved")
    )
    mapping = broadcast_if_small(mapping, node_count * fixed_row_bytes(mapping))
    return (
        rows.join(mapping, column, "left")
        .withColumn(column, coalesce("_moved", column))
        .drop("_moved")
    )


def page_rank(
    links: DataFrame,
    one: str,
    other: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute weighted PageRank for an undirected graph given as one row per link, with a ``weight`` column.

    Returns ``node``, ``degree``, ``total_weight`` and ``score``. With y = score / total_weight, the scores
    solve a symmetric positive definite system, so the conjugate gradient method converges in far fewer steps
    than power iteration. The Chronopoulos and Gear (1989) variant needs one Spark action per iteration. The
    error in y is bounded by max(abs(residual / total_weight)) / (1 - damping), so the loop stops as soon as
    every score is guaranteed to be within the relative ``tolerance``.
    """
    graph = Adjacency(
        checkpoint(to_bidirectional_edges(links, one, other, "weight")),
        total_weight=F.sum("weight"),
    )
    nodes = graph.sources.withColumnRenamed("src", "node")
    if not graph.source_count:
        return nodes.drop("lanes").withColumn("score", lit(0.0))

    scaled_residual = "residual / total_weight"
    matvec = f"(residual - {damping}D * inflow)"
    metric_exprs = {
        "energy": expr(f"sum(residual * {scaled_residual})"),
        "curvature": expr(f"sum({matvec} * {scaled_residual})"),
        "worst": expr(f"max(abs({scaled_residual}))"),
        "least_y": F.min("y"),
    }
    base_score = (1.0 - damping) / graph.source_count
    state = nodes.selectExpr(
        "*",
        "0D AS y",
        f"{base_score}D AS residual",
        "0D AS direction",
        "0D AS response",
    )
    prev_energy = alpha = None
    for _ in range(_MAX_PAGE_RANK_PASSES):
        state, metrics = checkpoint_with_metrics(
            _with_inflow(state, graph, scaled_residual), **metric_exprs
        )
        if metrics["worst"] <= tolerance * (1.0 - damping) * metrics["least_y"]:
            return state.selectExpr(*nodes.columns, "y * total_weight AS score").drop(
                "lanes"
            )

        beta = metrics["energy"] / prev_energy if alpha else 0.0
        alpha = metrics["energy"] / (
            metrics["curvature"] - (beta * metrics["energy"] / alpha if alpha else 0.0)
        )
        prev_energy = metrics["energy"]
        direction = f"({scaled_residual} + {beta}D * direction)"
        direction_matvec = f"({matvec} + {beta}D * response)"
        state = state.selectExpr(
            *nodes.columns,
            f"y + {alpha}D * {direction} AS y",
            f"residual - {alpha}D * {direction_matvec} AS residual",
            f"{direction} AS direction",
            f"{direction_matvec} AS response",
        )
    raise NearpassError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_PAGE_RANK_PASSES} passes"
    )


def _with_inflow(nodes: DataFrame, graph: Adjacency, value: str) -> DataFrame:
    """Add an ``inflow`` column with the weighted sum of the SQL expression ``value`` over each node's neighbours."""
    messages = graph.send(
        nodes.selectExpr("node AS src", f"{value} AS value"), graph.source_count
    )
    # Each node has exactly one state row, so a union and sum aggregates and joins the messages in a single shuffle.
    combined = nodes.unionByName(
        messages.selectExpr("dst AS node", "weight * value AS inflow"),
        allowMissingColumns=True,
    )
    return combined.groupBy("node").sum(*combined.columns[1:]).toDF(*combined.columns)


def earliest_arrivals(contacts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute earliest arrivals from each ``node`` in ``seeds`` over edges that are usable only at their ``time``.

    An edge can be traversed if its source is a seed or was reached strictly earlier. Returns each reached
    non-seed ``node`` with its earliest ``time``, its predecessor ``via`` (the smallest on ties), the originating
    ``seed`` and the number of ``hops`` from it. Each iteration expands only the nodes updated by the previous
    one and writes only the changed routes. Whenever these deltas are compacted, edges that are too late to
    improve a route are pruned.
    """
    seeds, seed_count = materialize_to_parquet(seeds.select("node").distinct())
    seed_targets = broadcast_if_small(
        seeds.toDF("dst"), seed_count * fixed_row_bytes(seeds)
    )
    edges = checkpoint(
        contacts.select("src", "dst", "time")
        .join(seed_targets, "dst", "left_anti")
        .distinct()
    )
    graph = Adjacency(edges)
    initial_columns = named(
        src=col("node"),
        since=lit(None).cast("timestamp"),
        seed=col("node"),
        hops=lit(0),
    )
    frontier = seeds.select(*initial_columns)
    frontier_size = seed_count
    deltas = []
    for hop in itertools.count():
        usable_edges = graph.send(frontier, frontier_size).filter(
            col("since").isNull() | (col("since") < col("time"))
        )
        # A newer candidate over the same edge replaces the old route, since the source's own route has changed.
        route = struct(
            "time",
            *named(
                via=col("src"), age=lit(-hop), seed=col("seed"), hops=col("hops") + 1
            ),
        )
        updates, frontier_size = materialize_to_parquet(
            usable_edges.groupBy(col("dst").alias("node")).agg(
                F.min(route).alias("route")
            )
        )
        if deltas and frontier_size:
            candidate_nodes = broadcast_if_small(
                updates.select("node"), frontier_size * fixed_row_bytes(updates)
            )
            existing_routes = reduce(DataFrame.union, deltas).join(
                candidate_nodes, "node", "left_semi"
            )
            updates, frontier_size = materialize_to_parquet(
                _best_routes([updates, existing_routes]).filter(
                    col("route.age") == -hop
                )
            )
        deltas.append(updates)
        if not frontier_size:
            return _best_routes(deltas).select("node", "route.*").drop("age")
        if len(deltas) > _MAX_LOGGED_HOPS:
            routes, route_count = materialize_to_parquet(_best_routes(deltas))
            edges = checkpoint(_prune_late_edges(edges, routes, route_count))
            graph, deltas = Adjacency(edges), [routes]
        frontier = updates.select(
            *named(src=col("node"), since=col("route.time")), "route.seed", "route.hops"
        )


def _prune_late_edges(
    edges: DataFrame, routes: DataFrame, route_count: int
) -> DataFrame:
    """Drop edges later than their target's arrival time. Arrival times only decrease, so no route can use them."""
    arrivals = routes.select(*named(dst=col("node"), arrival=col("route.time")))
    joined = edges.join(
        broadcast_if_small(arrivals, route_count * fixed_row_bytes(arrivals)),
        "dst",
        "left",
    )
    return joined.filter(
        col("arrival").isNull() | (col("time") <= col("arrival"))
    ).drop("arrival")


def _best_routes(tables: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, tables)
        .groupBy("node")
        .agg(F.min("route").alias("route"))
    )
