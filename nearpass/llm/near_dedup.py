"""Near-duplicate detection: similarity sketches, LSH banding, exact verification and connected components.

Identical texts are merged into one node. Nodes whose sketches share a band go into the same bucket, and buckets
are split into blocks small enough for one task. The search then runs in two passes:

1. Compare pairs within each block. This fully resolves single-block buckets. It also connects large clusters
   of near duplicates, because each band partitions a cluster differently.
2. In multi-block buckets, compare the members outside the bucket's largest component with all other members,
   block by block. Pairs within that component are already connected and are skipped. So are members with too
   many unique shingles to reach the threshold, such as texts that only share boilerplate.

Bucket sizes are not capped and no pairs are shuffled. Cost is quadratic only for the members left in the second pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from nearpass.llm.batches import (
    Columns,
    map_partitions,
    sanitized_text,
    text_batches,
    with_text_results,
)
from nearpass.llm.columns import document_key, left_join_lookup, apply_dedup_decisions
from nearpass.llm.sketches import (
    COORDINATE,
    SimilarityConfig,
    shingle_sets,
    similarity_sketches,
)
from nearpass.llm.tiles import BAND_SHIFT, TILE_KEY_COLUMNS, confirmed_links, contenders
from nearpass.operators.graph import connected_components
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.session import shuffle_partitions
from nearpass.sources.scratch import materialize_to_parquet

BLOCK_TEXTS = 1024

# Long texts take several slots in a block, which also bounds the block's size in bytes.
_SHINGLES_PER_SLOT = 512
_SKETCH_SCHEMA = pa.schema({"n_shingles": pa.int64(), "sketch": pa.binary()})
_SHINGLE_COUNT_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "holders": pa.int64(), "node": pa.int64()}
)
_EDGE_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})


def near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with that id. The
    similarity threshold is inclusive. Null texts and texts without words never match; long texts are compared in
    full. Rows that share an id are separate documents, and duplicate rows get identical results. ``component_id``
    is null only if every id in the component is null. Other columns are ignored; empty input returns no rows.
    """
    rows = _with_representatives(documents, rule, block_texts)
    component_id = coalesce("leader.doc_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return rows.select(
        "doc_id", "n_shingles", *named(component_id=component_id, kept=is_kept)
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`near_duplicates` component, preserving all columns."""
    duplicates = _with_representatives(documents, rule, block_texts).filter(
        col("leader").isNotNull()
    )
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("digest") == col("leader.digest")
    )
    decisions = duplicates.groupBy(
        "doc_id", "digest", is_representative.alias("stays")
    ).agg(count("*").alias("copies"))
    return apply_dedup_decisions(documents, decisions)


def _with_representatives(
    documents: DataFrame, rule: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return each row's key, shingle count and component representative (``leader``, null for singletons)."""
    texts = documents.select(*named(**document_key()), "text")
    rows, _ = materialize_to_parquet(
        with_text_results(
            texts, _SKETCH_SCHEMA, partial(_compute_sketches, rule=rule)
        ).drop("text")
    )
    by_digest = rows.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    nodes, _ = materialize_to_parquet(
        by_digest.agg(*named(doc_id=F.min("doc_id"), copies=count("*"))).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    components = _find_components(nodes, texts, rule, block_texts)
    duplicates = nodes.join(components, "node", "left").filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    members = duplicates.select(
        "doc_id", "digest", coalesce("component", "node").alias("component")
    )
    representative = F.min(
        struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", "digest")
    )
    assignments = members.join(
        prepare_lookup(
            members.groupBy("component").agg(representative.alias("leader"))
        ),
        "component",
    )
    return rows.drop("sketch").join(
        prepare_lookup(assignments.select("digest", "leader")), "digest", "left"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a near duplicate."""
    members, _ = materialize_to_parquet(_bucket_members(nodes, rule, block_texts))
    candidates = _contenders(_diagonal_tiles(members), nodes, rule)
    multi_block_members = members.filter(col("blocks") > 1)
    node_texts = _fetch_texts(
        candidates.select("node").union(multi_block_members.select("node")),
        nodes,
        texts,
    )
    components = _linked_components(candidates, node_texts, rule)

    assignments = _with_components(multi_block_members, components)
    unresolved, n_unresolved = materialize_to_parquet(
        _unresolved_bucket_members(assignments, block_texts).select(assignments.columns)
    )
    if not n_unresolved:
        return components
    tiles = _remaining_tiles(
        _unresolved_bucket_members(
            _prune_unmatchable_members(unresolved, node_texts, rule), block_texts
        )
    )
    return _merge_components(
        components,
        _linked_components(_contenders(tiles, nodes, rule), node_texts, rule),
    )


def _compute_sketches(texts: pa.Array, rule: SimilarityConfig) -> Columns:
    shingles = shingle_sets(texts, rule.shingle_words)
    return shingles.sizes, [
        sketch.tobytes() for sketch in similarity_sketches(shingles, rule.coordinates)
    ]


def _bucket_members(
    nodes: DataFrame, rule: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return each ``node`` of a shared ``bucket``, with its slot count (``seats``) and the bucket's block count."""
    band_bytes = rule.band_rows * COORDINATE.itemsize
    banded = nodes.withColumn("band", explode(sequence(lit(0), lit(rule.bands - 1))))
    band_hash = xxhash64(substring("sketch", col("band") * band_bytes + 1, band_bytes))
    bucket = shiftleft(col("band").cast("long"), BAND_SHIFT) + shiftrightunsigned(
        band_hash, 64 - BAND_SHIFT
    )
    members = banded.select(
        "node",
        *named(bucket=bucket, seats=ceil(col("n_shingles") / _SHINGLES_PER_SLOT))
    )

    fingerprint_aggs = named(
        size=count("*"),
        seats=F.sum("seats"),
        first=F.min("node"),
        roll=bit_xor(xxhash64("node")),
    )
    shared_buckets = (
        members.groupBy("bucket").agg(*fingerprint_aggs).filter(col("size") > 1)
    )
    # A pair is assigned to its first shared band, so keep only the first of any buckets with identical members.
    distinct_buckets = shared_buckets.groupBy("size", "seats", "first", "roll").agg(
        F.min("bucket").alias("bucket")
    )
    n_blocks = _block_count(col("seats"), block_texts)
    return members.join(
        prepare_lookup(distinct_buckets.select("bucket", n_blocks.alias("blocks"))),
        "bucket",
    )


def _block_count(seats: Column, block_texts: int) -> Column:
    return ceil(seats / block_texts).cast("int")


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("bucket", "node"), col(blocks)).cast("int")


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    block = _assign_block("blocks")
    return members.select(
        "bucket",
        "node",
        *named(low=block, high=block, block=block, component=col("node"))
    )


def _unresolved_bucket_members(members: DataFrame, block_texts: int) -> DataFrame:
    """Return all members of buckets that still have nodes outside their ``largest`` component."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("seats").alias("seats")
    )
    layouts = component_sizes.groupBy("bucket").agg(
        max_by("component", "seats").alias("largest"),
        _block_count(F.sum("seats") - F.max("seats"), block_texts).alias(
            "stray_blocks"
        ),
        _block_count(F.max("seats"), block_texts).alias("settled_blocks"),
    )
    return members.join(
        prepare_lookup(layouts.filter(col("stray_blocks") > 0)), "bucket"
    )


def _prune_unmatchable_members(
    members: DataFrame, node_texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with all other members combined to reach the threshold."""
    texts = node_texts.join(prepare_lookup(members.select("node").distinct()), "node")
    partial_counts = map_partitions(
        texts, _SHINGLE_COUNT_SCHEMA, partial(_count_shingles, rule=rule)
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        *named(holders=F.sum("holders"), node=F.min("node"))
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("node")
        .count()
        .join(node_texts.drop("text"), "node")
    )
    unmatchable = unique_counts.filter(
        100 * (col("n_shingles") - col("count")) < rule.percent * col("n_shingles")
    )
    return members.join(prepare_lookup(unmatchable.select("node")), "node", "left_anti")


def _count_shingles(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each shingle's hash, document frequency and one node that contains it, per batch of texts."""
    for batch in text_batches(batches):
        shingles = shingle_sets(batch["text"], rule.shingle_words)
        _, first_indices, doc_counts = np.unique(
            shingles.codes, return_index=True, return_counts=True
        )
        yield shingles.hashes[first_indices].view(np.int64), doc_counts, batch[
            "node"
        ].to_numpy()[shingles.owners[first_indices]]


def _remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles covering every pair with at least one node outside the bucket's largest component."""
    is_outside_largest = col("component") != col("largest")
    n_outside_blocks = col("stray_blocks")
    block = when(is_outside_largest, _assign_block("stray_blocks")).otherwise(
        n_outside_blocks + _assign_block("settled_blocks")
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outside_largest, n_outside_blocks + col("settled_blocks")).otherwise(
            n_outside_blocks
        )
        - 1,
    )
    paired = unresolved.select(
        "bucket",
        "node",
        "component",
        *named(block=block, partner=explode(partner_blocks))
    )
    return paired.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _contenders(
    tiles: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return candidate rows whose sketch is similar to another in the same tile."""
    with_sketches = tiles.join(nodes, "node").select(
        *TILE_KEY_COLUMNS, "block", "node", "component", "n_shingles", "sketch"
    )
    return materialize_to_parquet(
        _repartition_by_tile(with_sketches).mapInArrow(
            partial(contenders, rule=rule), with_sketches.schema
        )
    )[0]


def _fetch_texts(node_ids: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialise ``text`` and ``n_shingles`` for each requested ``node``. This is the second and final corpus scan."""
    keys = nodes.join(node_ids.distinct(), "node").select(
        "doc_id", "digest", "node", "n_shingles"
    )
    joined, match = left_join_lookup(
        texts, prepare_lookup(keys), doc_id=col("doc_id"), digest=col("digest")
    )
    matched = joined.filter(match.isNotNull()).select(
        *named(node=match["node"], n_shingles=match["n_shingles"]), "text"
    )
    return materialize_to_parquet(
        matched.dropDuplicates(["node"]).withColumn("text", sanitized_text())
    )[0]


def _linked_components(
    candidates: DataFrame, node_texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs against their full shingle sets and compute the connected components."""
    tiles = _repartition_by_tile(
        candidates.join(node_texts.select("node", "text"), "node")
    )
    edges = map_partitions(tiles, _EDGE_SCHEMA, partial(confirmed_links, rule=rule))
    return connected_components(edges, "one", "other").select("node", "component")


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by tile with a fixed count to prevent AQE coalescing, as tiles are expensive for their size."""
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), *TILE_KEY_COLUMNS
    ).sortWithinPartitions(*TILE_KEY_COLUMNS, "n_shingles")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update component ids using ``merges``, whose nodes are existing components or former singletons."""
    id_mapping = prepare_lookup(
        merges.select(*named(component=col("node"), merged=col("component")))
    )
    remapped = components.join(id_mapping, "component", "left").select(
        "node", coalesce("merged", "component")
    )
    return materialize_to_parquet(
        remapped.union(id_mapping).toDF("node", "component").distinct()
    )[0]
