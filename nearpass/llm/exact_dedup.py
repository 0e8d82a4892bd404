"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and a sort assigns each distinct block an integer id (the ``name`` column).
Adjacent ids are then paired and assigned new ids in the same way, until one id is left per document. Two documents
end with the same id at the same level if and only if their bytes are equal. Hashes are used only to partition the
work and to distinguish rows that share a ``doc_id``.

The text is shuffled once. Each later level shuffles integers, in at most two thirds as many rows as the level before.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    greatest,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from nearpass.llm.columns import document_key, apply_dedup_decisions, text_or_empty
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import (
    with_pushdown_barrier,
    named,
    repeat_rows,
    explode_variants,
)
from nearpass.session import shuffle_partitions
from nearpass.sources.scratch import checkpoint, observe_metrics, materialize_to_parquet

BLOCK_BYTES = 4096

_SAMPLE_FRACTION = 1 / 64
_MIN_HOT_VALUE_COUNT = 8
_BLOCK_KEY_COLUMNS = ("doc_id", "digest", "width", "position")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts of any length are compared byte for byte, with null treated as empty. Exactly one row per group is kept,
    even among identical rows: one with the largest ``doc_id``, where null ids sort lowest.
    Other columns are ignored, and empty input gives empty output.
    """
    decisions = _build_dedup_decisions(documents, block_bytes)
    num_kept = col("stays").cast("long")
    exploded = decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        explode_variants(
            {"kept": lit(True), "rows": num_kept},
            {"kept": lit(False), "rows": col("copies") - num_kept},
        ),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    return repeat_rows(exploded.filter(col("rows") > 0), "rows")


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all columns unchanged."""
    return apply_dedup_decisions(
        documents, _build_dedup_decisions(documents, block_bytes)
    )


def text_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Count ``copies`` per ``doc_id`` and text ``digest``, with the ``level`` and ``name`` that identify the text."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks = _split_into_blocks(documents, block_bytes)
    levels = []
    sample = _split_into_blocks(documents.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    while True:
        observed, observation = observe_metrics(
            _assign_value_ids(blocks, _find_hot_values(sample)), widest=F.max("width")
        )
        block_ids, _ = materialize_to_parquet(observed)
        levels.append(
            block_ids.filter(col("width") == 1).withColumn("level", lit(len(levels)))
        )
        if (observation.get["widest"] or 1) == 1:
            text_ids = reduce(DataFrame.union, levels)
            return text_ids.groupBy("doc_id", "digest", "level", "name").agg(
                F.sum("copies").alias("copies")
            )
        blocks = _pair_adjacent_ids(block_ids.filter(col("width") > 1))
        sample = _pair_adjacent_ids(
            block_ids.filter((col("width") > 1) & _is_sampled_document())
        )


def _build_dedup_decisions(documents: DataFrame, block_bytes: int) -> DataFrame:
    identities, _ = materialize_to_parquet(text_identities(documents, block_bytes))
    groups = identities.groupBy("level", "name").agg(
        *named(keep_id=F.max("doc_id"), group_size=F.sum("copies"))
    )
    joined = identities.join(
        prepare_lookup(groups.filter(col("group_size") > 1)), ["level", "name"], "left"
    )
    keep_id = coalesce("keep_id", "doc_id")
    size = coalesce("group_size", "copies")
    return joined.withColumns(
        {
            "keep_id": keep_id,
            "group_size": size,
            "stays": keep_id.eqNullSafe(col("doc_id")),
        }
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its ``position`` among the text's ``width`` blocks. Empty texts get one block."""

    def split_bytes(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(content, start, block_bytes))

    # Bind the text to a lambda argument so it is cast to binary once, not once per block.
    blocks = transform(array(text_or_empty().cast("binary")), split_bytes)[0]
    texts = with_pushdown_barrier(
        documents.select("doc_id", "text"), **document_key(), blocks=blocks
    )
    sized = texts.select(
        "doc_id",
        "digest",
        "blocks",
        *named(width=F.size("blocks"), copies=lit(1).cast("long"))
    )
    return sized.select(
        "doc_id",
        "digest",
        "width",
        "copies",
        posexplode("blocks").alias("position", "value"),
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing ids at positions 0 and 1, 2 and 3, and so on. A leftover id pairs with null."""
    is_left = col("position") % 2 == 0
    pair_keys = named(
        width=shiftright(col("width") + 1, 1), position=shiftright("position", 1)
    )
    pairs = block_ids.groupBy("doc_id", "digest", *pair_keys).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
        F.sum(when(is_left, col("copies"))).alias("copies"),
    )
    return pairs.select(
        *_BLOCK_KEY_COLUMNS, "copies", struct("left", "right").alias("value")
    )


def _is_sampled_document() -> Column:
    return pmod(xxhash64("doc_id", "digest"), lit(round(1 / _SAMPLE_FRACTION))) == 0


def _find_hot_values(sample: DataFrame) -> DataFrame | None:
    """Return negative ids for values frequent enough to fill a shuffle partition, or None if the sample has none."""
    counts = sample.groupBy("value").count()
    observed, observation = observe_metrics(
        counts, total=F.sum("count"), most=F.max("count")
    )
    candidates = checkpoint(observed.filter(col("count") >= _MIN_HOT_VALUE_COUNT))
    threshold = max(
        _MIN_HOT_VALUE_COUNT,
        (observation.get["total"] or 0) // shuffle_partitions(sample.sparkSession),
    )
    if (observation.get["most"] or 0) < threshold:
        return None
    hot_values = candidates.filter(col("count") >= threshold).withColumn(
        "shelf", _sort_bucket("value")
    )
    return prepare_lookup(
        hot_values.select("value", (-_rank_based_id()).alias("early_name"))
    )


def _assign_value_ids(blocks: DataFrame, hot_values: DataFrame | None) -> DataFrame:
    """Replace each ``value`` with its id, ``name``. To avoid skew, hot values are looked up and salted, not sorted."""
    if hot_values is None:
        return blocks.withColumn("shelf", _sort_bucket("value")).select(
            *_BLOCK_KEY_COLUMNS, "copies", _rank_based_id().alias("name")
        )
    is_rare = col("early_name").isNull()
    # Salt with the partition id too, because identical rows share the same block key.
    bucket = when(is_rare, _sort_bucket("value")).otherwise(
        _sort_bucket(*_BLOCK_KEY_COLUMNS, spark_partition_id())
    )
    joined = blocks.join(hot_values, "value", "left")
    bucketed = joined.withColumns(
        {"shelf": bucket, "value": when(is_rare, col("value"))}
    )
    return bucketed.select(
        *_BLOCK_KEY_COLUMNS,
        "copies",
        coalesce("early_name", _rank_based_id()).alias("name")
    )


def _sort_bucket(*columns: str | Column) -> Column:
    """Hash the columns into one of 2**31 sort buckets."""
    return shiftrightunsigned(xxhash64(*columns), 33)


def _rank_based_id() -> Column:
    """Build a positive id from a value's sort bucket (``shelf``) and its dense rank within that bucket."""
    return shiftleft("shelf", 32) + dense_rank().over(
        Window.partitionBy("shelf").orderBy("value")
    )
