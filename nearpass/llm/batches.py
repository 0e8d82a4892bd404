"""Vectorized text processing on size-bounded Arrow batches within Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from nearpass.llm.columns import text_or_empty, with_results, with_temp_column

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` holds the index of its source text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashes are deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    doc_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        doc_indices = doc_indices[is_nonempty]
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        doc_indices,
        np.bincount(doc_indices, minlength=len(texts)),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and the length of each text."""
    joined = "".join(texts.to_pylist())
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, code) pairs in ascending order. Values must be below 2**31."""
    keys = np.sort(doc_indices << 32 | codes)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def sanitized_text() -> Column:
    """Sanitize the ``text`` column for tasks, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield balanced slices of roughly ``chunk_bytes`` over a string or binary array. Values are never split."""
    offsets = lengths_to_offsets(
        pc.binary_length(values).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    chunk_ids = offsets[:-1] * round(offsets[-1] / chunk_bytes) // max(offsets[-1], 1)
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``chunk_bytes`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def map_partitions(
    df: DataFrame,
    schema: pa.Schema,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``partition_fn`` with ``mapInArrow``. It must yield sequences of column arrays in ``schema`` order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=schema)
            for columns in partition_fn(batches)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_text_results(
    docs: DataFrame, schema: pa.Schema, chunk_fn: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns that ``chunk_fn`` computes for each chunk of texts. Only the text column is sent to Python."""

    @arrow_udf(from_arrow_schema(schema))
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield pa.record_batch(
                    list(chunk_fn(texts[chunk])), schema=schema
                ).to_struct_array()

    _limit_arrow_batch_size(docs.sparkSession)
    # Wrap the UDF in explode so that a downstream filter on a result column does not evaluate it twice.
    computed_df, result_col = with_temp_column(
        docs, explode(array(text_results(sanitized_text())))
    )
    return with_results(
        computed_df, docs, **{name: result_col[name] for name in schema.names}
    )


def sum_over_partitions(
    df: DataFrame,
    size: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Compute an array of ``size`` values per non-empty partition and return the element-wise sum.

    The aggregation runs in Spark; only the final sum is collected to the driver.
    """

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            yield np.arange(size), partition_fn(chain([first_batch], batches)).ravel()

    partials_df = map_partitions(
        df, pa.schema({"slot": pa.int32(), "term": pa.float64()}), compute_partial
    )
    sums = partials_df.groupBy("slot").agg(F.sum("term").alias("total")).toArrow()
    total = np.zeros(size)
    total[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    return total


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since a task holds several off-heap copies of each batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
