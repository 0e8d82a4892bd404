"""Join helpers for per-object lookup tables, which are usually small but grow with the catalog."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from nearpass.sources.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.nearpass.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def fixed_row_bytes(df: DataFrame) -> int:
    """Estimate the size of one row in a join's hash table, excluding string and nested data."""
    return 32 + 8 * len(df.columns)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast threshold."""
    return broadcast(df) if size_bytes <= broadcast_limit(df.sparkSession) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for joins whose other side may have a hot key.

    The table is checkpointed and its size measured. A small table is broadcast, so the hot key is never shuffled.
    A large one enters the join through a plain shuffle, the only plan shape in which adaptive query execution
    (AQE) splits a skewed partition. It would not be split if joined directly after an aggregation on the same key.
    """
    row_bytes = reduce(
        add, (_content_bytes(field) for field in df.schema), lit(fixed_row_bytes(df))
    )
    checkpointed, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
    return broadcast_if_small(checkpointed, metrics["size"] or 0)


def _content_bytes(field: StructField) -> Column:
    """Estimate a value's variable-length size. Nested values are deliberately overestimated from their string form."""
    if not isinstance(field.dataType, StringType | ArrayType | StructType):
        return lit(0)
    string_bytes = coalesce(octet_length(col(field.name).cast("string")), lit(0)).cast(
        "long"
    )
    return string_bytes if isinstance(field.dataType, StringType) else 4 * string_bytes
