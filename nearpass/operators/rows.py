"""Row-level DataFrame helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, least, lit, sequence, struct

_MAX_PARTITIONS = 2**31 - 1
_COPIES_PER_ARRAY = 65_536


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which doubles
    the cost of parsing and grows exponentially with chained expressions. It never pushes a filter
    through the generator that produces the column, while filters on other columns still reach the scan.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(struct(*named(**columns)))))


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling or repartitioning.

    Spark fuses a chain of projections into one method, and the JVM does not JIT-compile methods larger
    than 8,000 bytes. A long chain runs many times faster when split into a few shorter methods.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Generate one row per variant, like a union of projections but with a single scan of the input."""
    return inline(array(*(struct(*named(**variant)) for variant in variants)))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, exploding in chunks to limit array size."""
    chunks = rows.withColumn(
        count_col, explode(sequence(count_col, lit(1), lit(-_COPIES_PER_ARRAY)))
    )
    copies = sequence(lit(1), least(count_col, lit(_COPIES_PER_ARRAY)))
    return chunks.withColumn(count_col, explode(copies)).drop(count_col)
