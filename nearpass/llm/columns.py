"""Helpers for adding result columns to a caller's DataFrame without column name collisions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex

from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def document_key() -> dict[str, Column]:
    """Return a document's composite key. Ids may be null or duplicated, and row numbers may change on task retry."""
    return {"doc_id": col("doc_id"), "digest": unhex(sha2(text_or_empty(), 256))}


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def with_temp_column(rows: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Add a temporary column under an unused name; return the DataFrame and that column."""
    name = unused_column_name(rows)
    return rows.select("*", value.alias(name)), col(name)


def left_join_lookup(
    rows: DataFrame, lookup: DataFrame, /, **keys: Column
) -> tuple[DataFrame, Column]:
    """Left-join a lookup table with unique keys; return the joined rows and the match as a nullable struct column.

    Each keyword maps a join key in ``lookup`` to an expression over ``rows``. The join is null-safe.
    """
    keyed, join_key = with_temp_column(rows, struct(*named(**keys)))
    name = unused_column_name(keyed)
    match = col(name)
    lookup_key = struct(*(match[field].alias(field) for field in keys))
    return (
        keyed.join(
            lookup.select(struct("*").alias(name)), join_key == lookup_key, "left"
        ),
        match,
    )


def with_results(
    rows: DataFrame, original: DataFrame, /, **results: Column
) -> DataFrame:
    """Select the columns of ``original`` not replaced by ``results``, then the results, dropping temporary columns."""
    passthrough_names = [
        name.replace("`", "``")
        for name in original.columns
        if name.lower() not in results
    ]
    return rows.select(
        *(col(f"`{name}`") for name in passthrough_names), *named(**results)
    )


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate using one decision per :func:`document_key`, with a ``copies`` count and a ``stays`` flag.

    Documents without a decision are kept. Otherwise one row per key is kept if ``stays`` is true, and none if false.
    """
    changes = prepare_lookup(
        decisions.filter(~col("stays") | (col("copies") > 1)).select(
            "doc_id", "digest", "stays"
        )
    )
    joined, decision = left_join_lookup(documents, changes, **document_key())
    deduplicated = joined.filter(decision.isNull())
    if not changes.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(decision["stays"]).dropDuplicates(joined.columns[-1:])
        )
    return with_results(deduplicated, documents)
