"""Per-key throttling: emit one row, then suppress that key for a cooldown period."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    collect_list,
    count_if,
    element_at,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from nearpass.functions.times import elapsed_micros
from nearpass.operators.lookups import broadcast_if_small, fixed_row_bytes
from nearpass.operators.ordered import top_n_per_group
from nearpass.operators.rows import named
from nearpass.sources.scratch import checkpoint, checkpoint_with_metrics

ROWS_PER_PASS = 990


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str],
    cooldown_micros: int,
    rows_per_pass: int = ROWS_PER_PASS,
) -> DataFrame:
    """Emit each key's first row, then each row at least ``cooldown_micros`` after the last one emitted.

    Among rows with the same timestamp, the one with the lowest ``tiebreakers`` values is used. Returns the key,
    time and tiebreaker columns.

    Selection is sequential, so each pass folds over the earliest ``rows_per_pass`` rows of every key, which
    completes all but the hot keys. For those, all rows before the end of the current cooldown are then filtered
    out in parallel, so the number of passes never exceeds the number of cooldown periods in the time range.
    """

    def append_if_due(acc: Column, row: Column) -> Column:
        is_due = (
            elapsed_micros(element_at(acc, -1)[time_col], row[time_col])
            >= cooldown_micros
        )
        return when(is_due, array_append(acc, row)).otherwise(acc)

    if cooldown_micros <= 0:
        raise ValueError("the silence must be positive")
    pending = df.groupBy(*keys, time_col).agg(
        F.min(struct(time_col, *tiebreakers)).alias("row")
    )
    emitted_rows = aggregate("earliest", F.slice("earliest", 1, 1), append_if_due)
    results = []
    while True:
        earliest = top_n_per_group(
            pending, keys, [time_col], rows_per_pass, "place"
        ).groupBy(*keys)
        batch = earliest.agg(sort_array(collect_list("row")).alias("earliest"))
        batch, metrics = checkpoint_with_metrics(
            batch.select(
                *keys,
                *named(kept=emitted_rows, has_more=size("earliest") == rows_per_pass)
            ),
            hot=count_if("has_more"),
        )
        results.append(batch.select(*keys, inline("kept")))
        if not metrics["hot"]:
            return reduce(DataFrame.unionByName, results)
        hot_keys = batch.filter("has_more").select(
            *keys, element_at("kept", -1)[time_col].alias("last_kept")
        )
        hot_key_rows = pending.join(
            broadcast_if_small(hot_keys, metrics["hot"] * fixed_row_bytes(hot_keys)),
            list(keys),
        )
        pending = checkpoint(
            hot_key_rows.filter(
                elapsed_micros("last_kept", time_col) >= cooldown_micros
            ).drop("last_kept")
        )
