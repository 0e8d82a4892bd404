"""A Parquet table with atomic commits.

Each change is written to a new directory, then committed by replacing the ``_current.json`` manifest, which
lists the table's directories. A failure before the commit leaves the previous version readable, and a
merge can read the version that it replaces. Concurrent writers are not supported.

Appends use tiered compaction: eight parts in one tier are merged into one part in the next. This keeps the
manifest small, and each row is rewritten only a logarithmic number of times.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from nearpass.functions.times import utc_date
from nearpass.sources.filesystem import HadoopFileSystem
from nearpass.sources.parquet import parquet_writer
from nearpass.sources.tables import empty_table

PARTS_PER_TIER = 8

Label = str | int | None
# Either whole days, or a mapping from each day to its selected buckets.
DaySelection = Collection[date] | Mapping[date, Collection[int]]


class Part(NamedTuple):
    """A data directory of the table. Its rows start on ``first_day`` and end on ``last_day``, both ISO dates."""

    path: str
    first_day: str = date.min.isoformat()
    last_day: str = date.max.isoformat()
    tier: int = 0
    bucket: int = 0


class VersionedTable:
    """A table optionally partitioned by the UTC date of ``time_column``, so reads and writes can target specific days.

    With ``end_column``, a row belongs to every day that its interval overlaps. With ``bucket_keys``, each day
    is further hash-partitioned into ``buckets``. The bucket count is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time_column: str | None = None,
        end_column: str | None = None,
        bucket_keys: Sequence[str] = (),
        buckets: int = 1,
    ):
        if buckets < 1 or (buckets > 1 and not (time_column and bucket_keys)):
            raise ValueError(
                "buckets must be positive, and several of them need a time column and bucket keys"
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.time_column = time_column
        self.end_column = end_column or time_column
        self._bucket_keys = bucket_keys
        self._first_buckets = buckets
        self._files = HadoopFileSystem(spark)
        self._pointer = f"{self.folder}/_current.json"

    @property
    def label(self) -> Label:
        """The latest commit label, which lets a retried job detect that its change is already committed."""
        return self._current()["label"]

    def bucket(self) -> Column:
        """Return an expression for a row's bucket ID."""
        num_buckets = self._current()["buckets"]
        return (
            pmod(xxhash64(*self._bucket_keys), lit(num_buckets))
            if num_buckets > 1
            else lit(0)
        )

    def parts(self) -> list[Part]:
        """Return the parts listed in the current manifest."""
        return [Part(*part) for part in self._current()["parts"]]

    def read(
        self, since: date | None = None, days: DaySelection | None = None
    ) -> DataFrame:
        """Read the current version, optionally pruned to days on or after ``since`` or to specific ``days``."""
        return self._read(list(filter(self._selection(since, days), self.parts())))

    def replace(
        self,
        rows: DataFrame,
        label: Label = None,
        since: date | None = None,
        days: DaySelection | None = None,
    ) -> None:
        """Overwrite the data that :meth:`read` returns for the same arguments with ``rows``."""
        is_selected = self._selection(since, days)
        new_parts = self._write(rows, compact=True)
        if not all(map(is_selected, new_parts)):
            raise ValueError(
                f"a change limited to {since or 'some days'} holds rows of earlier days or of other ones"
            )
        self._commit(
            [part for part in self.parts() if not is_selected(part)] + new_parts, label
        )

    def append(self, rows: DataFrame, label: Label = None) -> None:
        """Append rows and compact any tiers that become full."""
        parts = self.parts() + self._write(rows, compact=False)
        while to_compact := _select_parts_to_compact(parts):
            compacted = self._write(
                self._read(to_compact), compact=True, tier=to_compact[0].tier + 1
            )
            parts = sorted(set(parts) - set(to_compact)) + compacted
        self._commit(parts, label)

    def superseded(self) -> list[str]:
        """List unreferenced directories. Deletion is left to a retention job, as readers may still be using them."""
        active_versions = {part.path.partition("/")[0] for part in self.parts()}
        return [
            entry.path
            for entry in self._files.entries(self.folder)
            if entry.name not in active_versions
        ]

    def _read(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.folder}/{part.path}" for part in parts))

    def _write(self, rows: DataFrame, compact: bool, tier: int = 0) -> list[Part]:
        version = f"version-{uuid4().hex}"
        path = f"{self.folder}/{version}"
        rows = rows.select(self.schema.names)
        if self.time_column is None:
            parquet_writer(rows.hint("rebalance") if tier else rows).save(path)
            return [Part(version, tier=tier)]
        partition_values = (
            utc_date(self.time_column),
            utc_date(self.end_column),
            self.bucket(),
        )
        keyed_df = rows.withColumn("days", concat_ws("_", *partition_values))
        parquet_writer(
            keyed_df.hint("rebalance", "days") if compact else keyed_df
        ).partitionBy("days").save(path)
        partitions = {
            entry.name: entry.name.removeprefix("days=").split("_")
            for entry in self._files.entries(path)
        }
        return [
            Part(f"{version}/{name}", *days, tier=tier, bucket=int(bucket))
            for name, (*days, bucket) in partitions.items()
        ]

    def _commit(self, parts: list[Part], label: Label) -> None:
        manifest = self._current()
        updates = {
            "label": manifest["label"] if label is None else label,
            "parts": parts,
        }
        self._files.write_text(self._pointer, json.dumps(manifest | updates))

    def _selection(
        self, since: date | None, days: DaySelection | None
    ) -> Callable[[Part], bool]:
        if self.time_column is None and (since, days) != (None, None):
            raise ValueError(
                "only a table with a time column can be read or changed by day"
            )
        if days is None:
            return lambda part: part.last_day >= (since or date.min).isoformat()
        buckets_by_day = {
            day.isoformat(): days[day] if isinstance(days, Mapping) else None
            for day in days
        }
        return lambda part: any(
            part.first_day <= day <= part.last_day
            and (buckets is None or part.bucket in buckets)
            for day, buckets in buckets_by_day.items()
        )

    def _current(self) -> dict:
        text = self._files.read_text(self._pointer)
        defaults = {"label": None, "buckets": 1, "parts": []}
        return defaults | (
            json.loads(text) if text else {"buckets": self._first_buckets}
        )


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    """Find the lowest tier that is full in any partition, and return its parts from all partitions where it is full."""
    groups = defaultdict(list)
    for part in parts:
        groups[part._replace(path="")].append(part)
    candidates = [
        part
        for group in groups.values()
        if len(group) >= PARTS_PER_TIER
        for part in group
    ]
    lowest_tier = min((part.tier for part in candidates), default=0)
    return [part for part in candidates if part.tier == lowest_tier]
