"""Build daily catalogs that fall back to earlier data when downloads fail.

An object missing from the catalog is not screened at all, which is worse than screening it with elements a
few days old. A missing, empty or truncated file is therefore replaced by its last known good copy.

::

    <store>/catalog/run_date=2026-01-05     the day's records, each with its file_name and source_date
    <store>/verdicts/run_date=2026-01-05    one validation result per file delivered on or before that day

An accepted delivery is stored in that day's catalog as the rows whose ``source_date`` equals ``run_date``.
Baselines are read from these rows rather than from the verdicts, so a crash between the two writes cannot leave
a baseline without its records.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    get,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from nearpass.operators.framing import frame_blocks, records_of
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import with_pushdown_barrier, named
from nearpass.plans.catalog.ingest import catalog_of
from nearpass.schemas import CATALOG, DATE, LONG, STRING, schema
from nearpass.sources.element_files import (
    FILE_KEYS,
    day_folders,
    file_names,
    read_element_lines,
)
from nearpass.sources.scratch import checkpoint, materialize_to_parquet
from nearpass.sources.snapshots import SnapshotStore
from nearpass.sources.tables import empty_table

log = logging.getLogger(__name__)

SOURCED_CATALOG = StructType([*CATALOG, *schema(file_name=STRING, source_date=DATE)])
VERDICTS = schema(file_name=STRING, verdict=STRING, objects=LONG, source_date=DATE)

_LISTING = pa.schema({"run_date": pa.date32(), "file_name": pa.string()})


@dataclass(frozen=True)
class OutageRules:
    """Thresholds for validating a file delivery against its baseline.

    The baseline is the file's most recent prior accepted delivery, if that is at most ``max_age_days`` old.
    A delivery with less than ``min_share`` of its baseline's distinct object count is treated as truncated.
    """

    max_age_days: int = 7
    min_share: float = 0.75

    def __post_init__(self):
        if self.max_age_days < 0 or not 0 <= self.min_share <= 1:
            raise ValueError(
                "max_age_days must not be negative, and min_share must be from 0 to 1"
            )


class FallbackCatalog:
    """Daily catalog snapshots and the validation results for their source files, stored under one directory."""

    def __init__(
        self, spark: SparkSession, store_path: str, rules: OutageRules = OutageRules()
    ):
        self.spark, self.rules = spark, rules
        self.catalog = SnapshotStore(spark, f"{store_path}/catalog", SOURCED_CATALOG)
        self.verdicts = SnapshotStore(spark, f"{store_path}/verdicts", VERDICTS)

    def run(self, input_dir: str, run_date: date | None = None) -> int:
        """Build the catalog for ``run_date`` (default: today in UTC) and return its row count."""
        run_date = run_date or datetime.now(UTC).date()
        return self.run_all(input_dir, [run_date])[run_date]

    def run_all(self, input_dir: str, run_dates: Iterable[date]) -> dict[date, int]:
        """Build the catalogs for several days in one pass and return the row count per day.

        Equivalent to running the days in chronological order. Only these days' partitions are overwritten, and
        later days do not affect them. A warning is logged for every file that is not accepted. A day with no
        accepted or fallback file gets an empty catalog.
        """
        if not (days := sorted(set(run_dates))):
            return {}
        folders = {
            day: folder
            for day, folder in day_folders(self.spark, input_dir).items()
            if day in days
        }
        records = self._delivered_records(folders).unionByName(self._kept_records(days))
        verdicts = checkpoint(
            _validate_deliveries(
                self._deliveries(folders, records, days), days, self.rules
            )
        )
        _log_outage_warnings(verdicts)

        sources = prepare_lookup(verdicts.select(*FILE_KEYS, "source_date").dropna())
        catalogs = records.withColumnRenamed("run_date", "source_date").join(
            sources, ["file_name", "source_date"]
        )
        row_counts = _overwrite_snapshots(self.catalog, catalogs, days)
        _overwrite_snapshots(self.verdicts, verdicts, days)
        return row_counts

    def report(self) -> DataFrame:
        """Return ``verdict``, delivered ``objects``, ``source_date`` and stored ``catalog_rows`` per day and file.

        The verdict is "missing", "empty" (including unreadable), "short" (truncated) or "accepted".
        """
        row_counts = (
            self.catalog.read_all()
            .groupBy(*FILE_KEYS)
            .agg(count("*").alias("catalog_rows"))
        )
        return (
            self.verdicts.read_all()
            .join(row_counts, list(FILE_KEYS), "left")
            .fillna({"catalog_rows": 0})
        )

    def _delivered_records(self, folders: dict[date, str]) -> DataFrame:
        blocks = frame_blocks(
            read_element_lines(self.spark, folders.values()), FILE_KEYS
        )
        return materialize_to_parquet(
            catalog_of(records_of(blocks, FILE_KEYS), "file_name")
        )[0]

    def _kept_records(self, days: list[date]) -> DataFrame:
        """Read other days' accepted records that may serve as a baseline. Older catalogs are not scanned."""
        day = col("run_date")
        lookback_start = days[0] - timedelta(self.rules.max_age_days)
        recent = self.catalog.read_all().filter(
            day.between(lookback_start, days[-1]) & ~day.isin(days)
        )
        return recent.filter(col("source_date") == day).drop("source_date")

    def _deliveries(
        self, folders: dict[date, str], records: DataFrame, days: list[date]
    ) -> DataFrame:
        """Count distinct ``objects`` per day and file. Listed or previously seen files without records get 0."""
        listing = [
            (day, name)
            for day, folder in folders.items()
            for name in file_names(self.spark, folder)
        ]
        listing_table = pa.Table.from_pylist(
            [dict(zip(FILE_KEYS, file)) for file in listing], _LISTING
        )
        known_files = (
            self.verdicts.read_all()
            .filter(~col("run_date").isin(days))
            .select(*FILE_KEYS)
        )
        files = (
            known_files.union(self.spark.createDataFrame(listing_table))
            if listing
            else known_files
        )
        combined = records.select(*FILE_KEYS, "satnum").unionByName(
            files, allowMissingColumns=True
        )
        return combined.groupBy(*FILE_KEYS).agg(
            count_distinct("satnum").alias("objects")
        )


def _validate_deliveries(
    deliveries: DataFrame, days: list[date], rules: OutageRules
) -> DataFrame:
    """Return each file's verdict for ``days``. Non-empty deliveries from other days were already accepted.

    Each verdict depends on the earlier ones, so a file's deliveries (at most one per day) are folded in date order.
    """

    def get_latest_accepted(accepted: Column, day: Column) -> Column:
        return array_max(
            F.filter(
                accepted,
                lambda x: datediff(day, x.run_date).between(0, rules.max_age_days),
            )
        )

    def append_if_valid(acc: Column, x: Column) -> Column:
        is_truncated = coalesce(
            x.objects / get_latest_accepted(acc, x.run_date).objects < rules.min_share,
            lit(False),
        )
        is_rejected = (x.objects == 0) | (is_truncated & x.run_date.isin(days))
        return when(is_rejected, acc).otherwise(array_append(acc, x))

    history = sort_array(collect_list(struct("run_date", "objects")))
    files = deliveries.groupBy("file_name").agg(
        *named(history=history, known_since=F.min("run_date"))
    )
    empty_array = array().cast("array<struct<run_date: date, objects: long>>")
    validated = with_pushdown_barrier(
        files, accepted=aggregate("history", empty_array, append_if_valid)
    )
    day = col("run_date")
    expected_files = validated.withColumn("run_date", explode(lit(days))).filter(
        day >= col("known_since")
    )

    object_count = get(F.filter("history", lambda x: x.run_date == day), 0).objects
    source_date = get_latest_accepted(col("accepted"), day).run_date
    verdict = (
        when(object_count.isNull(), "missing")
        .when(object_count == 0, "empty")
        .when(source_date < day, "short")
        .otherwise("accepted")
    )
    result_cols = named(
        verdict=verdict, objects=coalesce(object_count, lit(0)), source_date=source_date
    )
    return expected_files.select(*FILE_KEYS, *result_cols)


def _overwrite_snapshots(
    store: SnapshotStore, df: DataFrame, days: list[date]
) -> dict[date, int]:
    """Overwrite the snapshots for all ``days``, including days with no rows, and return the row count per day."""
    write_results = store.write_all(df, days)
    return {
        day: (
            write_results.get(day)
            or store.write(empty_table(store.spark, store.schema), day)
        ).rows
        for day in days
    }


def _log_outage_warnings(verdicts: DataFrame) -> None:
    for row in verdicts.filter(col("verdict") != "accepted").toLocalIterator():
        fallback_msg = (
            f"its copy of {row.source_date} stands in"
            if row.source_date
            else "no recent copy can stand in"
        )
        log.warning(
            "%s/%s is %s; %s", row.run_date, row.file_name, row.verdict, fallback_msg
        )
