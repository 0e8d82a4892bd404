"""Maintain the latest element set for each object as element files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from nearpass.functions.elements import epoch
from nearpass.functions.times import day_start
from nearpass.operators.calendar import checkpoint_with_days
from nearpass.operators.framing import frame_blocks, records_of
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named
from nearpass.plans.catalog.element_sets import newest_first
from nearpass.plans.catalog.ingest import catalog_of
from nearpass.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from nearpass.sources.element_files import (
    FILE_KEYS,
    TEXT_OPTIONS,
    read_whole_files,
    whole_file_paths,
    with_origin,
)
from nearpass.sources.scratch import checkpoint
from nearpass.streaming.job import StreamJob

_ELEMENT_SETS_SCHEMA = schema(
    satnum=LONG,
    name=STRING,
    line1=STRING,
    line2=STRING,
    epoch=TIMESTAMP,
    record_count=LONG,
    last_seen=DATE,
    run_date=DATE,
)
_FILE_ELEMENT_SETS_SCHEMA = StructType(
    [*_ELEMENT_SETS_SCHEMA, *schema(file_name=STRING, run_start=TIMESTAMP)]
)


class LatestElementSets(StreamJob):
    """Ingests element files, in any order, from one directory per day.

    A batch may contain only some parts of a file, and a record may span two parts. The batch therefore only
    identifies which files to read, and all their available parts are loaded. Results are stored per file so
    that they can be replaced when a file is reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sets = self._table("sets", _ELEMENT_SETS_SCHEMA)
        self._by_file = self._table("files", _FILE_ELEMENT_SETS_SCHEMA, "run_start")

    def feed(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return with_origin(reader.format("text").options(**TEXT_OPTIONS).load(landing))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The per-file table is committed last, so retrying an incomplete batch sees the same processed files.
        if self._by_file.label == batch_id:
            return
        blocks = frame_blocks(
            read_whole_files(self.spark, whole_file_paths(batch)), FILE_KEYS
        )
        dated_files = (
            blocks.select(*FILE_KEYS)
            .distinct()
            .withColumn("run_start", day_start("run_date"))
        )
        files, days = checkpoint_with_days(dated_files, "run_start")
        derived_columns = {
            "epoch": epoch(),
            "record_count": lit(1),
            "last_seen": col("run_date"),
        }
        records = catalog_of(records_of(blocks, FILE_KEYS), "file_name").withColumns(
            derived_columns
        )
        updates = checkpoint(
            _merge_latest_element_sets(records, *FILE_KEYS).withColumn(
                "run_start", day_start("run_date")
            )
        )

        files = prepare_lookup(files)
        keys = list(FILE_KEYS)
        all_files_new = (
            self._by_file.read(days=days).join(files, keys, "left_semi").isEmpty()
        )
        if self._sets.label != batch_id:
            existing = (
                self._sets.read()
                if all_files_new
                else self._by_file.read().join(files, keys, "left_anti")
            )
            self._sets.replace(
                _merge_latest_element_sets(
                    existing.unionByName(updates, allowMissingColumns=True)
                ),
                batch_id,
            )
        if all_files_new:
            self._by_file.append(updates, batch_id)
        else:
            existing = self._by_file.read(days=days).join(files, keys, "left_anti")
            self._by_file.replace(existing.unionByName(updates), batch_id, days=days)

    def read(self) -> DataFrame:
        return self._sets.read().drop("run_date")


def _merge_latest_element_sets(element_sets: DataFrame, *keys: str) -> DataFrame:
    """Aggregate to one row per object and ``keys``, keeping the latest element set."""
    value_columns = [
        name
        for name in ("line1", "line2", "name", "epoch", "run_date")
        if name not in keys
    ]
    sort_key = struct(
        newest_first("epoch"),
        (-unix_date("run_date")).alias("latest_day"),
        *value_columns,
    )
    aggs = named(
        best=F.min(sort_key),
        record_count=F.sum("record_count"),
        last_seen=F.max("last_seen"),
    )
    merged = element_sets.groupBy("satnum", *keys).agg(*aggs)
    return merged.select("*", *(f"best.{name}" for name in value_columns)).drop("best")
