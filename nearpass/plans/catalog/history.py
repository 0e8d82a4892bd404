"""Catalog history: a master table of the latest element sets, SCD Type 2 history, and daily diffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from nearpass.operators.calendar import days_in, next_among
from nearpass.operators.rows import named, explode_variants
from nearpass.plans.catalog.element_sets import decoded, newest_first
from nearpass.schemas import CATALOG, DATE, TIMESTAMP, schema
from nearpass.sources.parquet import overwrite_and_verify
from nearpass.sources.scratch import new_scratch_path
from nearpass.sources.tables import read_table
from nearpass.sources.versioned import VersionedTable

MASTER = StructType(
    [
        *CATALOG,
        *schema(epoch=TIMESTAMP, source_date=DATE, first_seen=DATE, last_seen=DATE),
    ]
)


class MasterCatalog:
    """A stored table of each object's latest element set. Objects removed from the daily catalogs are retained.

    Merges use only min and max aggregates, so they are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, MASTER)

    def merge(self, catalog: DataFrame) -> None:
        """Upsert catalog rows by ``satnum``. The input must have a ``run_date`` column."""
        day = col("run_date")
        updates = decoded(catalog).withColumns(
            {"source_date": day, "first_seen": day, "last_seen": day}
        )
        value_cols = ["line1", "line2", "name", "object_type", "epoch", "source_date"]
        sort_key = struct(
            newest_first("epoch"),
            (-unix_date("source_date")).alias("latest_day"),
            *value_cols,
        )
        merged = (
            self.read()
            .unionByName(updates.select(MASTER.names))
            .groupBy("satnum")
            .agg(
                *named(
                    best=F.min(sort_key),
                    first_seen=F.min("first_seen"),
                    last_seen=F.max("last_seen"),
                )
            )
        )
        self._table.replace(merged.select("*", "best.*"))

    def read(self) -> DataFrame:
        return self._table.read()


def build_scd2_history(catalogs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an object's name and type were unchanged.

    The window input has one row per object and day, so each partition's size is bounded by the number of days.
    """
    daily = catalogs.groupBy("satnum", "run_date").agg(
        F.min(struct("name", "object_type")).alias("listed")
    )
    window = Window.partitionBy("satnum").orderBy("run_date")
    changes = daily.withColumn(
        "changed", ~col("listed").eqNullSafe(lag("listed").over(window))
    )
    versions = (
        changes.withColumn("version_no", count_if("changed").over(window).cast("int"))
        .groupBy("satnum", "version_no", "listed.name", "listed.object_type")
        .agg(*named(valid_from=F.min("run_date"), days_listed=count("*")))
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("satnum").orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        "satnum",
        "version_no",
        "name",
        "object_type",
        "valid_from",
        valid_to,
        "days_listed",
    )


def write_history(catalogs: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the history table and read it back."""
    versions = build_scd2_history(catalogs)
    overwrite_and_verify(versions, output_path)
    return catalogs.sparkSession.read.schema(versions.schema).parquet(output_path)


def diff_daily_catalogs(catalogs: DataFrame) -> DataFrame:
    """Return, per day, the objects added, removed or with changed element sets since the previous catalog."""
    days = days_in(catalogs, "run_date")
    day = col("run_date")
    # Emit each row as "after" for its own day and as "before" for the next to avoid a self-join.
    diff_sides = explode_variants(
        {"day": day, "is_after": lit(True)},
        {"day": next_among(days, day), "is_after": lit(False)},
    )
    sets = (
        catalogs.select("satnum", "line1", "line2", diff_sides)
        .filter(col("day").isin(days[1:]))
        .groupBy(col("day").alias("run_date"), "satnum", "line1", "line2")
        .agg(*named(before=bool_or(~col("is_after")), after=bool_or("is_after")))
    )
    objects = sets.groupBy("run_date", "satnum").agg(
        *named(
            sets_before=count_if("before"),
            sets_after=count_if("after"),
            changed=bool_or(col("before") != col("after")),
        )
    )
    change = (
        when(col("sets_before") == 0, "added")
        .when(col("sets_after") == 0, "removed")
        .otherwise("updated")
    )
    return objects.filter("changed").select(
        "run_date",
        "satnum",
        *named(prev_run_date=next_among(days[::-1], day), change_type=change),
        "sets_before",
        "sets_after",
    )


def catalog_upsert(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert each archived day into the master table at ``store_path`` (default: a new table) and return it."""
    archive = read_table(spark, tables_dir, "catalog_archive")
    master = MasterCatalog(
        spark, store_path or new_scratch_path(spark, "master-catalog")
    )
    for day in days_in(archive, "run_date"):
        master.merge(archive.filter(col("run_date") == day))
    return master.read()


def catalog_history(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each object's name and type."""
    archive = read_table(spark, tables_dir, "catalog_archive")
    return write_history(
        archive, store_path or new_scratch_path(spark, "catalog-history")
    )


def catalog_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the objects added, removed or updated between consecutive archived catalogs."""
    return diff_daily_catalogs(read_table(spark, tables_dir, "catalog_archive"))
