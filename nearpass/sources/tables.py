"""The standard tables, each stored as ``<name>.parquet`` in a common directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from nearpass import schemas

TABLES = {
    "tle_lines": schemas.ELEMENT_LINES,
    "tle_catalog": schemas.CATALOG,
    "catalog_archive": schemas.with_run_date_field(schemas.CATALOG),
    "state_vectors": schemas.RAW_STATES,
    "object_registry": schemas.REGISTRY,
    "approach_hits": schemas.HIT_FEED,
    "conjunction_archive": schemas.with_run_date_field(schemas.EVENTS),
    "event_exports": schemas.EVENT_EXPORTS,
    "saved_views": schemas.SAVED_VIEWS,
    "run_log": schemas.RUN_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
