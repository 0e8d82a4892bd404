"""Load and audit submitted event files, and export per-owner reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    format_string,
    get,
    lit,
    size,
    split,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from nearpass.functions.text import trimmed
from nearpass.functions.vectors import is_finite
from nearpass.operators.rows import with_pushdown_barrier, named, explode_variants
from nearpass.plans.browse.cleaning import DISTANCE, SIDES, SPEED, TIME, clean_events
from nearpass.schemas import EVENTS, STRING, with_run_date_field, schema
from nearpass.sources.csv_dialect import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from nearpass.sources.event_files import (
    field_indices,
    missing_columns,
    parse_records,
    read_event_files,
    split_fields,
)
from nearpass.sources.scratch import new_scratch_path
from nearpass.sources.tables import read_table

log = logging.getLogger(__name__)

_MAX_WARNINGS = 1000
_REPORTS = StructType([*with_run_date_field(EVENTS), *schema(country=STRING)])


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """Load and clean events, with their ``file_name``, from a CSV file, a Parquet file or a directory of them.

    Files missing required columns are skipped with a warning. Warnings are also logged for files with records
    truncated by a line break or EOF inside a quoted field.
    """
    files = read_event_files(spark, path)
    rejected_msg = format_string(
        "rejected %s: it lacks the columns %s", "file_name", "missing_columns"
    )
    truncated_msg = format_string(
        "%s has %d records that break off inside quotes and may be lost",
        "file_name",
        "records",
    )
    warnings = files.rejected.select(rejected_msg.alias("text")).union(
        files.broken.select(truncated_msg)
    )
    warnings_to_log = warnings.orderBy("text").take(_MAX_WARNINGS)
    for warning in warnings_to_log:
        log.warning("%s", warning.text)
    if len(warnings_to_log) == _MAX_WARNINGS:
        log.warning(
            "there are %d such warnings in all; read_event_files gives them as tables",
            warnings.count(),
        )
    return clean_events(files.events)


def audit_exports(exports: DataFrame) -> DataFrame:
    """Validate each file's full ``csv_text``, returning acceptance status and record counts per ``file_name``."""
    lines = F.filter(split("csv_text", r"\r?\n|\r\z"), lambda line: trimmed(line) != "")
    files = with_pushdown_barrier(exports, lines=lines).withColumn(
        "header", split_fields(get("lines", 0))
    )
    records = files.withColumns(
        {
            "missing_columns": missing_columns(col("header")),
            **field_indices(col("header")),
        }
    )
    records = records.withColumn(
        "line", explode_outer(F.slice("lines", 2, size("lines")))
    )

    is_record = col("line").isNotNull()
    has_time = col(TIME).isNotNull()
    is_accepted = col("missing_columns") == ""
    has_finite_measures = coalesce(is_finite(DISTANCE, SPEED), lit(False))
    status_conditions = {
        "bad_time": is_record & ~has_time,
        "bad_number": has_time & ~has_finite_measures,
        "usable": has_time & has_finite_measures,
    }
    return (
        parse_records(records)
        .groupBy("file_name", is_accepted.alias("accepted"), "missing_columns")
        .agg(
            count_if(is_record).alias("record_count"),
            *(
                when(is_accepted, count_if(condition)).alias(name)
                for name, condition in status_conditions.items()
            ),
        )
    )


def write_owner_reports(events: DataFrame, reports_dir: str) -> None:
    """Overwrite all reports with one CSV partition per country, holding its objects' events and their run dates.

    Rebalancing gives a small owner a single file and splits a large owner's report across multiple tasks.
    """
    countries = array_remove(array_distinct(array("obj1_country", "obj2_country")), "")
    events_by_country = clean_events(events).withColumn("country", explode(countries))
    # URL-encode the country code so that partition directory names are always ASCII.
    reports = (
        events_by_country.withColumn("country", url_encode("country"))
        .select(_REPORTS.names)
        .hint("rebalance", "country")
    )
    writer = reports.write.mode("overwrite").options(
        partitionOverwriteMode="static", **CSV_WRITE_OPTIONS
    )
    writer.partitionBy("country").format("csv").save(reports_dir)


def read_owner_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read all owner reports and decode the ``country`` partition column."""
    records = spark.read.schema(_REPORTS).options(**CSV_READ_OPTIONS).csv(reports_dir)
    return records.withColumn("country", url_decode("country"))


def summarise_reports(reports: DataFrame) -> DataFrame:
    """Summarise each country's events, counting those involving another owner and its own distinct objects."""
    sides = explode_variants(
        *(
            {
                "is_first": lit(side == SIDES[0]),
                "own": when(col(f"{side}_country") == col("country"), col(side)),
            }
            for side in SIDES
        )
    )
    return (
        reports.select("*", sides)
        .groupBy("country")
        .agg(
            count_if("is_first").alias("event_count"),
            count_if(
                col("is_first") & (col("obj1_country") != col("obj2_country"))
            ).alias("foreign_events"),
            *named(
                objects=count_distinct("own"),
                min_distance_km=F.min(DISTANCE),
                first_time=F.min(TIME),
            ),
        )
    )


def event_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check submitted event files for the required columns and count their valid and invalid records."""
    return audit_exports(read_table(spark, tables_dir, "event_exports"))


def export_owner_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each owner's report across all runs, then read the reports back and summarise them."""
    reports_dir = output_dir or new_scratch_path(spark, "owner-reports")
    write_owner_reports(
        read_table(spark, tables_dir, "conjunction_archive"), reports_dir
    )
    return summarise_reports(read_owner_reports(spark, reports_dir))
