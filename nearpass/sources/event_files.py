"""Read event lists from Parquet files or from CSV files with per-file headers.

Spark's CSV reader applies one header to all files in a read. These files have different columns, so they are
read as text and each record is parsed using its own file's header. Multiline records are not supported; lines
with an unterminated quote, e.g. when a name contains a line break, are counted so that they can be reported.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from nearpass.errors import MissingColumnsError, NoInputError
from nearpass.functions.text import parse_integer, parse_number, percent_decode, trimmed
from nearpass.functions.times import parse_instant
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import with_pushdown_barrier, named
from nearpass.schemas import DOUBLE, EVENTS, LONG, STRING, TIMESTAMP, schema
from nearpass.sources.csv_dialect import ENDS_INSIDE_QUOTES
from nearpass.sources.filesystem import HadoopFileSystem, literal_path
from nearpass.sources.parquet import group_files_by_schema
from nearpass.sources.scratch import checkpoint
from nearpass.sources.tables import empty_table

log = logging.getLogger(__name__)

# The two object numbers are optional because browsing does not need them.
REQUIRED_COLUMNS = tuple(sorted(set(EVENTS.names) - {"obj1", "obj2"}))

_FILE_EVENTS = StructType([*schema(file_name=STRING), *EVENTS])
_REJECTED = schema(file_name=STRING, missing_columns=STRING)
_MALFORMED = schema(file_name=STRING, records=LONG)

# Matches one field and its trailing comma. The field is either quoted (inner quotes doubled) or unquoted.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class EventFiles:
    """The result of reading event files. ``events`` holds the typed records with their ``file_name``.

    Per file, ``rejected`` lists the ``missing_columns`` and ``broken`` counts ``records`` with an unterminated quote.
    """

    events: DataFrame
    rejected: DataFrame
    broken: DataFrame

    def union(self, other: "EventFiles") -> "EventFiles":
        return EventFiles(
            **{
                name: df.unionByName(vars(other)[name])
                for name, df in vars(self).items()
            }
        )


def read_event_files(spark: SparkSession, path: str) -> EventFiles:
    """Read a CSV file, a Parquet file or a directory of such files. Unparseable values become null."""
    fs = HadoopFileSystem(spark)
    input_files = _read_text(spark, path, "*").inputFiles() if fs.exists(path) else []
    csv_files = [name for name in input_files if name.lower().endswith(".csv")]
    # A single non-CSV file is treated as Parquet regardless of its extension.
    use_extension = csv_files or fs.is_folder(path)
    parquet_files = (
        [name for name in input_files if name.endswith(".parquet")]
        if use_extension
        else input_files
    )
    results = [_read_csv(spark, path, csv_files)] if csv_files else []
    results += _read_parquet(spark, parquet_files) if parquet_files else []
    if not results:
        raise NoInputError(f"there are no CSV or Parquet files at {path}")
    return reduce(EventFiles.union, results)


def conform_events(events: DataFrame) -> DataFrame:
    """Validate required columns, add missing object number columns as null and cast to the event schema."""
    dtypes = dict(events.dtypes)
    if missing := set(REQUIRED_COLUMNS) - dtypes.keys():
        raise MissingColumnsError(missing)

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in dtypes:
            return lit(None).cast(target_type)
        # Parsing from a string treats naive timestamps as UTC, regardless of the session time zone.
        if dtypes[name] in ("string", "timestamp_ntz"):
            return _parse_field(col(name).cast("string"), target_type)
        return col(name).try_cast(target_type)

    mismatched_fields = (
        field
        for field in EVENTS
        if dtypes.get(field.name) != field.dataType.simpleString()
    )
    casts = {
        field.name: cast_column(field.name, field.dataType)
        for field in mismatched_fields
    }
    return with_pushdown_barrier(events, **casts) if casts else events


def missing_columns(header: Column) -> Column:
    """Return the required columns missing from a header array as a sorted, comma-separated string."""
    return array_join(
        array_except(lit(list(REQUIRED_COLUMNS)), coalesce(header, array())), ","
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote_field
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def field_indices(header: Column) -> dict[str, Column]:
    """Return each event column's index in a header array, keyed by ``<name>_place``; negative if missing."""
    return {
        f"{name}_place": (array_position(header, name) - 1).cast("int")
        for name in EVENTS.names
    }


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the typed event columns to rows that have a CSV ``line`` and the columns from :func:`field_indices`."""
    raw_values = {
        field.name: nullif(get("fields", f"{field.name}_place"), lit(""))
        for field in EVENTS
    }
    return conform_events(
        lines.withColumn("fields", split_fields(col("line"))).withColumns(raw_values)
    )


def _parse_field(text: Column, target_type: DataType) -> Column:
    if target_type == STRING:
        return text
    if target_type == TIMESTAMP:
        return parse_instant(text)
    return (
        parse_number(text)
        if target_type == DOUBLE
        else parse_integer(text, target_type.simpleString())
    )


def _read_text(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _file_name(path: Column) -> Column:
    return percent_decode(substring_index(path, "/", -1))


def _read_csv(spark: SparkSession, path: str, input_files: list[str]) -> EventFiles:
    source = {
        "path": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
    }
    lines = checkpoint(
        _read_text(spark, path, "*.[cC][sS][vV]")
        .filter(trimmed("value") != "")
        .select(
            *named(
                **source,
                position=monotonically_increasing_id(),
                line=regexp_replace("value", r"\r\z", ""),
            )
        )
    )
    order = struct("split", "position")
    is_malformed = col("line").contains('"') & col("line").rlike(ENDS_INSIDE_QUOTES)
    aggs = named(
        top=min_by("position", order),
        header=min_by("line", order),
        records=count_if(is_malformed),
    )
    files = lines.groupBy("path").agg(*aggs)
    files = files.withColumn("header", split_fields(col("header")))
    file_info = {
        "file_name": _file_name(col("path")),
        "missing_columns": missing_columns(col("header")),
    }
    headers = prepare_lookup(
        files.select(
            "path",
            "top",
            "records",
            *named(**file_info, **field_indices(col("header"))),
        )
    )

    records = lines.join(headers.filter(col("missing_columns") == ""), "path").filter(
        col("position") != col("top")
    )
    # Empty files have no header row, so they appear only in the file listing.
    all_files = _file_names(spark, input_files).join(headers, "file_name", "left")
    rejected = all_files.fillna({"missing_columns": ",".join(REQUIRED_COLUMNS)}).filter(
        col("missing_columns") != ""
    )
    malformed = headers.filter(col("records") > 0).select(_MALFORMED.names)
    return EventFiles(
        parse_records(records).select(_FILE_EVENTS.names),
        rejected.select(_REJECTED.names),
        malformed,
    )


def _read_parquet(spark: SparkSession, input_files: list[str]) -> Iterator[EventFiles]:
    """Read the files with one scan per distinct schema. Unreadable files are treated as having no columns."""

    def read_schema(path: str) -> StructType:
        try:
            return (
                spark.read.option("ignoreCorruptFiles", "true")
                .parquet(_uri_to_read_path(path))
                .schema
            )
        except AnalysisException as error:
            log.warning("cannot read %s: %s", path, error.getMessage())
            return StructType()

    by_schema = defaultdict(list)
    groups = group_files_by_schema(spark, input_files)
    empty_malformed = empty_table(spark, _MALFORMED)
    with ThreadPoolExecutor() as pool:
        for paths, file_schema in zip(
            groups, pool.map(read_schema, (paths[0] for paths in groups)), strict=True
        ):
            by_schema[file_schema] += paths

    for file_schema, paths in by_schema.items():
        if missing := ",".join(
            name for name in REQUIRED_COLUMNS if name not in file_schema.names
        ):
            rejected = _file_names(spark, paths).withColumn(
                "missing_columns", lit(missing)
            )
            yield EventFiles(
                empty_table(spark, _FILE_EVENTS), rejected, empty_malformed
            )
        else:
            raw_df = spark.read.schema(file_schema).parquet(
                *map(_uri_to_read_path, paths)
            )
            events = conform_events(
                raw_df.withColumn("file_name", _file_name(col("_metadata.file_path")))
            )
            yield EventFiles(
                events.select(_FILE_EVENTS.names),
                empty_table(spark, _REJECTED),
                empty_malformed,
            )


def _uri_to_read_path(uri: str) -> str:
    return literal_path(unquote(uri))


def _file_names(spark: SparkSession, paths: list[str]) -> DataFrame:
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    return paths_df.select(_file_name(col("path")).alias("file_name")).distinct()
