"""Write Parquet with row count validation, and group Parquet files by schema."""

import hashlib
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from nearpass.errors import IncompleteOutputError
from nearpass.schemas import STATE_VALUES
from nearpass.sources.scratch import observe_metrics

_STATES_CODEC = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Spark's default V1 Parquet reader iterates over every row to count them. The V2 reader sums the footer row counts.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer with dictionary encoding disabled for doubles, as measurements rarely repeat.

    State vectors are almost entirely doubles, which Snappy cannot compress, so they are written with Zstandard.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    codec_options = _STATES_CODEC if set(STATE_VALUES) <= set(rows.columns) else {}
    return (
        rows.write.format("parquet")
        .mode("overwrite")
        .options(**encoding_options, **codec_options)
    )


def overwrite_and_verify(
    rows: DataFrame, path: str, **metrics: Column
) -> dict[str, Any]:
    """Overwrite the table at ``path`` and verify its row count. Return the count as ``rows``, plus any ``metrics``.

    Metrics are computed during the write, and verification reads only the file footers.
    """
    observed_df, observation = observe_metrics(rows, rows=count("*"), **metrics)
    parquet_writer(observed_df).save(path)
    metric_values = observation.get
    check_row_count(
        path,
        metric_values["rows"],
        stored_row_count(rows.sparkSession, path, rows.schema),
    )
    return metric_values


def stored_row_count(spark: SparkSession, path: str, schema: StructType) -> int:
    """Count the rows in a stored table, reading only each file's footer.

    Uses a separate session so that the reader settings do not affect other reads.
    """
    storage_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if not name.startswith("spark.")
    }
    session = spark.newSession()
    for name, value in (storage_conf | _COUNT_FROM_FOOTERS).items():
        session.conf.set(name, value)
    return session.read.schema(schema).parquet(path).count()


def check_row_count(path: str, expected: int, found: int) -> None:
    """Raise ``IncompleteOutputError`` if a stored table's row count differs from the expected count."""
    if found != expected:
        raise IncompleteOutputError(f"{path} holds {found} rows instead of {expected}")


def group_files_by_schema(spark: SparkSession, uris: list[str]) -> list[list[str]]:
    """Group files by schema in a single Spark job that reads only their footers.

    A file that is corrupt, or on a file system that Arrow cannot access, gets its own group.
    """

    def fingerprint(uri: str) -> str:
        try:
            fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            footer = pq.read_metadata(path, filesystem=fs)
        except (OSError, pa.ArrowException):
            return uri
        # Skip the first line of the schema string, which contains the object's memory address.
        parquet_schema = str(footer.schema).partition("\n")[2].encode()
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata", b""
        )
        return hashlib.sha256(parquet_schema + spark_schema).hexdigest()

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(fingerprint, batch["uri"].to_pylist()), pa.string()),
            )

    uris_df = spark.createDataFrame(pa.table({"uri": uris}))
    fingerprints = uris_df.mapInArrow(
        add_fingerprints, "uri string, layout string"
    ).toArrow()
    return (
        fingerprints.group_by("layout")
        .aggregate([("uri", "list")])["uri_list"]
        .to_pylist()
    )
