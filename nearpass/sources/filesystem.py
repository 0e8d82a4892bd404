"""Directory listing and control file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

import re
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Entry(NamedTuple):
    """A file or directory."""

    name: str
    path: str
    is_folder: bool


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._settings = sc._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def entries(self, folder: str) -> list[Entry]:
        """List a directory in name order, skipping entries Spark treats as hidden. Return [] if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        children = (
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )
        return sorted(
            Entry(name, f"{folder}/{name}", is_folder)
            for name, is_folder in children
            if name[0] not in "._"
        )

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small control file, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or replace a small control file by renaming a temp file, so readers never see a partial write."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings).rename(
            temp_path, hadoop_path, options
        )

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)
