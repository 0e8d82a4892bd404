"""Test helper for measuring a job's shuffle write size."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from glob import glob
from threading import Event
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run ``action`` and return its result and the total size of new shuffle files. Requires a local session."""
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )
    file_sizes, finished = {}, Event()

    def record_file_sizes() -> None:
        for path in (
            path
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = os.path.getsize(path)

    # Poll during the run because Spark may delete shuffle files as soon as it no longer needs them.
    def poll_shuffle_files() -> None:
        while not finished.wait(0.2):
            record_file_sizes()

    record_file_sizes()
    preexisting_paths = set(file_sizes)
    with ThreadPoolExecutor(1) as pool:
        pool.submit(poll_shuffle_files)
        try:
            result = action()
        finally:
            finished.set()
    record_file_sizes()
    return result, sum(
        size for path, size in file_sizes.items() if path not in preexisting_paths
    )
