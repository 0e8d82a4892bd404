"""Test helper for counting the input rows a job reads."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_read_counter(counter: Accumulator, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` unchanged, incrementing ``counter`` each time a row is read."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
