"""Read state vector tables."""

from pyspark.sql import DataFrame, SparkSession

from nearpass.errors import MissingColumnsError
from nearpass.schemas import RAW_STATES, STATES, TIMESTAMP


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read states with their declared schema. The time may be a timestamp or string, and may be named ``timestamp``."""
    df = spark.read.parquet(path)
    if "state_time" not in df.columns:
        df = df.withColumnRenamed("timestamp", "state_time")
    if missing := set(STATES.names) - set(df.columns):
        raise MissingColumnsError(missing)
    return df.to(
        STATES if df.schema["state_time"].dataType == TIMESTAMP else RAW_STATES
    )
