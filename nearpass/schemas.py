"""Explicit schemas for the stored tables, to avoid schema inference on read."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()

POSITION = ("x_km", "y_km", "z_km")
VELOCITY = ("vx_km_s", "vy_km_s", "vz_km_s")
STATE_VALUES = POSITION + VELOCITY


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_run_date_field(columns: StructType) -> StructType:
    """Return the schema with a ``run_date`` field prepended."""
    return StructType([StructField("run_date", DATE), *columns])


ELEMENT_LINES = schema(run_date=DATE, file_name=STRING, line_no=LONG, line_text=STRING)

CATALOG = schema(
    satnum=LONG, name=STRING, object_type=STRING, line1=STRING, line2=STRING
)

STATES = schema(
    satnum=LONG,
    name=STRING,
    object_type=STRING,
    state_time=TIMESTAMP,
    **dict.fromkeys(STATE_VALUES, DOUBLE)
)

# Unvalidated model output, where state_time is still a string.
RAW_STATES = schema(
    satnum=LONG,
    name=STRING,
    object_type=STRING,
    state_time=STRING,
    **dict.fromkeys(STATE_VALUES, DOUBLE)
)

REGISTRY = schema(
    norad_cat_id=LONG,
    object_name=STRING,
    object_id=STRING,
    object_type=STRING,
    ops_status_code=STRING,
    owner=STRING,
    launch_date=DATE,
    decay_date=DATE,
    rcs=DOUBLE,
)

HIT_FEED = schema(
    sat1=LONG,
    sat2=LONG,
    hit_time=TIMESTAMP,
    distance_km=DOUBLE,
    rel_velocity_km_s=DOUBLE,
    sat1_object_type=STRING,
    sat2_object_type=STRING,
    received_at=TIMESTAMP,
)

EVENTS = schema(
    obj1=LONG,
    obj1_name=STRING,
    obj1_type=STRING,
    obj2=LONG,
    obj2_name=STRING,
    obj2_type=STRING,
    closest_approach_time=TIMESTAMP,
    min_distance_km=DOUBLE,
    max_relative_velocity_km_s=DOUBLE,
    severity_rank=INT,
    obj1_country=STRING,
    obj2_country=STRING,
)

EVENT_EXPORTS = schema(file_name=STRING, csv_text=STRING)

SAVED_VIEWS = schema(
    view_id=LONG,
    object_types=ArrayType(STRING),
    search_text=STRING,
    start_date=DATE,
    end_date=DATE,
    max_distance_km=DOUBLE,
    max_speed_km_s=DOUBLE,
    max_rank=INT,
    countries=ArrayType(STRING),
    top_n=INT,
)

RUN_LOG = schema(
    run_date=DATE, attempt=INT, stage=STRING, started_at=TIMESTAMP, exit_code=INT
)
