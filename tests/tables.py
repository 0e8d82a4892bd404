"""Builders for small test datasets. All objects, owners and orbits are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearpass.schemas import STATE_VALUES
from nearpass.sources.tables import TABLES

DAY = date(2026, 1, 1)
START = datetime(2026, 1, 1, tzinfo=UTC)

_NULLABLE_COLUMNS = {
    "state_vectors": ["name", "object_type", "state_time", *STATE_VALUES],
    "object_registry": TABLES["object_registry"].names,
    "approach_hits": ["sat1_object_type", "sat2_object_type"],
    "conjunction_archive": TABLES["conjunction_archive"].names[1:],
}
_TABLES_ALLOWING_DUPLICATES = [*_NULLABLE_COLUMNS, "tle_catalog", "catalog_archive"]
_OBJECT_NUMBER_COLUMNS = {"satnum", "norad_cat_id", "sat1", "sat2", "obj1", "obj2"}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    tuples = (
        tuple(row.values()) for row in records(rows.select(*columns or rows.columns))
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **rows: Iterable[dict | Sequence]) -> str:
    """Write all standard tables as Parquet, leaving each empty unless rows are provided for it."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_dirty_tables(source_dir: Path, folder: Path) -> str:
    """Copy tables, injecting nulls, NaNs, wrong object IDs and skew (one row repeated to a third of the table)."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in TABLES
    }
    for name in _TABLES_ALLOWING_DUPLICATES:
        rows = tables[name]
        hot_row = dict(rows[len(rows) // 2])
        id_columns = sorted(_OBJECT_NUMBER_COLUMNS & rows[0].keys())
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 5)]
        for row in rows:
            for column, value in row.items():
                random_draw = rng.random()
                if random_draw < 0.02 and column in _NULLABLE_COLUMNS.get(name, []):
                    row[column] = None
                elif random_draw < 0.03 and isinstance(value, float):
                    row[column] = rng.choice([math.nan, math.inf, -math.inf])
                elif random_draw < 0.08 and column in id_columns:
                    row[column] = rng.choice(rows)[rng.choice(id_columns)]
        rows += [hot_row] * (len(rows) // 2)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def with_checksum(line: str) -> str:
    return line[:68] + str(
        sum(int(char) if char.isdigit() else char == "-" for char in line[:68]) % 10
    )


def make_element_lines(
    satnum: int | str,
    epoch: str = "26001.00000000",
    inclination: float = 51.6,
    node: float = 0.0,
    eccentricity: float = 0.0,
    perigee: float = 0.0,
    anomaly: float = 0.0,
    mean_motion: float = 15.0,
    drag: str = " 00000+0",
) -> tuple[str, str]:
    """Build both lines of a two-line element set (TLE)."""
    satnum = f"{satnum:05d}" if isinstance(satnum, int) else satnum
    line1 = f"1 {satnum}U 26001A   {epoch}  .00000000  00000+0 {drag} 0  999"
    orbit_fields = (
        f"{inclination:8.4f} {node:8.4f} {round(eccentricity * 1e7):07d} {perigee:8.4f}"
    )
    return with_checksum(line1), with_checksum(
        f"2 {satnum} {orbit_fields} {anomaly:8.4f} {mean_motion:11.8f}    1"
    )


def make_scattered_orbits(count: int) -> list[dict]:
    """Generate elements for low Earth orbits in random planes, so conjunctions are rare."""
    rng = random.Random(17)
    ranges = {"inclination": (20, 100), "node": (0, 359), "anomaly": (0, 359)}
    ranges["mean_motion"] = 13, 15.5
    return [
        {name: rng.uniform(*bounds) for name, bounds in ranges.items()}
        for _ in range(count)
    ]


def catalog_row(
    satnum: int,
    name: str = "SAT",
    object_type: str = "SATELLITE",
    run_date: date = DAY,
    **elements,
) -> dict:
    line1, line2 = make_element_lines(satnum, **elements)
    return {
        "run_date": run_date,
        "satnum": satnum,
        "name": name,
        "object_type": object_type,
        "line1": line1,
        "line2": line2,
    }


def state(
    satnum: int,
    seconds: float,
    position: Sequence[float],
    velocity: Sequence[float] = (0, 0, 0),
    object_type: str | None = "SATELLITE",
) -> dict:
    values = dict(zip(STATE_VALUES, map(float, [*position, *velocity]), strict=True))
    return {
        "satnum": satnum,
        "name": f"OBJECT {satnum}",
        "object_type": object_type,
        "state_time": at(seconds),
        **values,
    }


def to_raw_states(states: Iterable[dict]) -> list[dict]:
    """Return the states with ``state_time`` formatted as an ISO 8601 string."""
    return [row | {"state_time": row["state_time"].isoformat()} for row in states]


def make_hit(
    sat1: int,
    sat2: int,
    seconds: float,
    km: float = 1.0,
    speed: float = 7.0,
    received: float | None = None,
) -> dict:
    timestamps = {
        "hit_time": at(seconds),
        "received_at": at(seconds if received is None else received),
    }
    return {
        "sat1": sat1,
        "sat2": sat2,
        "distance_km": km,
        "rel_velocity_km_s": speed,
        **timestamps,
    }


def event(
    obj1: int | None,
    obj2: int | None,
    seconds: float = 0,
    km: float = 1.0,
    speed: float = 7.0,
    **other,
) -> dict:
    object_fields = {
        f"obj{index}{suffix}": value
        for index, satnum in ((1, obj1), (2, obj2))
        for suffix, value in (
            ("", satnum),
            ("_name", f"OBJECT {satnum}"),
            ("_type", "SATELLITE"),
            ("_country", "AA"),
        )
    }
    metrics = {
        "closest_approach_time": at(seconds),
        "min_distance_km": km,
        "max_relative_velocity_km_s": speed,
    }
    return {"run_date": DAY, "severity_rank": 1, **object_fields, **metrics, **other}


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_crossing_orbits(base_dir: Path, offset: int) -> None:
    """Write one day's TLE file and an owners CSV for two satellites with a conjunction at midnight."""
    epoch = f"26{offset + 1:03d}.00000000"
    lines = [
        "SAT A",
        *make_element_lines(1, epoch, inclination=10),
        "SAT B",
        *make_element_lines(2, epoch, inclination=80, anomaly=0.01),
    ]
    write_lines(base_dir / "raw" / day(offset).isoformat() / "active.tle", lines)
    write_lines(base_dir / "owners.csv", ["NORAD_CAT_ID,OWNER", "1,AA", "2,BB"])
