"""Object type classification from object names, file names and type strings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper, when

from nearpass.functions.text import normalize_code

SATELLITE = "SATELLITE"
DEBRIS = "DEBRIS"
ROCKET_BODY = "ROCKET_BODY"
UNKNOWN = "UNKNOWN"

# Substrings matched against the uppercased object name to infer its type. The first match wins.
NAME_MARKERS = {
    DEBRIS: ("DEB",),
    ROCKET_BODY: ("R/B", "ROCKET"),
    SATELLITE: ("SAT", "COM", "NOAA", "ISS", "HUBBLE"),
}


def type_from_name(name: Column | str, fallback: Column | None = None) -> Column:
    """Infer the object type from its name, defaulting to ``fallback`` if provided and UNKNOWN otherwise."""
    upper_name = upper(name)
    matches = (
        when(reduce(or_, map(upper_name.contains, markers)), object_type)
        for object_type, markers in NAME_MARKERS.items()
    )
    return coalesce(*matches, lit(UNKNOWN) if fallback is None else fallback)


def type_from_file(file_name: Column) -> Column:
    """Infer the expected object type from a TLE file name."""
    return (
        when(file_name.startswith("active"), SATELLITE)
        .when(file_name.endswith("_debris.tle"), DEBRIS)
        .otherwise(UNKNOWN)
    )


def is_debris(type_col: str = "object_type") -> Column:
    """Check that the type is non-null and indicates debris. The match is case-sensitive."""
    return coalesce(col(type_col).contains("DEB"), lit(False))


def is_screened(type_col: str = "object_type") -> Column:
    """Check that the type is non-null and not debris. Screening covers pairs with at least one such object."""
    return coalesce(~col(type_col).contains("DEB"), lit(False))


def normalize_type(type_col: Column | str) -> Column:
    """Trim and uppercase the object type, replacing null with UNKNOWN."""
    return coalesce(normalize_code(type_col), lit(UNKNOWN))
