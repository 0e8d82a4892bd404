"""3D vector arithmetic on Spark columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt, try_divide

from nearpass.schemas import POSITION, VELOCITY


def is_finite(*col_names: str) -> Column:
    """Check that no column is NaN or infinite. Nulls propagate, so filters also drop rows with a null value.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to the Parquet scan.
    """
    return reduce(
        and_, ((col(name) > -math.inf) & (col(name) < math.inf) for name in col_names)
    )


def component_names(prefix: str) -> tuple[str, str, str]:
    """Return the x, y and z column names for the vector with the given prefix."""
    return f"{prefix}_x", f"{prefix}_y", f"{prefix}_z"


@dataclass(frozen=True, eq=False)
class Vector:
    """A vector of three double columns. Operations use native arithmetic to stay within Spark codegen."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def of(cls, col_names: Iterable[str], qualifier: str | None = None) -> Vector:
        """Build a vector from three columns, optionally qualified by a struct name or join alias."""
        return cls(
            *(col(f"{qualifier}.{name}" if qualifier else name) for name in col_names)
        )

    def named(self, col_names: Iterable[str]) -> dict[str, Column]:
        """Map column names to components for use with ``withColumns``."""
        return dict(zip(col_names, self, strict=True))

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Vector) -> Vector:
        return Vector(self.x + other.x, self.y + other.y, self.z + other.z)

    def __sub__(self, other: Vector) -> Vector:
        return Vector(self.x - other.x, self.y - other.y, self.z - other.z)

    def __mul__(self, factor: Column | float) -> Vector:
        return Vector(self.x * factor, self.y * factor, self.z * factor)

    def __truediv__(self, divisor: Column) -> Vector:
        """Divide each component by ``divisor``. Division by zero produces null components."""
        return Vector(*(try_divide(component, divisor) for component in self))

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return sqrt(self.dot(self))


def position(qualifier: str | None = None) -> Vector:
    """Return a state's position vector in km."""
    return Vector.of(POSITION, qualifier)


def velocity(qualifier: str | None = None) -> Vector:
    """Return a state's velocity vector in km/s."""
    return Vector.of(VELOCITY, qualifier)
