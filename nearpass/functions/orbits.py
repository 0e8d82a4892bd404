"""Column expressions for the geometry of a two-body Earth orbit."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, lit, radians, sin, try_divide

EARTH_RADIUS_KM = 6371.0
EQUATORIAL_RADIUS_KM = 6378.137
MU_KM3_S2 = 398600.4418
J2 = 0.00108262668


def angular_rate() -> Column:
    """Convert ``mean_motion`` from revolutions per day to radians per second."""
    return col("mean_motion") * math.tau / 86400.0


def semi_major_axis() -> Column:
    """Compute the semi-major axis in km from ``mean_motion``."""
    rate = angular_rate()
    return F.pow(try_divide(lit(MU_KM3_S2), rate * rate), 1.0 / 3.0)


def perigee_radius() -> Column:
    """Compute the minimum distance from the Earth's centre in km."""
    return semi_major_axis() * (1.0 - col("eccentricity"))


def apogee_radius() -> Column:
    """Compute the maximum distance from the Earth's centre in km."""
    return semi_major_axis() * (1.0 + col("eccentricity"))


def j2_precession_rates() -> tuple[Column, Column]:
    """Compute the nodal and apsidal precession rates due to the Earth's oblateness (J2), in radians per second."""
    eccentricity = col("eccentricity")
    inclination = radians("inclination_deg")
    semi_latus_rectum = semi_major_axis() * (1.0 - eccentricity * eccentricity)
    scale = (
        1.5 * J2 * angular_rate() * F.pow(EQUATORIAL_RADIUS_KM / semi_latus_rectum, 2.0)
    )
    return -scale * cos(inclination), scale * (2.0 - 2.5 * F.pow(sin(inclination), 2.0))
