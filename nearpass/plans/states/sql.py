"""Reference SQL for the state vector jobs. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import (
    DEDUPLICATED_STATES,
    TIMED_STATES,
    VALID_STATES,
    decoded,
    kepler_states,
)

_VALUES = "x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s"


def cross_join_time_grid(
    catalog: str, start: str, days: int = 7, step_minutes: int = 10
) -> str:
    """Cross join the decoded catalog rows with each ``state_time`` in a time grid."""
    timestamps = f"generate_series({start}, {start} + INTERVAL {days} DAY, INTERVAL {step_minutes} MINUTE)"
    return f"(SELECT *, unnest({timestamps}) AS state_time FROM {decoded(catalog)})"


PROPAGATE_STATES_SQL = f"""
SELECT satnum, name, object_type, state_time, {_VALUES}
FROM {kepler_states(cross_join_time_grid("tle_catalog", "TIMESTAMP '2025-12-26'"))} WHERE radius >= 6371"""

_DRIFT = (
    "1.5 * 0.00108262668 * rate * (6378.137 / (axis * (1 - eccentricity ** 2))) ** 2"
)
_DRIFTING_STATES = kepler_states(
    cross_join_time_grid(
        "tle_catalog", "TIMESTAMP '2025-12-26'", days=1, step_minutes=7
    ),
    node_rate=f"-({_DRIFT}) * cos(radians(inclination_deg))",
    perigee_rate=f"({_DRIFT}) * (2 - 2.5 * sin(radians(inclination_deg)) ** 2)",
)

PROPAGATE_SUPPLIED_MODEL_SQL = (
    f"SELECT satnum, state_time, {_VALUES} FROM {_DRIFTING_STATES} WHERE radius >= 6371"
)

VALIDATE_STATES_SQL = f"""
SELECT satnum, count(*) AS rows_in, count(*) FILTER (state_time IS NULL) AS bad_time,
    count(state_time) FILTER (NOT is_finite) AS not_finite,
    count(state_time) FILTER (is_finite AND radius < 6371) AS below_surface,
    count(state_time) FILTER (is_finite AND radius >= 6371) AS valid
FROM {TIMED_STATES} GROUP BY satnum"""

STATE_COVERAGE_SQL = f"""
SELECT satnum, count(*) AS state_rows, count(DISTINCT state_time) AS instants, min(state_time) AS first_time,
    max(state_time) AS last_time, count(*) FILTER (pause > 600) AS gap_count, nullif(max(pause), 0) AS longest_gap_s
FROM (
    SELECT *,
        (epoch_us(state_time) - epoch_us(lag(state_time) OVER (PARTITION BY satnum ORDER BY state_time))) / 1e6
            AS pause
    FROM {VALID_STATES})
GROUP BY satnum"""

STATE_OUTLIERS_SQL = f"""
SELECT *, median(energy) OVER (PARTITION BY satnum) AS median_energy
FROM (
    SELECT satnum, state_time, (vx_km_s ** 2 + vy_km_s ** 2 + vz_km_s ** 2) / 2 - 398600.4418 / radius AS energy
    FROM {DEDUPLICATED_STATES})
QUALIFY abs(energy - median_energy) > 0.001 * abs(median_energy)"""

_HERMITE_POSITION = """(2 * u ** 3 - 3 * u ** 2 + 1) * s.{0}_km + (u ** 3 - 2 * u ** 2 + u) * span * s.v{0}_km_s
    + (3 * u ** 2 - 2 * u ** 3) * e.{0}_km + (u ** 3 - u ** 2) * span * e.v{0}_km_s AS {0}_km"""
_HERMITE_VELOCITY = """6 * (u - u ** 2) * (e.{0}_km - s.{0}_km) / span + (3 * u ** 2 - 4 * u + 1) * s.v{0}_km_s
    + (3 * u ** 2 - 2 * u) * e.v{0}_km_s AS v{0}_km_s"""

RESAMPLE_STATES_SQL = f"""
WITH gaps AS (
    SELECT s, lead(s) OVER (PARTITION BY satnum ORDER BY state_time) AS e FROM {DEDUPLICATED_STATES} s),
marks AS (
    SELECT *, (epoch_us(e.state_time) - epoch_us(s.state_time)) / 1e6 AS span,
        unnest(range(time_bucket(INTERVAL 5 MINUTE, s.state_time), e.state_time, INTERVAL 5 MINUTE)) AS mark
    FROM gaps WHERE e.state_time <= s.state_time + INTERVAL 600 SECOND)
SELECT s.satnum AS satnum, mark AS state_time,
    {", ".join(formula.format(axis) for formula in (_HERMITE_POSITION, _HERMITE_VELOCITY) for axis in "xyz")}
FROM (SELECT *, (epoch_us(mark) - epoch_us(s.state_time)) / 1e6 / span AS u FROM marks) WHERE u >= 0"""

CONGESTION_MAP_SQL = f"""
SELECT date_trunc('hour', state_time) AS hour_start, (floor((radius - 6371) / 100) * 100)::BIGINT AS altitude_km,
    least(floor(degrees(asin(z_km / radius)) / 10) * 10, 80)::INT AS latitude_deg, count(DISTINCT satnum) AS objects,
    count(DISTINCT satnum) FILTER (contains(object_type, 'DEB')) AS debris_objects
FROM {VALID_STATES} GROUP BY ALL"""
