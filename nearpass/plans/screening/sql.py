"""Reference SQL for the screening jobs. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import (
    DEDUPLICATED_STATES,
    VALID_STATES,
    all_pairs,
    components,
    sessionise,
)


def _hits(states: str) -> str:
    return f"(SELECT * FROM {all_pairs(states, 5)} WHERE speed > 0.1 AND is_screened)"


def _events(states: str) -> str:
    return f"""(
    SELECT sat1 AS obj1, sat2 AS obj2, min(type1) AS obj1_type, min(type2) AS obj2_type,
        first(state_time ORDER BY distance_km, state_time) AS closest_approach_time,
        min(distance_km) AS min_distance_km, max(speed) AS max_relative_velocity_km_s
    FROM {sessionise(_hits(states), "sat1, sat2", "state_time")} GROUP BY sat1, sat2, session)"""


def ranked_events(states: str, catalog: str) -> str:
    """Build a query for the events in the given valid states, with severity ranks, object names and owners."""
    return f"""
SELECT obj1, a.name AS obj1_name, obj1_type, obj2, b.name AS obj2_name, obj2_type, closest_approach_time,
    min_distance_km, max_relative_velocity_km_s, (dense_rank() OVER (ORDER BY min_distance_km))::INT AS severity_rank,
    (SELECT min(owner) FROM object_registry WHERE norad_cat_id = obj1) AS obj1_country,
    (SELECT min(owner) FROM object_registry WHERE norad_cat_id = obj2) AS obj2_country
FROM {_events(states)}
JOIN (SELECT satnum, min(name) AS name FROM {catalog} GROUP BY satnum) a ON a.satnum = obj1
JOIN (SELECT satnum, min(name) AS name FROM {catalog} GROUP BY satnum) b ON b.satnum = obj2"""


RANKED_EVENTS_SQL = ranked_events(VALID_STATES, "tle_catalog")

CLOSE_APPROACH_HITS_SQL = f"""
SELECT sat1, sat2, state_time AS hit_time, distance_km, speed AS rel_velocity_km_s, type1 AS sat1_object_type,
    type2 AS sat2_object_type
FROM {_hits(VALID_STATES)}"""

CANDIDATE_PAIR_COUNTS_SQL = f"""
SELECT state_time, count(DISTINCT satnum) AS objects,
    count(DISTINCT satnum) FILTER (NOT contains(object_type, 'DEB')) AS screened_objects,
    screened_objects * (screened_objects - 1) // 2 + screened_objects * (objects - screened_objects) AS candidate_pairs,
    objects * (objects - 1) // 2 - candidate_pairs AS excluded_pairs
FROM {VALID_STATES} GROUP BY state_time HAVING objects > 1"""

NEAR_PAIRS_SQL = f"""
SELECT sat1, sat2, state_time, min(distance_km) AS distance_km FROM {all_pairs(VALID_STATES, 25)} GROUP BY ALL"""

REFINE_CLOSEST_APPROACH_SQL = f"""
SELECT sat1, sat2, state_time, distance_km, -(dx * dvx + dy * dvy + dz * dvz) / speed ** 2 AS offset_s,
    sqrt((dx + offset_s * dvx) ** 2 + (dy + offset_s * dvy) ** 2 + (dz + offset_s * dvz) ** 2) AS miss_km
FROM {all_pairs(DEDUPLICATED_STATES, 5)} WHERE speed > 0.1"""

FLEET_BOX_SCREENING_SQL = f"""
WITH states AS MATERIALIZED (
    SELECT *, array_value(x_km, y_km, z_km) AS up,
        array_cross_product(up, array_value(vx_km_s, vy_km_s, vz_km_s)) AS side, array_cross_product(side, up) AS ahead
    FROM {DEDUPLICATED_STATES}),
near AS (
    SELECT a.*, b.satnum AS other_id, array_value(b.x_km - a.x_km, b.y_km - a.y_km, b.z_km - a.z_km) AS gap
    FROM states a JOIN states b ON a.state_time = b.state_time AND a.satnum <> b.satnum
    WHERE abs(a.x_km - b.x_km) < 40 AND a.satnum IN (SELECT norad_cat_id FROM object_registry
        WHERE ops_status_code = '+'))
SELECT satnum AS primary_id, other_id, state_time, array_dot_product(gap, up) / radius AS radial_km,
    array_dot_product(gap, ahead) / sqrt(array_dot_product(ahead, ahead)) AS along_km,
    array_dot_product(gap, side) / sqrt(array_dot_product(side, side)) AS cross_km
FROM near WHERE abs(radial_km) < 2 AND abs(along_km) < 25 AND abs(cross_km) < 25"""

NEAREST_OBJECT_SQL = f"""
WITH states AS MATERIALIZED {VALID_STATES},
pairs AS NOT MATERIALIZED (
    SELECT a.satnum, b.satnum AS nearest_id, a.state_time, b.x_km - a.x_km AS dx, b.y_km - a.y_km AS dy,
        b.z_km - a.z_km AS dz, sqrt(dx * dx + dy * dy + dz * dz) AS distance_km
    FROM states a JOIN states b ON a.state_time = b.state_time AND a.satnum <> b.satnum)
SELECT satnum, nearest_id, state_time, distance_km
FROM pairs JOIN (SELECT satnum, min(distance_km) AS distance_km FROM pairs GROUP BY satnum) USING (satnum, distance_km)
QUALIFY row_number() OVER (PARTITION BY satnum ORDER BY state_time, nearest_id) = 1"""

COMOVING_PAIRS_SQL = f"""
SELECT sat1, sat2, count(*) AS instants, min(state_time) AS first_time, max(state_time) AS last_time,
    min(distance_km) AS min_distance_km, avg(distance_km) AS avg_distance_km, max(distance_km) AS max_distance_km
FROM {all_pairs(DEDUPLICATED_STATES, 5)} WHERE speed <= 0.1 GROUP BY ALL"""

FORMATION_GROUPS_SQL = f"""
SELECT node AS satnum, component AS group_id, size AS group_size, degree AS partners
FROM {components(f"(SELECT sat1 AS a, sat2 AS b FROM ({COMOVING_PAIRS_SQL}) WHERE instants >= 6)")}"""

THRESHOLD_SWEEP_SQL = f"""
WITH settings AS (
    SELECT limit_km, unnest([50, 100, 1000]) AS min_speed_m_s FROM unnest([1, 2, 5, 10, 25]) limits(limit_km)),
pairs AS MATERIALIZED (SELECT * FROM {all_pairs(VALID_STATES, 25)} WHERE is_screened),
hits AS (
    SELECT DISTINCT limit_km, min_speed_m_s, [sat1, sat2] AS pair, state_time
    FROM pairs JOIN settings ON distance_km < limit_km AND speed > min_speed_m_s / 1000)
SELECT limit_km, min_speed_m_s, count(pair) AS hit_count, count(DISTINCT pair) AS pair_count,
    count(pair) FILTER (coalesce(pause > 3600, true)) AS event_count
FROM settings LEFT JOIN {sessionise("hits", "limit_km, min_speed_m_s, pair", "state_time")}
    USING (limit_km, min_speed_m_s)
GROUP BY ALL"""

INCREMENTAL_RESCREEN_SQL = f"""
SELECT obj1, obj2, closest_approach_time, min_distance_km, max_relative_velocity_km_s,
    (dense_rank() OVER (ORDER BY min_distance_km))::INT AS severity_rank,
    if(obj1 IN (SELECT satnum FROM tle_catalog) AND obj2 IN (SELECT satnum FROM tle_catalog), 1, 2) AS delivery
FROM {_events(VALID_STATES)}"""
