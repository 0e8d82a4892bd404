"""Shared fragments for the jobs' reference SQL.

Each package's ``sql`` module defines its jobs' expected results in DuckDB SQL, over views named after the
standard tables. The queries use the most direct method, such as comparing all pairs, and share no logic
with the Spark code; the tests check that the results match. Timestamps are timezone-naive UTC.
"""


def trimmed(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v\x{{85}}\p{{Z}}]+|[\s\v\x{{85}}\p{{Z}}]+$', '', 'g')"


def code(expr: str, default: str) -> str:
    return f"coalesce(upper({trimmed(expr)}), '{default}')"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a timestamp string, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d:[0-5]\d)')
        THEN {utc(f"try_cast({expr} AS TIMESTAMPTZ)")} END"""


def type_by_name(name: str, default: str) -> str:
    return f"""CASE WHEN contains(upper({name}), 'DEB') THEN 'DEBRIS'
        WHEN regexp_matches(upper({name}), 'R/B|ROCKET') THEN 'ROCKET_BODY'
        WHEN regexp_matches(upper({name}), 'SAT|COM|NOAA|ISS|HUBBLE') THEN 'SATELLITE' ELSE {default} END"""


IS_DECODABLE = r"""coalesce(length(line1) >= 61 AND length(line2) >= 63
    AND regexp_full_match(line1[3:7], ' *\d+|[A-HJ-NP-Z]\d{4}|[a-z][0-9a-z]{4}')
    AND regexp_full_match(line1[19:20] || line1[54:61] || line2[27:33], '\d\d[ +-]\d{5}[+-]\d{8}')
    AND regexp_full_match(
        concat_ws('|', line1[21:32], line2[9:16], line2[18:25], line2[35:42], line2[44:51], line2[53:63], ''),
        '( *\d+\.\d+\|){6}')
    AND try_cast(line1[21:32] AS DOUBLE) < 367 AND try_cast(line2[53:63] AS DOUBLE) > 0, false)"""


def decoded(table: str) -> str:
    """Select the decodable TLE rows, adding orbital elements, ``rate`` (rad/s) and the semi-major ``axis``."""
    return f"""(
    SELECT *,
        make_timestamp(epoch_us(make_date(line1[19:20]::INT + if(line1[19:20] >= '57', 1900, 2000), 1, 1))
            + round((line1[21:32]::DECIMAL(24, 10) - 1) * 86400000000)::BIGINT) AS epoch,
        (trim(line1[54]) || '0.' || line1[55:59] || 'e' || line1[60:61])::DOUBLE AS drag_term,
        line2[9:16]::DOUBLE AS inclination_deg, line2[18:25]::DOUBLE AS node_deg,
        line2[35:42]::DOUBLE AS perigee_arg_deg, line2[44:51]::DOUBLE AS mean_anomaly_deg,
        ('0.' || line2[27:33])::DOUBLE AS eccentricity, line2[53:63]::DOUBLE AS mean_motion,
        mean_motion * 2 * pi() / 86400 AS rate, pow(398600.4418 / (rate * rate), 1 / 3) AS axis
    FROM (SELECT * FROM {table} WHERE {IS_DECODABLE} OFFSET 0))"""


def latest_sets(table: str, keys: str = "satnum") -> str:
    return f"""(SELECT * FROM {decoded(table)}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY epoch DESC, line1, line2, object_type) = 1)"""


SETS_BY_EPOCH = f"""(SELECT * FROM {decoded("catalog_archive")}
    QUALIFY row_number() OVER (PARTITION BY satnum, epoch ORDER BY line1, line2) = 1)"""


def kepler_states(relation: str, node_rate: str = "0", perigee_rate: str = "0") -> str:
    """Add the state vector at ``state_time`` to decoded rows, solving Kepler's equation by Newton's method."""
    return f"""(
    SELECT *,
        2 * atan2(sqrt(1 + eccentricity) * sin(ecc / 2), sqrt(1 - eccentricity) * cos(ecc / 2)) AS true_anomaly,
        radians(perigee_arg_deg) + ({perigee_rate}) * age + true_anomaly AS u,
        radians(node_deg) + ({node_rate}) * age AS node, radians(inclination_deg) AS incl,
        axis * (1 - eccentricity * cos(ecc)) AS radius,
        rate * axis / sqrt(1 - eccentricity ** 2) * eccentricity * sin(true_anomaly) AS outward,
        rate * axis / sqrt(1 - eccentricity ** 2) * (1 + eccentricity * cos(true_anomaly)) AS forward,
        radius * (cos(node) * cos(u) - sin(node) * sin(u) * cos(incl)) AS x_km,
        radius * (sin(node) * cos(u) + cos(node) * sin(u) * cos(incl)) AS y_km,
        radius * sin(u) * sin(incl) AS z_km,
        outward * x_km / radius - forward * (cos(node) * sin(u) + sin(node) * cos(u) * cos(incl)) AS vx_km_s,
        outward * y_km / radius - forward * (sin(node) * sin(u) - cos(node) * cos(u) * cos(incl)) AS vy_km_s,
        outward * z_km / radius + forward * cos(u) * sin(incl) AS vz_km_s
    FROM (
        SELECT *, list_reduce(
            list_resize([pi()], 16, pi()),
            lambda x, _: x - (x - eccentricity * sin(x) - anomaly) / (1 - eccentricity * cos(x))) AS ecc
        FROM (
            SELECT *, (epoch_us(state_time) - epoch_us(epoch)) / 1e6 AS age,
                fmod(radians(mean_anomaly_deg) + rate * age, 2 * pi()) AS anomaly
            FROM {relation})))"""


TIMED_STATES = f"""(
    SELECT * REPLACE ({parse_timestamp("state_time")} AS state_time), sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS radius,
        coalesce(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km)
            AND isfinite(vx_km_s) AND isfinite(vy_km_s) AND isfinite(vz_km_s), false) AS is_finite
    FROM state_vectors)"""

VALID_STATES = f"(SELECT * FROM {TIMED_STATES} WHERE state_time IS NOT NULL AND is_finite AND radius >= 6371)"

DEDUPLICATED_STATES = f"""(SELECT * FROM {VALID_STATES} QUALIFY row_number() OVER (
    PARTITION BY satnum, state_time ORDER BY x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s) = 1)"""


def all_pairs(states: str, limit_km: float) -> str:
    """Self-join ``states`` to find all pairs of distinct objects closer than ``limit_km`` at the same timestamp."""
    return f"""(
    WITH compared AS MATERIALIZED (SELECT * FROM {states})
    SELECT a.satnum AS sat1, b.satnum AS sat2, a.state_time, a.object_type AS type1, b.object_type AS type2,
        b.x_km - a.x_km AS dx, b.y_km - a.y_km AS dy, b.z_km - a.z_km AS dz,
        b.vx_km_s - a.vx_km_s AS dvx, b.vy_km_s - a.vy_km_s AS dvy, b.vz_km_s - a.vz_km_s AS dvz,
        sqrt(dx * dx + dy * dy + dz * dz) AS distance_km, sqrt(dvx * dvx + dvy * dvy + dvz * dvz) AS speed,
        NOT contains(type1, 'DEB') OR NOT contains(type2, 'DEB') AS is_screened
    FROM compared a JOIN compared b ON a.state_time = b.state_time AND a.satnum < b.satnum
    WHERE abs(b.x_km - a.x_km) < {limit_km} AND distance_km < {limit_km})"""


def sessionise(relation: str, keys: str, time_column: str) -> str:
    """Add a per-key ``session`` number that increments after gaps over an hour, with times truncated to seconds."""
    return f"""(
    SELECT *, (sum(coalesce(pause > 3600, true)::INT) OVER (PARTITION BY {keys} ORDER BY {time_column}))::BIGINT AS session
    FROM (
        SELECT *, lag({time_column}) OVER (PARTITION BY {keys} ORDER BY {time_column}) AS prev_time,
            epoch(date_trunc('second', {time_column})) - epoch(date_trunc('second', prev_time)) AS pause
        FROM {relation}))"""


HITS = f"(SELECT * REPLACE ({utc('hit_time')} AS hit_time, {utc('received_at')} AS received_at) FROM approach_hits)"

ARCHIVE = f"(SELECT * REPLACE ({utc('closest_approach_time')} AS closest_approach_time) FROM conjunction_archive)"

VALID_EVENTS = f"""(
    SELECT *, {code("obj1_type", "UNKNOWN")} AS type1, {code("obj2_type", "UNKNOWN")} AS type2,
        {code("obj1_country", "")} AS country1, {code("obj2_country", "")} AS country2,
        least(type1, type2) || ' & ' || greatest(type1, type2) AS combined_type,
        (max(severity_rank) OVER (PARTITION BY run_date))::BIGINT + 1 - severity_rank AS risk_score
    FROM {ARCHIVE}
    WHERE closest_approach_time IS NOT NULL AND isfinite(min_distance_km) AND isfinite(max_relative_velocity_km_s))"""

PAIR_EVENTS = f"""(
    SELECT * REPLACE (least(obj1, obj2) AS obj1, greatest(obj1, obj2) AS obj2)
    FROM (SELECT * FROM {VALID_EVENTS} WHERE obj1 <> obj2))"""

PUBLISHED_RUNS = (
    "(SELECT run_date FROM run_log WHERE stage = 'publish' AND exit_code = 0)"
)


def components(edges: str) -> str:
    """Find connected components over edges ``(a, b)``: each ``node``, ``degree``, ``component`` and its ``size``."""
    return f"""(
    WITH RECURSIVE links AS MATERIALIZED (SELECT a, b FROM {edges}),
    edges AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reached(node, origin) AS (
        SELECT a, a FROM edges GROUP BY a HAVING a <= min(b)
        UNION SELECT b, origin FROM reached JOIN edges ON a = node WHERE b > origin)
    SELECT node, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size,
        (SELECT count(*) FROM edges WHERE a = node) AS degree
    FROM reached GROUP BY node)"""
