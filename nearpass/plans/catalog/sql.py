"""Plain SQL equivalents of the catalog jobs. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import (
    IS_DECODABLE,
    SETS_BY_EPOCH,
    code,
    components,
    decoded,
    kepler_states,
    latest_sets,
    trimmed,
    type_by_name,
)

_LINES = f"""(
    SELECT run_date, file_name, line_no, text AS name, lead(text, 1) OVER file AS line1,
        lead(text, 2) OVER file AS line2,
        row_number() OVER file AS place
    FROM (SELECT *, {trimmed("line_text")} AS text FROM tle_lines) WHERE text <> ''
    WINDOW file AS (PARTITION BY run_date, file_name ORDER BY line_no))"""

# Each position the parser visits in a file while at least three lines remain, one per recursive step.
_PARSER_POSITIONS = f"""(
    WITH RECURSIVE lines AS MATERIALIZED (SELECT * FROM {_LINES} WHERE line2 IS NOT NULL),
    stops AS (
        SELECT * FROM lines WHERE place = 1
        UNION ALL
        SELECT l.* FROM stops s JOIN lines l ON l.run_date = s.run_date AND l.file_name = s.file_name
            AND l.place = s.place + if(s.line1 ^@ '1 ', 3, 1))
    SELECT *,
        CASE WHEN NOT line1 ^@ '1 ' THEN 'no_line1' WHEN NOT line2 ^@ '2 ' THEN 'no_line2'
            WHEN NOT {IS_DECODABLE} THEN 'undecodable' ELSE 'parsed' END AS outcome,
        CASE WHEN outcome <> 'parsed' THEN NULL
            WHEN line1[3] >= 'a' THEN list_sum(list_transform(range(5), lambda i:
                (strpos('0123456789abcdefghijklmnopqrstuvwxyz', line1[7 - i]) - 1) * 36 ** i))
            WHEN line1[3] >= 'A' THEN (9 + strpos('ABCDEFGHJKLMNPQRSTUVWXYZ', line1[3])) * 10000 + line1[4:7]::INT
            ELSE line1[3:7]::INT END::BIGINT AS satnum
    FROM stops)"""

_TYPE_BY_FILE = """CASE WHEN file_name ^@ 'active' THEN 'SATELLITE'
    WHEN suffix(file_name, '_debris.tle') THEN 'DEBRIS' ELSE 'UNKNOWN' END"""

CATALOG_ROWS_SQL = f"""
SELECT run_date, satnum, name, {type_by_name("name", _TYPE_BY_FILE)} AS object_type, line1, line2
FROM {_PARSER_POSITIONS} WHERE outcome = 'parsed'"""

INGEST_AUDIT_SQL = f"""
SELECT run_date, file_name, line_count, count(*) FILTER (outcome = 'parsed') AS parsed,
    count(*) FILTER (outcome = 'undecodable') AS undecodable, count(*) FILTER (outcome = 'no_line1') AS no_line1,
    count(*) FILTER (outcome = 'no_line2') AS no_line2,
    line_count - coalesce(max(place + if(outcome = 'no_line1', 0, 2)), 0) AS leftover, count(DISTINCT satnum) AS objects
FROM (SELECT run_date, file_name, count(*) FILTER ({trimmed("line_text")} <> '') AS line_count
    FROM tle_lines GROUP BY ALL)
LEFT JOIN {_PARSER_POSITIONS} USING (run_date, file_name)
GROUP BY run_date, file_name, line_count"""

# Validate each file one day per recursive step. Its last accepted delivery is the baseline for up to seven days.
FILE_VERDICTS_SQL = f"""
WITH RECURSIVE deliveries AS MATERIALIZED ({INGEST_AUDIT_SQL}),
due AS MATERIALIZED (
    SELECT run_date, file_name, objects, row_number() OVER (PARTITION BY file_name ORDER BY run_date) AS turn
    FROM (SELECT DISTINCT a.run_date, b.file_name FROM deliveries a JOIN deliveries b ON b.run_date <= a.run_date)
    LEFT JOIN deliveries USING (run_date, file_name)),
judged AS (
    SELECT DISTINCT file_name, 0::BIGINT AS turn, NULL::VARCHAR AS verdict, NULL::DATE AS source_date FROM due
    UNION ALL
    SELECT d.file_name, d.turn,
        CASE WHEN d.objects IS NULL THEN 'missing' WHEN d.objects = 0 THEN 'empty'
            WHEN 4 * d.objects < 3 * b.objects THEN 'short' ELSE 'accepted' END AS finding,
        if(finding = 'accepted', d.run_date, b.run_date)
    FROM judged j JOIN due d ON d.file_name = j.file_name AND d.turn = j.turn + 1
    LEFT JOIN deliveries b ON b.file_name = j.file_name AND b.run_date = j.source_date AND b.run_date >= d.run_date - 7)
SELECT d.run_date, d.file_name, verdict, coalesce(d.objects, 0) AS objects, source_date,
    coalesce(s.parsed, 0) AS catalog_rows
FROM due d JOIN judged USING (file_name, turn)
LEFT JOIN deliveries s ON s.file_name = d.file_name AND s.run_date = source_date"""


def _bad_checksum(line: str) -> str:
    digit = f"if({line}[i] = '-', 1, coalesce(try_cast({line}[i] AS INT), 0))"
    return f"{line}[69] <> (list_sum(list_transform(range(1, 69), lambda i: {digit})) % 10)::VARCHAR"


QUARANTINE_RECORDS_SQL = f"""
SELECT run_date, file_name, line_no,
    CASE WHEN outcome <> 'parsed' THEN outcome WHEN {_bad_checksum("line1")} OR {_bad_checksum("line2")} THEN 'checksum'
        WHEN line1[3:7] <> line2[3:7] THEN 'number_mismatch' END AS reason,
    name, line1, line2
FROM {_PARSER_POSITIONS} WHERE reason <> 'no_line1'"""

DECODE_ELEMENTS_SQL = f"""
SELECT DISTINCT satnum, line1, line2, epoch IS NOT NULL AS decoded, epoch, drag_term, inclination_deg, node_deg,
    perigee_arg_deg, mean_anomaly_deg, eccentricity, mean_motion, 1440 / mean_motion AS period_min,
    axis * (1 - eccentricity) - 6371 AS perigee_km, axis * (1 + eccentricity) - 6371 AS apogee_km
FROM tle_catalog LEFT JOIN {decoded("tle_catalog")} USING (satnum, line1, line2)"""

CATALOG_UPSERT_SQL = f"""
SELECT satnum, name, object_type, line1, line2, epoch, run_date AS source_date,
    min(run_date) OVER (PARTITION BY satnum) AS first_seen, max(run_date) OVER (PARTITION BY satnum) AS last_seen
FROM {decoded("catalog_archive")}
QUALIFY row_number() OVER (PARTITION BY satnum
    ORDER BY epoch DESC, run_date DESC, line1, line2, name, object_type) = 1"""

CATALOG_HISTORY_SQL = """
WITH days AS (
    SELECT * FROM catalog_archive
    QUALIFY row_number() OVER (PARTITION BY satnum, run_date ORDER BY name, object_type) = 1),
starts AS (
    SELECT * FROM days
    QUALIFY (name, object_type) IS DISTINCT FROM lag((name, object_type)) OVER (PARTITION BY satnum ORDER BY run_date)),
versions AS (
    SELECT satnum, (row_number() OVER w)::INT AS version_no, name, object_type, run_date AS valid_from,
        lead(run_date) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY satnum ORDER BY run_date))
SELECT *, (
    SELECT count(*) FROM days d
    WHERE d.satnum = v.satnum AND d.run_date >= valid_from AND coalesce(d.run_date < valid_to, true)) AS days_listed
FROM versions v"""

CATALOG_DAILY_CHANGES_SQL = """
WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run_date FROM catalog_archive GROUP BY run_date
    QUALIFY prev_run_date IS NOT NULL),
listed AS (SELECT run_date AS day, satnum, list_sort(list(DISTINCT [line1, line2])) AS sets
    FROM catalog_archive GROUP BY ALL)
SELECT run_date, satnum, prev_run_date,
    CASE WHEN old.sets IS NULL THEN 'added' WHEN new.sets IS NULL THEN 'removed' ELSE 'updated' END AS change_type,
    coalesce(len(old.sets), 0) AS sets_before, coalesce(len(new.sets), 0) AS sets_after
FROM (SELECT * FROM steps JOIN listed ON day = prev_run_date) old
FULL JOIN (SELECT * FROM steps JOIN listed ON day = run_date) new USING (run_date, prev_run_date, satnum)
WHERE old.sets IS DISTINCT FROM new.sets"""

ELEMENT_FRESHNESS_SQL = f"""
SELECT run_date, object_type, count(*) AS objects, median(age) AS median_age_days, max(age) AS max_age_days,
    count(*) FILTER (age > 7) AS stale_objects
FROM (
    SELECT run_date, object_type, (epoch_us(run_date) - epoch_us(max(epoch))) / 864e8 AS age
    FROM {decoded("catalog_archive")} GROUP BY run_date, object_type, satnum)
GROUP BY ALL"""

DETECT_MANEUVERS_SQL = f"""
SELECT * EXCLUDE (days), axis_change_km - median(axis_change_km / days) OVER (PARTITION BY satnum) * days AS excess_km
FROM (
    SELECT satnum, epoch, lag(epoch) OVER w AS prev_epoch, axis - lag(axis) OVER w AS axis_change_km,
        inclination_deg - lag(inclination_deg) OVER w AS inclination_change_deg,
        (epoch_us(epoch) - epoch_us(prev_epoch)) / 864e8 AS days
    FROM {SETS_BY_EPOCH} WINDOW w AS (PARTITION BY satnum ORDER BY epoch))
QUALIFY abs(excess_km) > 0.5"""

_PREDICTED = kepler_states(
    """(
    SELECT a.*, b.epoch AS state_time FROM sets a
    JOIN sets b ON a.satnum = b.satnum AND b.epoch > a.epoch AND b.epoch <= a.epoch + INTERVAL 7 DAY)"""
)

PREDICTION_ERROR_BY_AGE_SQL = f"""
WITH sets AS MATERIALIZED {SETS_BY_EPOCH},
errors AS (
    SELECT satnum, ceil(p.age / 86400)::INT AS age_days,
        sqrt((p.x_km - t.x_km) ** 2 + (p.y_km - t.y_km) ** 2 + (p.z_km - t.z_km) ** 2) AS error
    FROM {_PREDICTED} p JOIN {kepler_states("(SELECT *, epoch AS state_time FROM sets)")} t USING (satnum, state_time))
SELECT age_days, count(*) AS comparisons, count(DISTINCT satnum) AS objects, avg(error) AS mean_error_km,
    max(error) AS max_error_km
FROM errors GROUP BY age_days"""

SHELL_OCCUPANCY_SQL = f"""
SELECT run_date, shell::INT AS shell_km, object_type, count(*) AS objects,
    count(*) FILTER (perigee >= shell AND apogee < shell + 25) AS resident_objects
FROM (
    SELECT *, axis * (1 - eccentricity) - 6371 AS perigee, axis * (1 + eccentricity) - 6371 AS apogee
    FROM {latest_sets("catalog_archive", "run_date, satnum")})
JOIN range(0, 2000, 25) shells(shell) ON perigee < shell + 25 AND apogee >= shell
GROUP BY run_date, shell, object_type"""

ALTITUDE_OVERLAP_COUNTS_SQL = f"""
WITH ranges AS MATERIALIZED (
    SELECT satnum, axis * (1 - eccentricity) AS low_km, axis * (1 + eccentricity) AS high_km,
        satnum IN (SELECT satnum FROM tle_catalog WHERE contains(object_type, 'DEB')) AS is_debris
    FROM {latest_sets("tle_catalog")})
SELECT a.satnum, a.low_km, a.high_km, count(b.satnum) AS partners, count(*) FILTER (b.is_debris) AS debris_partners
FROM ranges a LEFT JOIN ranges b ON a.satnum <> b.satnum
    AND greatest(a.low_km, b.low_km) - least(a.high_km, b.high_km) < 5
GROUP BY ALL"""

ORBIT_FAMILIES_SQL = f"""
WITH points AS MATERIALIZED (SELECT satnum, axis / 40 AS x, inclination_deg / 0.5 AS y
    FROM {latest_sets("tle_catalog")}),
near AS MATERIALIZED (
    SELECT p.satnum AS a, q.satnum AS b FROM points p JOIN points q ON (p.x - q.x) ** 2 + (p.y - q.y) ** 2 <= 1),
core AS MATERIALIZED (SELECT a FROM near GROUP BY a HAVING count(*) >= 4),
members AS (
    SELECT a AS satnum, min(component) AS family_id
    FROM near LEFT JOIN {components("(SELECT * FROM near WHERE a IN (FROM core) AND b IN (FROM core))")} ON node = b
    GROUP BY a)
SELECT satnum,
    CASE WHEN satnum IN (FROM core) THEN 'core' WHEN family_id IS NULL THEN 'noise' ELSE 'border' END AS role,
    family_id, nullif(count(family_id) OVER (PARTITION BY family_id), 0) AS family_size
FROM members"""

CLASSIFICATION_AUDIT_SQL = f"""
SELECT {type_by_name("object_name", "'UNKNOWN'")} AS name_type, {code("object_type", "UNK")} AS registry_type,
    count(DISTINCT norad_cat_id) AS objects, min(object_name) AS example_name
FROM object_registry WHERE norad_cat_id IS NOT NULL GROUP BY ALL"""

COUNTRIES_SQL = f"""
SELECT norad_cat_id AS satnum, min(known) AS country, count(DISTINCT known) AS owner_count, count(*) AS source_rows
FROM (SELECT *, nullif({code("owner", "")}, '') AS known FROM object_registry WHERE norad_cat_id IS NOT NULL)
GROUP BY ALL"""

REGISTRY_RECONCILIATION_SQL = f"""
SELECT satnum,
    CASE WHEN r.n IS NULL THEN 'unregistered' WHEN c.n IS NULL AND decay_date IS NULL THEN 'untracked'
        WHEN c.n IS NULL THEN NULL WHEN decay_date IS NOT NULL THEN 'decayed_but_tracked'
        WHEN NOT list_has_any(c.names, r.names) THEN 'name_differs' END AS finding,
    coalesce(c.n, 0) AS catalog_rows, coalesce(r.n, 0) AS registry_rows, decay_date
FROM (SELECT satnum, count(*) AS n, list(upper({trimmed("name")})) AS names FROM tle_catalog GROUP BY ALL) c
FULL JOIN (
    SELECT norad_cat_id AS satnum, count(*) AS n, list(upper({trimmed("object_name")})) AS names,
        min(decay_date) AS decay_date
    FROM object_registry WHERE norad_cat_id IS NOT NULL GROUP BY ALL) r USING (satnum)
WHERE finding IS NOT NULL"""
