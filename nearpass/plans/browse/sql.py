"""Plain SQL equivalents of the browse jobs. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import PUBLISHED_RUNS, VALID_EVENTS, parse_timestamp, trimmed

_MEASURES = "closest_approach_time, min_distance_km, max_relative_velocity_km_s"
_CLEAN_COLUMNS = f"""obj1, obj1_name, type1 AS obj1_type, obj2, obj2_name, type2 AS obj2_type, {_MEASURES},
    severity_rank, country1 AS obj1_country, country2 AS obj2_country, combined_type, risk_score"""

NORMALISE_EVENTS_SQL = f"SELECT run_date, {_CLEAN_COLUMNS} FROM {VALID_EVENTS}"

DASHBOARD_REPORT_SQL = f"""
SELECT row_number() OVER (
        ORDER BY severity_rank, min_distance_km, closest_approach_time, obj1 NULLS FIRST, obj2 NULLS FIRST,
            max_relative_velocity_km_s, obj1_name NULLS FIRST, obj2_name NULLS FIRST, type1, type2, country1, country2
    ) AS row_no, {_CLEAN_COLUMNS}
FROM {VALID_EVENTS}
WHERE run_date = (SELECT max(run_date) FROM conjunction_archive WHERE run_date IN {PUBLISHED_RUNS})
    AND severity_rank IS NOT NULL AND country1 || country2 <> ''"""

RANK_ALL_EVENTS_SQL = f"""
SELECT run_date, obj1, obj2, closest_approach_time, min_distance_km,
    dense_rank() OVER (ORDER BY min_distance_km) AS overall_rank,
    dense_rank() OVER (ORDER BY min_distance_km DESC) AS risk_score
FROM {VALID_EVENTS}"""

TOP_CLOSEST_EVENTS_SQL = f"""
SELECT run_date, (row_number() OVER (
        PARTITION BY run_date ORDER BY min_distance_km, closest_approach_time, obj1 NULLS FIRST, obj2 NULLS FIRST,
            obj1_name NULLS FIRST, obj2_name NULLS FIRST, max_relative_velocity_km_s))::INT AS row_no,
    obj1, obj1_name, obj2, obj2_name, {_MEASURES}
FROM {VALID_EVENTS} QUALIFY row_no <= 20"""

TOP_INVOLVED_OBJECTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, object_name))::INT AS row_no, object_name,
    count(*) AS conjunction_count
FROM (SELECT unnest([obj1_name, obj2_name]) AS object_name FROM {VALID_EVENTS})
WHERE object_name IS NOT NULL GROUP BY object_name QUALIFY row_no <= 20"""

FILTER_FACETS_SQL = f"""
SELECT run_date, list_sort(list_distinct(list(type1) || list(type2))) AS object_types,
    list_sort(list_distinct(list(nullif(country1, '')) || list(nullif(country2, '')))) AS countries,
    min(closest_approach_time)::DATE AS first_date, max(closest_approach_time)::DATE AS last_date,
    max(min_distance_km) AS max_distance_km, max(max_relative_velocity_km_s) AS max_speed_km_s,
    max(severity_rank) AS max_rank
FROM {VALID_EVENTS} GROUP BY run_date"""

EVENT_HISTOGRAMS_SQL = f"""
SELECT measure, combined_type, floor(value / width)::BIGINT AS bin_no, floor(value / width) * width AS bin_start,
    count(*) AS event_count
FROM (
    SELECT combined_type, unnest(['distance', 'speed']) AS measure, unnest([0.25, 0.5]) AS width,
        unnest([min_distance_km, max_relative_velocity_km_s]) AS value
    FROM {VALID_EVENTS})
GROUP BY ALL"""

SCATTER_DENSITY_SQL = f"""
SELECT combined_type, floor(min_distance_km / 0.5)::BIGINT AS distance_bin,
    floor(max_relative_velocity_km_s)::BIGINT AS speed_bin, count(*) AS event_count,
    avg(min_distance_km) AS avg_distance_km, avg(max_relative_velocity_km_s) AS avg_speed_km_s,
    max(risk_score) AS max_risk_score
FROM {VALID_EVENTS} GROUP BY ALL"""

_VIEW_ROWS = f"""(
    SELECT view_id, e.*, row_number() OVER (
        PARTITION BY view_id ORDER BY severity_rank, min_distance_km, closest_approach_time, obj1 NULLS FIRST,
            obj2 NULLS FIRST, max_relative_velocity_km_s, run_date, obj1_name NULLS FIRST, obj2_name NULLS FIRST,
            obj1_type NULLS FIRST, obj2_type NULLS FIRST) AS row_no
    FROM (SELECT *, nullif(lower({trimmed("search_text")}), '') AS pattern FROM saved_views) JOIN {VALID_EVENTS} e
        ON severity_rank IS NOT NULL
        AND (object_types IS NULL OR list_has_any(object_types, [type1, type2]))
        AND (countries IS NULL OR list_has_any(countries, [country1, country2]))
        AND (pattern IS NULL OR try(regexp_matches(lower(obj1_name), pattern)
            OR regexp_matches(lower(obj2_name), pattern)))
        AND coalesce(closest_approach_time::DATE >= start_date, true)
        AND coalesce(closest_approach_time::DATE <= end_date, true)
        AND coalesce(min_distance_km <= max_distance_km, true)
        AND coalesce(max_relative_velocity_km_s <= max_speed_km_s, true) AND coalesce(severity_rank <= max_rank, true)
    QUALIFY coalesce(row_no <= top_n, true))"""

FILTER_SAVED_VIEWS_SQL = f"SELECT view_id, row_no, run_date, obj1, obj2, {_MEASURES}, severity_rank FROM {_VIEW_ROWS}"


def key_figures(now: str) -> str:
    """Return SQL aggregate expressions for the six KPIs over valid events."""
    return f"""count(min_distance_km) AS conjunctions, avg(min_distance_km) AS avg_distance_km,
    avg(max_relative_velocity_km_s) AS avg_velocity_km_s, min(min_distance_km) AS min_distance_km,
    count(*) FILTER (closest_approach_time BETWEEN {now} AND {now} + INTERVAL 1 DAY) AS upcoming_24h,
    list_unique(list(if(type1 = 'SATELLITE', obj1_name, NULL))
        || list(if(type2 = 'SATELLITE', obj2_name, NULL)))::BIGINT
        AS unique_satellites"""


SAVED_VIEW_KPIS_SQL = f"""
SELECT view_id, {key_figures("TIMESTAMP '2026-01-03'")}
FROM saved_views LEFT JOIN {_VIEW_ROWS} USING (view_id) GROUP BY view_id"""

_REQUIRED = """['obj1_name', 'obj2_name', 'obj1_type', 'obj2_type', 'obj1_country', 'obj2_country',
    'closest_approach_time', 'min_distance_km', 'max_relative_velocity_km_s', 'severity_rank']"""

_FILES = rf"""(
    SELECT file_name, records[1] AS header, records[2:] AS records, array_to_string(list_sort(list_filter(
        {_REQUIRED}, lambda name: NOT coalesce(list_contains(records[1], name), false))), ',') AS missing
    FROM (
        SELECT file_name, list_transform(
            list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: {trimmed("line")} <> ''),
            lambda line: list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))) AS records
        FROM event_exports))"""


def csv_field(name: str) -> str:
    """Return a SQL expression that looks up a field of a ``CSV_RECORDS`` row by header name."""
    return f"record[list_position(header, '{name}')]"


# Records from the files that have all required columns.
CSV_RECORDS = f"""(
    SELECT *, {parse_timestamp(csv_field("closest_approach_time"))} AS closest_approach_time,
        try_cast({csv_field("min_distance_km")} AS DOUBLE) AS min_distance_km,
        try_cast({csv_field("max_relative_velocity_km_s")} AS DOUBLE) AS max_relative_velocity_km_s,
        CASE WHEN closest_approach_time IS NULL THEN 'bad_time'
            WHEN isfinite(min_distance_km) AND isfinite(max_relative_velocity_km_s) THEN 'usable'
            ELSE 'bad_number' END AS verdict
    FROM (SELECT file_name, header, unnest(records) AS record FROM {_FILES} WHERE coalesce(missing, '') = ''))"""

EVENT_FILE_AUDIT_SQL = f"""
SELECT file_name, accepted, missing_columns, record_count,
    if(accepted, count(*) FILTER (verdict = 'bad_time'), NULL) AS bad_time,
    if(accepted, count(*) FILTER (verdict = 'bad_number'), NULL) AS bad_number,
    if(accepted, count(*) FILTER (verdict = 'usable'), NULL) AS usable
FROM (
    SELECT file_name, coalesce(missing, '') AS missing_columns, missing_columns = '' AS accepted,
        len(records) AS record_count
    FROM {_FILES})
LEFT JOIN {CSV_RECORDS} USING (file_name) GROUP BY file_name, accepted, missing_columns, record_count"""

EXPORT_OWNER_REPORTS_SQL = f"""
SELECT country, count(*) AS event_count, count(*) FILTER (country1 <> country2) AS foreign_events,
    list_unique(list(if(country1 = country, obj1, NULL))
        || list(if(country2 = country, obj2, NULL)))::BIGINT AS objects,
    min(min_distance_km) AS min_distance_km, min(closest_approach_time) AS first_time
FROM (SELECT *, unnest(list_distinct([country1, country2])) AS country FROM {VALID_EVENTS})
WHERE country <> '' GROUP BY country"""

OWNER_EXPOSURE_MATRIX_SQL = f"""
SELECT run_date, least(country1, country2) AS country_a, greatest(country1, country2) AS country_b,
    count(*) AS event_count, count(*) FILTER (min_distance_km < 1) AS under_1km,
        min(min_distance_km) AS min_distance_km,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date) AS run_share
FROM {VALID_EVENTS} GROUP BY run_date, country_a, country_b"""

EVENT_ROLLUP_SQL = f"""
SELECT (3 - grouping(run_date) - grouping(approach_date) - grouping(combined_type))::INT AS depth,
    run_date, approach_date, combined_type, count(*) AS event_count,
    list_unique(list(obj1) || list(obj2))::BIGINT AS objects, min(min_distance_km) AS min_distance_km,
    avg(min_distance_km) AS avg_distance_km, max(max_relative_velocity_km_s) AS max_speed_km_s
FROM (SELECT *, closest_approach_time::DATE AS approach_date FROM {VALID_EVENTS})
GROUP BY ROLLUP (run_date, approach_date, combined_type) HAVING count(*) > 0"""

BREAKUP_EXPOSURE_SQL = f"""
WITH fragments AS (
    SELECT norad_cat_id AS id, min(object_id)[:8] AS launch FROM object_registry
    WHERE norad_cat_id IS NOT NULL AND object_type = 'DEB' AND object_id IS NOT NULL GROUP BY norad_cat_id),
sides AS (
    SELECT event, min_distance_km, unnest([obj1, obj2]) AS id,
        unnest([if(type2 = 'SATELLITE', obj2, NULL), if(type1 = 'SATELLITE', obj1, NULL)]) AS satellite
    FROM (SELECT *, row_number() OVER () AS event FROM {VALID_EVENTS}))
SELECT launch, count(DISTINCT id) AS fragments, count(DISTINCT event) AS event_count,
    count(DISTINCT satellite) AS satellites, min(min_distance_km) AS min_distance_km
FROM fragments LEFT JOIN sides USING (id) GROUP BY launch"""
