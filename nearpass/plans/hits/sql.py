"""Reference SQL for the jobs that process hits. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import HITS, decoded, sessionise

_DISTINCT_HITS = (
    f"(SELECT sat1, sat2, hit_time, count(*) AS hit_rows FROM {HITS} GROUP BY ALL)"
)
_MEASURED_HITS = f"(SELECT * FROM {HITS} WHERE isfinite(distance_km) AND isfinite(rel_velocity_km_s))"

CLUSTER_HITS_SQL = f"""
SELECT sat1, sat2, hit_time, hit_rows, prev_time, coalesce(pause / 60, 0) AS gap_minutes, session AS cluster_id
FROM {sessionise(_DISTINCT_HITS, "sat1, sat2", "hit_time")}"""

SUMMARISE_ENCOUNTERS_SQL = f"""
SELECT sat1, sat2, min(hit_time) AS first_time, max(hit_time) AS last_time, count(DISTINCT hit_time) AS instants,
    first(hit_time ORDER BY distance_km, hit_time) AS closest_approach_time, min(distance_km) AS min_distance_km,
    max(rel_velocity_km_s) AS max_relative_velocity_km_s
FROM {sessionise(_MEASURED_HITS, "sat1, sat2", "hit_time")} GROUP BY sat1, sat2, session"""

ENRICH_HITS_SQL = f"""
SELECT sat1, sat2, hit_time, distance_km,
    (SELECT min(name) FROM tle_catalog WHERE satnum = sat1) AS sat1_name,
    (SELECT min(name) FROM tle_catalog WHERE satnum = sat2) AS sat2_name,
    (SELECT min(owner) FROM object_registry WHERE norad_cat_id = sat1) AS sat1_country,
    (SELECT min(owner) FROM object_registry WHERE norad_cat_id = sat2) AS sat2_country
FROM {HITS} WHERE sat1 IN (SELECT satnum FROM tle_catalog) AND sat2 IN (SELECT satnum FROM tle_catalog)"""

HIT_ELEMENT_AGE_SQL = f"""
WITH epochs AS MATERIALIZED (SELECT DISTINCT satnum, epoch FROM {decoded("catalog_archive")})
SELECT sat1, sat2, hit_time, a.epoch AS sat1_epoch, b.epoch AS sat2_epoch,
    if(a.epoch IS NULL OR b.epoch IS NULL, NULL, epoch_us(hit_time) - epoch_us(least(a.epoch, b.epoch))) / 36e8
        AS oldest_age_hours
FROM {_DISTINCT_HITS}
ASOF LEFT JOIN epochs a ON a.satnum = sat1 AND hit_time >= a.epoch
ASOF LEFT JOIN epochs b ON b.satnum = sat2 AND hit_time >= b.epoch"""

OBJECT_ROLLING_LOAD_SQL = f"""
WITH sides AS (
    SELECT sat1 AS satnum, nullif(sat2, sat1) AS other, hit_time FROM {_DISTINCT_HITS}
    UNION ALL SELECT sat2, sat1, hit_time FROM {_DISTINCT_HITS} WHERE sat1 <> sat2),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY satnum ORDER BY epoch_us(hit_time) RANGE 86399999999 PRECEDING) AS load
    FROM sides)
SELECT satnum, count(*) AS hit_count, count(DISTINCT other) AS partners, max(load) AS peak_load,
    first(hit_time ORDER BY load DESC, hit_time) AS peak_time
FROM loads GROUP BY satnum"""
