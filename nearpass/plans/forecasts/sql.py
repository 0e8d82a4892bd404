"""Reference SQL for the jobs that process successive forecasts. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import PAIR_EVENTS, PUBLISHED_RUNS, VALID_EVENTS, sessionise

FORECASTS = f"""(
    SELECT run_date, obj1, obj2, closest_approach_time, epoch_us(closest_approach_time) AS micros,
        min(min_distance_km) AS km
    FROM {PAIR_EVENTS} GROUP BY ALL)"""

MERGE_CURRENT_FORECAST_SQL = f"""
WITH taken AS MATERIALIZED (SELECT * FROM {VALID_EVENTS} WHERE run_date IN {PUBLISHED_RUNS})
SELECT run_date, obj1, obj2, closest_approach_time, min_distance_km, max_relative_velocity_km_s
FROM taken JOIN (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run FROM taken GROUP BY run_date)
    USING (run_date)
WHERE next_run IS NULL OR closest_approach_time < next_run"""

COMPARE_RUNS_SQL = f"""
WITH forecasts AS MATERIALIZED {FORECASTS},
steps AS (
    SELECT run_date AS later, lag(run_date) OVER (ORDER BY run_date) AS earlier FROM forecasts GROUP BY run_date
    QUALIFY earlier IS NOT NULL),
matched AS (
    SELECT f.*, later, m.km AS match_km
    FROM steps JOIN forecasts f ON f.run_date IN (earlier, later)
    LEFT JOIN forecasts m ON m.run_date = if(f.run_date = later, earlier, later) AND m.obj1 = f.obj1 AND m.obj2 = f.obj2
        AND m.micros BETWEEN f.micros - 3600000000 AND f.micros + 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY later, f.run_date, f.obj1, f.obj2, f.micros ORDER BY abs(m.micros - f.micros), m.micros) = 1)
SELECT later AS run_date, obj1, obj2, closest_approach_time,
    CASE WHEN matched.run_date <> later THEN 'dropped' WHEN match_km IS NULL THEN 'new' ELSE 'repeated' END AS status,
    km AS min_distance_km, km - match_km AS distance_change_km
FROM matched WHERE matched.run_date = later OR (match_km IS NULL AND closest_approach_time >= later)"""

TRACK_ENCOUNTERS_SQL = f"""
SELECT obj1, obj2, min(closest_approach_time) AS first_time, max(closest_approach_time) AS last_time,
    count(DISTINCT run_date) AS run_count, min(run_date) AS first_run, max(run_date) AS last_run,
    first(min_distance_km ORDER BY run_date, min_distance_km) AS first_distance_km,
    first(min_distance_km ORDER BY run_date DESC, min_distance_km) AS last_distance_km,
    min(min_distance_km) AS min_distance_km
FROM {sessionise(PAIR_EVENTS, "obj1, obj2", "closest_approach_time")} GROUP BY obj1, obj2, session"""

RECURRING_PAIRS_SQL = f"""
SELECT run_date, obj1, obj2, count(*) AS approaches, min(closest_approach_time) AS first_time,
    max(closest_approach_time) AS last_time, median(gap / 6e7) AS median_gap_minutes, min(km) AS min_distance_km
FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY run_date, obj1, obj2 ORDER BY micros) AS gap FROM {FORECASTS})
GROUP BY ALL HAVING count(*) >= 3"""
