"""Reference SQL for the parts of the ML jobs that can be expressed in SQL. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.forecasts.sql import FORECASTS
from nearpass.plans.sql import PUBLISHED_RUNS, SETS_BY_EPOCH

LEARN_DECAY_TREND_SQL = f"""
WITH heights AS (
    SELECT satnum, epoch, axis - 6371 AS height,
        (epoch_us(epoch) - epoch_us(max(epoch) OVER (PARTITION BY satnum))) / 864e8 AS day
    FROM {SETS_BY_EPOCH}),
lines AS (
    SELECT satnum, regr_slope(height, day) AS slope, regr_intercept(height, day) AS now FROM heights
    GROUP BY satnum HAVING count(*) >= 3)
SELECT satnum, count(*) AS set_count, max(epoch) AS last_epoch, slope AS slope_km_per_day,
    now + 7 * slope AS forecast_height_km, sqrt(avg((height - now - slope * day) ** 2)) AS rmse_km
FROM heights JOIN lines USING (satnum) GROUP BY satnum, slope, now"""

PERSISTENCE_OUTCOMES_SQL = f"""
WITH forecasts AS MATERIALIZED {FORECASTS}
SELECT run_date, obj1, obj2, closest_approach_time, EXISTS (
    SELECT 1 FROM forecasts n
    WHERE n.run_date = f.run_date + 1 AND n.obj1 = f.obj1 AND n.obj2 = f.obj2 AND abs(n.micros - f.micros) <= 3600000000
    ) AS persisted
FROM forecasts f
WHERE run_date >= DATE '2025-12-31' AND run_date + 1 IN {PUBLISHED_RUNS} AND closest_approach_time >= run_date + 1"""
