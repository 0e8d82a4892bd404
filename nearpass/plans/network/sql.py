"""Reference SQL for the network jobs. See :mod:`nearpass.plans.sql`."""

from nearpass.plans.sql import PAIR_EVENTS, components

ENCOUNTER_COMPONENTS_SQL = f"""
SELECT node AS satnum, component AS component_id, size AS component_size, degree AS partners
FROM {components(f"(SELECT obj1 AS a, obj2 AS b FROM {PAIR_EVENTS} WHERE min_distance_km < 1)")}"""

# Power iteration; 200 iterations reduce the error to less than 1e-14 of its initial value.
ENCOUNTER_CENTRALITY_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count(*) OVER node AS partners, (sum(weight) OVER node)::BIGINT AS total_weight,
        count(DISTINCT a) OVER () AS n
    FROM (
        SELECT unnest([obj1, obj2]) AS a, unnest([obj2, obj1]) AS b,
            count(DISTINCT closest_approach_time::DATE) AS weight
        FROM {PAIR_EVENTS} GROUP BY obj1, obj2)
    WINDOW node AS (PARTITION BY a)),
scores(step, satnum, score) AS (
    SELECT DISTINCT 0, a, 1 / n FROM edges
    UNION ALL
    SELECT step + 1, b, 0.15 / n + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN edges ON a = satnum WHERE step < 200 GROUP BY step, b, n)
SELECT DISTINCT satnum, partners, total_weight, score FROM scores JOIN edges ON a = satnum WHERE step = 200"""
