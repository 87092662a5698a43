"""DuckDB reference SQL for the nearest-neighbor queries. Uses brute force, so it only suits small tables."""

from outskirts.queries.common_sql import (
    PICKUPS,
    SURVEY_POINTS,
    SQUARED_DISTANCE,
    distance_join_clause,
)
from outskirts.queries.exact_sql import SURVEY_POINTS_WITH_NEIGHBORS

KNN_DISTANCES = f"""
SELECT point_id, sqrt(closest[2]) AS nearest_distance, sqrt(closest[4]) AS mth_distance
FROM (SELECT a.point_id, min({SQUARED_DISTANCE}, 4) AS closest FROM {SURVEY_POINTS} a, {SURVEY_POINTS} b GROUP BY a.point_id)"""

# Score pickups with at least ten neighbors in the radius from the distance join; the rest fall back to a cross join.
_SCORED_PICKUPS = f"""(
    WITH sites AS MATERIALIZED (SELECT DISTINCT x, y FROM {PICKUPS}),
    crowded AS MATERIALIZED (
        SELECT a.x, a.y, min({SQUARED_DISTANCE}, 11)[11] AS score
        FROM {distance_join_clause("sites", PICKUPS, "0.02")} GROUP BY a.x, a.y HAVING count(*) >= 11),
    lonely AS (
        SELECT a.x, a.y, min({SQUARED_DISTANCE}, 11)[11] AS score
        FROM (FROM sites ANTI JOIN crowded USING (x, y)) a, {PICKUPS} b GROUP BY a.x, a.y)
    SELECT pickup_id, score FROM {PICKUPS} JOIN (FROM crowded UNION ALL FROM lonely) USING (x, y))"""

TOP_KNN_OUTLIERS = f"""
SELECT row_number() OVER (ORDER BY score DESC, pickup_id) AS place, pickup_id, sqrt(score) AS mth_distance
FROM {_SCORED_PICKUPS} WHERE score IS NOT NULL QUALIFY place <= 100"""

RADIUS_FOR_OUTLIER_SHARE = f"""
SELECT d, 50 * n_outliers <= n_points AS reached, n_points, n_outliers
FROM (SELECT d, count(pickup_id) AS n_points,
             count(pickup_id) FILTER (score IS NULL OR score >= d * d) AS n_outliers
      FROM (SELECT unnest(range(1, 1001)) / 1000::DOUBLE AS d) LEFT JOIN {_SCORED_PICKUPS} ON true GROUP BY d)
WHERE reached OR d = 1 ORDER BY d LIMIT 1"""

NEAREST_INLIER = f"""
WITH counted AS MATERIALIZED {SURVEY_POINTS_WITH_NEIGHBORS},
outliers AS (SELECT * FROM counted WHERE neighbors < 3),
pairs AS NOT MATERIALIZED (
    SELECT a.point_id, b.point_id AS inlier_id, {SQUARED_DISTANCE} AS squared
    FROM outliers a, counted b WHERE b.neighbors >= 3),
shortest AS (SELECT point_id, min(squared) AS squared FROM pairs GROUP BY point_id)
SELECT point_id, min(inlier_id) AS inlier_id, sqrt(min(squared)) AS distance
FROM outliers LEFT JOIN (FROM pairs JOIN shortest USING (point_id, squared)) USING (point_id) GROUP BY point_id"""

LOCAL_OUTLIER_FACTOR = f"""
WITH ranges AS MATERIALIZED (
    SELECT a.point_id, a.x, a.y, min({SQUARED_DISTANCE}, 11)[11] AS squared_range
    FROM {SURVEY_POINTS} a, {SURVEY_POINTS} b GROUP BY ALL),
near AS MATERIALIZED (
    SELECT a.point_id, b.point_id AS other, {SQUARED_DISTANCE} AS squared
    FROM ranges a JOIN ranges b ON {SQUARED_DISTANCE} <= a.squared_range WHERE a.point_id <> b.point_id
    QUALIFY row_number() OVER (PARTITION BY a.point_id ORDER BY squared, other) <= 10),
reaches AS MATERIALIZED (
    SELECT near.point_id, 1e-10 + avg(sqrt(greatest(squared, squared_range))) AS reach
    FROM near JOIN ranges ON ranges.point_id = other GROUP BY ALL)
SELECT near.point_id, avg(p.reach / o.reach) AS factor
FROM near JOIN reaches p ON p.point_id = near.point_id JOIN reaches o ON o.point_id = other GROUP BY ALL"""
