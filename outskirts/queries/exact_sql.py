"""DuckDB reference SQL for the exact outlier queries, based on uncapped neighbor counts for every point."""

from outskirts.queries.common_sql import (
    HAS_POSITION,
    PICKUPS,
    SURVEY_POINTS,
    PARAM_GRID,
    SQUARED_DISTANCE,
    cell_class,
    distance_join_clause,
    neighborhoods,
    with_cells,
    with_neighbors,
)

PICKUPS_WITH_NEIGHBORS = with_neighbors(PICKUPS, "0.02")
SURVEY_POINTS_WITH_NEIGHBORS = with_neighbors(SURVEY_POINTS, "1")
COUNTS_BY_RADIUS = " UNION ALL ".join(
    f"SELECT {d}::DOUBLE AS d, pickup_id, neighbors FROM {with_neighbors(PICKUPS, d)}"
    for d in ("0.005", "0.01", "0.02", "0.04", "0.08")
)

EXACT_OUTLIERS = f"SELECT pickup_id, x, y, neighbors FROM {PICKUPS_WITH_NEIGHBORS} WHERE neighbors < 10"

EXACT_OUTLIER_COUNT = f"SELECT count(*) AS n_outliers FROM {SURVEY_POINTS_WITH_NEIGHBORS} WHERE neighbors < 3"

TOP_OUTLIERS = f"""
SELECT row_number() OVER (ORDER BY neighbors, pickup_id) AS place, *, count(*) OVER () AS n_outliers
FROM ({EXACT_OUTLIERS}) QUALIFY place <= 5"""

NEIGHBOR_COUNTS_CAPPED = (
    f"SELECT pickup_id, least(neighbors, 11) AS neighbors FROM {PICKUPS_WITH_NEIGHBORS}"
)

NEIGHBOR_PAIRS = f"""
SELECT a.point_id, b.point_id AS neighbor_id, {SQUARED_DISTANCE} AS squared_distance
FROM {distance_join_clause(SURVEY_POINTS, SURVEY_POINTS, "1")} WHERE a.point_id <> b.point_id"""

NEIGHBOR_COUNT_DISTRIBUTION = f"""
SELECT neighbors, count(*) AS n_points, (sum(count(*)) OVER (ORDER BY neighbors))::BIGINT AS n_at_most
FROM {SURVEY_POINTS_WITH_NEIGHBORS} GROUP BY neighbors"""

EXACT_PARAMETER_SWEEP = f"""
SELECT d, m, count(*) FILTER (neighbors < m) AS n_outliers
FROM {PARAM_GRID} LEFT JOIN ({COUNTS_BY_RADIUS}) USING (d) GROUP BY d, m"""

GRID_EXACT_AUDIT = " UNION ALL ".join(f"""
    SELECT '{rule}' AS cell_rule, cell_class, count(point_id) AS n_points,
           count(*) FILTER (neighbors < 3) AS n_outliers
    FROM {with_cells(SURVEY_POINTS_WITH_NEIGHBORS, "1", rule == "signed")}
    JOIN {neighborhoods(SURVEY_POINTS, "1", rule == "signed")} USING (cell_i, cell_j)
    RIGHT JOIN (SELECT unnest(['sure_outlier', 'uncertain', 'inlier']) AS cell_class)
      ON cell_class = {cell_class("3")}
    GROUP BY cell_class""" for rule in ("signed", "truncate"))

OUTLIERS_WITHIN_FLEET = f"""
SELECT pickup_id, fleet, neighbors AS fleet_neighbors,
       pickup_id IN (SELECT pickup_id FROM ({EXACT_OUTLIERS})) AS overall_outlier
FROM {with_neighbors(PICKUPS, "0.02", "fleet")} WHERE neighbors < 10"""

TIMED_PICKUPS = f"(SELECT * FROM {PICKUPS} WHERE event_time IS NOT NULL)"

SPACETIME_OUTLIERS = f"""
SELECT pickup_id, neighbors, pickup_id IN (
    SELECT pickup_id FROM {with_neighbors(TIMED_PICKUPS, "0.02")} WHERE neighbors < 3) AS at_any_time
FROM {with_neighbors(TIMED_PICKUPS, "0.02", "epoch_us(event_time)", "abs(a.trait - b.trait) <= 43200000000")}
WHERE neighbors < 3"""

PROBE_NOVELTY = f"""
WITH probes AS (SELECT * FROM probe_points WHERE {HAS_POSITION}),
counts AS (SELECT probe_id, count(*) AS n FROM {distance_join_clause("probes", PICKUPS, "0.02")} GROUP BY probe_id)
SELECT probe_id, CASE WHEN {HAS_POSITION} THEN least(coalesce(n, 0), 11) END AS neighbors,
       neighbors < 10 AS is_outlier
FROM probe_points LEFT JOIN counts USING (probe_id)"""

DEVICE_OUTLIER_RATES = f"""
SELECT device_id, count(*) AS n_points, count(*) FILTER (neighbors < 10) AS n_outliers,
       n_outliers / n_points AS outlier_share
FROM {PICKUPS_WITH_NEIGHBORS} GROUP BY device_id"""
