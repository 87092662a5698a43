"""DuckDB reference SQL for the grid queries."""

from outskirts.queries.common_sql import (
    HAS_POSITION,
    PICKUPS,
    SURVEY_POINTS,
    RADII,
    PARAM_GRID,
    bounds,
    cell_class,
    cell_index,
    cell_sizes,
    neighborhoods,
    with_cells,
)

POINT_COUNT = f"SELECT count(*) AS n_points FROM {PICKUPS}"

SPREAD_POINTS = f"SELECT point_id, x, y FROM {SURVEY_POINTS}"

POINT_SET_PROFILE = f"""
SELECT fleet, count(*) AS n_rows, count(*) FILTER (usable) AS n_points,
       count(DISTINCT (x + 0.0, y + 0.0)) FILTER (usable) AS n_positions,
       min(x) FILTER (usable) AS min_x, max(x) FILTER (usable) AS max_x,
       min(y) FILTER (usable) AS min_y, max(y) FILTER (usable) AS max_y
FROM (SELECT *, {HAS_POSITION} AS usable FROM pickups) GROUP BY fleet"""

POINT_CELLS = f"""
SELECT point_id, cell_i, cell_j,
       {cell_index("x", "1", signed=False)} AS trunc_i, {cell_index("y", "1", signed=False)} AS trunc_j
FROM {with_cells(SURVEY_POINTS, "1")}"""

CELL_SIZES = f"SELECT cell_i, cell_j, cell_size FROM {cell_sizes(PICKUPS, '0.02')}"

CELL_NEIGHBORHOODS = (
    f"SELECT cell_i, cell_j, cell_size, n3, n7 FROM {neighborhoods(SURVEY_POINTS, '1')}"
)

CELL_CLASSES = f"""
SELECT cell_i, cell_j, cell_size, n3, n7, {cell_class("10")} AS cell_class
FROM {neighborhoods(PICKUPS, "0.02")}"""

APPROX_OUTLIER_TOTALS = f"""
SELECT coalesce(sum(cell_size), 0)::BIGINT AS n_points, {bounds("10")} FROM {neighborhoods(PICKUPS, "0.02")}"""

SUSPECT_POINTS = f"""
SELECT pickup_id, x, y, cell_i, cell_j, cell_class
FROM {with_cells(PICKUPS, "0.02")} JOIN ({CELL_CLASSES}) USING (cell_i, cell_j) WHERE n3 <= 10"""

SMALLEST_CELLS = f"""
SELECT row_number() OVER (ORDER BY cell_size, cell_i, cell_j) AS place, * FROM ({CELL_SIZES})
QUALIFY place <= 5"""

HOTSPOT_CELLS = f"""
WITH totals AS MATERIALIZED {neighborhoods(PICKUPS, "0.02")}
SELECT row_number() OVER (ORDER BY n7 DESC, cell_i, cell_j) AS place, cell_i, cell_j, cell_size, n7
FROM totals a
WHERE NOT EXISTS (
    SELECT 1 FROM totals b
    WHERE b.cell_i BETWEEN a.cell_i - 3 AND a.cell_i + 3 AND b.cell_j BETWEEN a.cell_j - 3 AND a.cell_j + 3
      AND (-b.cell_size, b.cell_i, b.cell_j) < (-a.cell_size, a.cell_i, a.cell_j))
QUALIFY place <= 100"""

APPROX_PARAMETER_SWEEP = f"""
SELECT d, m, count(cell_size) AS n_cells, {bounds("m")}
FROM {PARAM_GRID} LEFT JOIN {neighborhoods(f"(FROM {PICKUPS}, {RADII})", "d", group="d")} ON grp = d
GROUP BY d, m"""

GRID_REFINEMENT = f"""
WITH levels AS (SELECT unnest(range(4)) AS h),
sized AS MATERIALIZED (
    SELECT h, {cell_index("x", "0.02", halvings="h")} AS i, {cell_index("y", "0.02", halvings="h")} AS j,
           count(*) AS cell_size
    FROM {PICKUPS}, levels GROUP BY ALL),
pairs AS (
    SELECT p.h, p.i, p.j, p.cell_size, abs(p.i - q.i) AS a, abs(p.j - q.j) AS b, q.cell_size AS other
    FROM (SELECT *, (j >> (h + 2)) + unnest([-1, 0, 1]) AS block_j
          FROM (SELECT *, (i >> (h + 2)) + unnest([-1, 0, 1]) AS block_i FROM sized)) p
    JOIN sized q ON q.h = p.h AND q.i >> (q.h + 2) = block_i AND q.j >> (q.h + 2) = block_j),
totals AS (
    SELECT h, i, j, cell_size,
           sum(other) FILTER ((a + 1) ** 2 + (b + 1) ** 2 <= 8 * 4 ** h) AS n3,
           sum(other) FILTER (greatest(a - 1, 0) ** 2 + greatest(b - 1, 0) ** 2 < 8 * 4 ** h) AS n7
    FROM pairs GROUP BY ALL)
SELECT h AS halvings, {bounds("10")} FROM levels LEFT JOIN totals USING (h) GROUP BY h"""
