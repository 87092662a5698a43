"""DuckDB reference SQL for quadtree tiling, which counts the points in every tile at every level."""

from outskirts.queries.common_sql import PICKUPS, cell_sizes

BALANCED_POINT_TILES = f"""
WITH sized AS MATERIALIZED {cell_sizes(PICKUPS, "0.02")},
squares AS (
    SELECT cell_i, cell_j, tile_level, floor(cell_i / pow(2, tile_level))::BIGINT AS tile_i,
        floor(cell_j / pow(2, tile_level))::BIGINT AS tile_j, cell_size
    FROM sized, range(39) levels(tile_level)
), counted AS (
    SELECT *, (sum(cell_size) OVER (PARTITION BY tile_level, tile_i, tile_j))::BIGINT AS n_points FROM squares
), tiles AS (
    SELECT DISTINCT tile_level, tile_i, tile_j, n_points, 1::BIGINT << tile_level AS side
    FROM counted WHERE n_points <= 1000 OR tile_level = 0
    QUALIFY tile_level = max(tile_level) OVER (PARTITION BY cell_i, cell_j)
)
SELECT tile_level, tile_i, tile_j, n_points, (sum(cell_size) - n_points)::BIGINT AS n_margin
FROM tiles JOIN sized
  ON cell_i BETWEEN tile_i * side - 3 AND (tile_i + 1) * side + 2
 AND cell_j BETWEEN tile_j * side - 3 AND (tile_j + 1) * side + 2
GROUP BY tile_level, tile_i, tile_j, n_points"""
