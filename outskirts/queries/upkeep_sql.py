"""DuckDB reference SQL for the expected final state of the stored tables, fully recomputed from the inputs."""

from outskirts.queries.common_sql import (
    HAS_POSITION,
    PICKUPS,
    SURVEY_POINTS,
    WORDS,
    cell_sizes,
    with_neighbors,
)

OUTLIER_REMOVAL = f"""
SELECT pickup_id, device_id, fleet, x, y FROM {with_neighbors(f"(SELECT DISTINCT * FROM {PICKUPS})", "0.02")}
WHERE neighbors >= 10"""

EDITED_POINTS = f"""
WITH winners AS (
    FROM survey_edits WHERE edit_kind = 'drop' OR (edit_kind = 'put' AND {HAS_POSITION})
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT point_id, x, y, 'kept' AS origin FROM {SURVEY_POINTS} ANTI JOIN winners USING (point_id)
UNION ALL
SELECT point_id, x, y, CASE WHEN point_id IN (SELECT point_id FROM {SURVEY_POINTS}) THEN 'moved' ELSE 'added' END
FROM winners WHERE edit_kind = 'put'"""

CELL_SIZE_MERGE = f"""
SELECT cell_i, cell_j, coalesce(earlier.cell_size, 0) AS size_before, coalesce(later.cell_size, 0) AS size_after
FROM {cell_sizes(SURVEY_POINTS, "1")} earlier FULL JOIN {cell_sizes(f"({EDITED_POINTS})", "1")} later USING (cell_i, cell_j)"""


def _outlier_status_sql(points: str) -> str:
    return f"(SELECT point_id, if(neighbors < 3, 'outlier', 'inlier') AS status FROM {with_neighbors(points, '1')})"


OUTLIER_STATUS_CHANGES = f"""
SELECT point_id, coalesce(earlier.status, 'absent') AS status_before,
       coalesce(later.status, 'absent') AS status_after
FROM {_outlier_status_sql(SURVEY_POINTS)} earlier FULL JOIN {_outlier_status_sql(f"({EDITED_POINTS})")} later USING (point_id)
WHERE status_before <> status_after"""

WORD_COUNT_MERGE = f"""
SELECT word, count(*) FILTER (arrival_time < TIMESTAMP '2025-03-10') AS n_before, count(*) AS n
FROM {WORDS} GROUP BY word"""

REPAIRED_TRACKS = f"""
WITH linked AS (
    SELECT *, lag(x) OVER track AS x0, lag(y) OVER track AS y0, epoch_us(lag(event_time) OVER track) AS t0,
           lead(x) OVER track AS x1, lead(y) OVER track AS y1, epoch_us(lead(event_time) OVER track) AS t1
    FROM (SELECT DISTINCT * FROM {PICKUPS} WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
    WINDOW track AS (PARTITION BY device_id ORDER BY event_time, pickup_id)),
judged AS (
    SELECT *, 0.3::DOUBLE * 0.3::DOUBLE AS reach, if(t1 = t0, 0.5, (epoch_us(event_time) - t0) / (t1 - t0)) AS f,
           coalesce((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0) < reach
                    AND (x - x0) * (x - x0) + (y - y0) * (y - y0) >= reach
                    AND (x - x1) * (x - x1) + (y - y1) * (y - y1) >= reach, false) AS is_spike
    FROM linked)
SELECT pickup_id, device_id, is_spike,
       if(is_spike, x0 + f * (x1 - x0), x) AS x, if(is_spike, y0 + f * (y1 - y0), y) AS y
FROM judged"""
