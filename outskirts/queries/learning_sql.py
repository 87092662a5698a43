"""DuckDB reference SQL for tuning the radius and neighbor threshold."""

from outskirts.queries.common_sql import PARAM_GRID
from outskirts.queries.exact_sql import COUNTS_BY_RADIUS

LATEST_REVIEWS = """(
    SELECT pickup_id, is_bad, reviewed_at FROM pickup_reviews WHERE is_bad IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pickup_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

TUNED_OUTLIER_PARAMETERS = f"""
WITH labeled AS (SELECT DISTINCT * FROM ({COUNTS_BY_RADIUS}) JOIN {LATEST_REVIEWS} USING (pickup_id)),
scored AS (
    SELECT d, m, count(*) FILTER (is_bad AND neighbors < m) AS hits,
           count(*) FILTER (NOT is_bad AND neighbors < m) AS false_alarms,
           count(*) FILTER (is_bad AND neighbors >= m) AS misses,
           CASE WHEN hits > 0 THEN 2 * hits / (2 * hits + false_alarms + misses) ELSE 0 END AS f1
    FROM {PARAM_GRID} LEFT JOIN labeled USING (d) GROUP BY d, m)
SELECT *, row_number() OVER (ORDER BY f1 DESC, d, m) = 1 AS chosen FROM scored"""
