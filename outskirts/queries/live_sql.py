"""DuckDB reference SQL for the final results of the streaming jobs, computed in batch over the full tables."""

from outskirts.queries.common_sql import (
    HAS_POSITION,
    PARSED_LINES,
    PICKUPS,
    WORDS,
    bounds,
    cell_class,
    cell_sizes,
    neighborhoods,
    with_cells,
    with_neighbors,
)
from outskirts.queries.exact_sql import TIMED_PICKUPS

_ON_TIME = "arrival_time BETWEEN event_time AND event_time + INTERVAL 1 HOUR"
_IN_PRECEDING_DAY = "a.trait - b.trait BETWEEN 0 AND 86400000000"

FILE_TOTALS = f"""
SELECT file_id, count(*) FILTER (good) AS n_points, count(*) FILTER (NOT good) AS n_bad_lines,
       min(x) FILTER (good) AS min_x, max(x) FILTER (good) AS max_x,
       min(y) FILTER (good) AS min_y, max(y) FILTER (good) AS max_y
FROM {PARSED_LINES} GROUP BY file_id"""

DISTINCT_CELL_SIZES = f"""
SELECT cell_i, cell_j, cell_size FROM {cell_sizes(f"(SELECT DISTINCT * FROM {PICKUPS})", "0.02")}"""

DAILY_OUTLIER_TOTALS = f"""
SELECT grp AS event_day, sum(cell_size)::BIGINT AS n_points, {bounds("3")}
FROM {neighborhoods(f"(FROM {PICKUPS} WHERE {_ON_TIME})", "0.02", group="event_time::DATE")} GROUP BY grp"""

SLIDING_OUTLIERS = f"""
SELECT pickup_id, neighbors
FROM {with_neighbors(TIMED_PICKUPS, "0.02", "epoch_us(event_time)", _IN_PRECEDING_DAY)} WHERE neighbors < 3"""

PROBE_ALERTS = f"""
SELECT *, {cell_class("10")} AS alert FROM (
    SELECT probe_id, a.cell_i, a.cell_j,
           1 + coalesce(sum(cell_size) FILTER (
               abs(a.cell_i - b.cell_i) <= 1 AND abs(a.cell_j - b.cell_j) <= 1), 0)::BIGINT AS n3,
           1 + coalesce(sum(cell_size), 0)::BIGINT AS n7
    FROM (SELECT *, unnest(range(-3, 4)) AS di FROM (SELECT *, unnest(range(-3, 4)) AS dj
          FROM {with_cells(f"(FROM probe_points WHERE {HAS_POSITION})", "0.02")})) a
    LEFT JOIN {cell_sizes(PICKUPS, "0.02")} b ON b.cell_i = a.cell_i + di AND b.cell_j = a.cell_j + dj
    GROUP BY ALL)
WHERE n3 <= 10"""

WORDS_FIRST_SEEN = f"SELECT word, count(*) AS n, min(arrival_time) AS first_seen FROM {WORDS} GROUP BY word"

HOURLY_VOCABULARY = f"""
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_documents
    FROM corpus_lines WHERE {_ON_TIME} GROUP BY ALL),
counts AS (
    SELECT date_trunc('hour', event_time) AS hour_start, word, count(*) AS n
    FROM {WORDS} WHERE {_ON_TIME} GROUP BY ALL)
SELECT hour_start, n_documents, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       avg(length(word)) AS avg_word_length
FROM hours LEFT JOIN counts USING (hour_start) GROUP BY ALL"""
