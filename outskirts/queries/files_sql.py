"""DuckDB reference SQL for the file jobs, run against the source tables of the exported files."""

from outskirts.queries.common_sql import (
    DECIMAL_PATTERN,
    PARSED_LINES,
    SURVEY_POINTS,
    bounds,
    parse_decimal,
    neighborhoods,
    with_neighbors,
)

_RUN_CTES = f"""
parsed AS MATERIALIZED {PARSED_LINES},
files AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad FROM parsed GROUP BY ALL),
points AS MATERIALIZED (
    SELECT file_id, line_no, x, y, n_lines FROM parsed JOIN files USING (file_id) WHERE n_bad = 0)"""

_BAD_LINES_SECTION = "SELECT file_id, 'bad_lines' AS metric, 0::BIGINT AS place, n_bad AS n FROM files WHERE n_bad > 0"
_POINTS_SECTION = "SELECT file_id, 'points' AS metric, 0 AS place, n_lines AS n FROM files WHERE n_bad = 0"

_GRID_SECTION = f"""
SELECT file_id, unnest(['sure', 'uncertain']) AS metric, 0 AS place, unnest([sure_outliers, uncertain_points]) AS n
FROM (SELECT grp AS file_id, {bounds("m")} FROM grid GROUP BY grp)
UNION ALL BY NAME
(SELECT grp AS file_id, 'cell' AS metric, cell_i, cell_j, cell_size AS n,
        row_number() OVER (PARTITION BY grp ORDER BY cell_size, cell_i, cell_j) AS place
 FROM grid QUALIFY place <= 5)"""


def _exact_section(tie_breakers: str) -> str:
    return f"""
    SELECT file_id, 'outliers' AS metric, 0 AS place, count(*) FILTER (neighbors < 10) AS n
    FROM counted GROUP BY file_id
    UNION ALL BY NAME
    (SELECT file_id, 'outlier' AS metric, x, y, neighbors AS n,
            row_number() OVER (PARTITION BY file_id ORDER BY neighbors, {tie_breakers}) AS place
     FROM counted WHERE neighbors < 10 QUALIFY place <= 5)"""


def _union_sections(*sections: str) -> str:
    return " UNION ALL BY NAME ".join(sections)


def _split_lines(table: str) -> str:
    return rf"SELECT unnest(string_split_regex(text || chr(10), '\r\n|\r|\n')[:-2]) AS text FROM {table}"


OUTLIER_REPORT = f"""
WITH {_RUN_CTES},
counted AS MATERIALIZED {with_neighbors("(FROM points WHERE n_lines < 200000)", "0.02", "file_id")},
grid AS MATERIALIZED (SELECT *, 10 AS m FROM {neighborhoods("points", "0.02", group="file_id")})
SELECT file_id, metric, place, x, y, cell_i, cell_j, n
FROM ({_union_sections(_BAD_LINES_SECTION, _POINTS_SECTION, _exact_section("x, y"), _GRID_SECTION)})"""

APPROX_OUTLIER_REPORT = f"""
WITH {_RUN_CTES},
grid AS MATERIALIZED (SELECT *, 3 AS m FROM {neighborhoods("points", "1", signed=False, group="file_id")})
SELECT file_id, metric, place, cell_i, cell_j, n FROM ({_union_sections(_BAD_LINES_SECTION, _GRID_SECTION)})"""

EXACT_OUTLIER_REPORT = f"""
WITH {_RUN_CTES}, counted AS MATERIALIZED {with_neighbors("points", "0.02", "file_id")}
SELECT file_id, metric, place, x, y, n FROM ({_union_sections(_BAD_LINES_SECTION, _POINTS_SECTION, _exact_section("line_no"))})"""

OUTLIER_RUN_BATCH = rf"""
WITH {_RUN_CTES},
requests AS MATERIALIZED (
    SELECT DISTINCT request_id, file_id, n_lines, {parse_decimal("coalesce(arg_d, '1')")} AS d,
           CASE WHEN regexp_full_match(coalesce(arg_m, '3'), '[ \t]*[+-]?[0-9]{{1,9}}[ \t]*')
                THEN {parse_decimal("coalesce(arg_m, '3')")} END AS m,
           CASE WHEN d IS NULL OR d NOT BETWEEN 1e-6 AND 1e6 OR m IS NULL THEN 'bad_arguments'
                WHEN n_bad IS NULL THEN 'no_file' WHEN n_bad > 0 THEN 'bad_file' ELSE 'ok' END AS status
    FROM run_requests LEFT JOIN files USING (file_id)),
wanted AS (FROM points JOIN (SELECT DISTINCT file_id, d FROM requests WHERE status = 'ok') USING (file_id)),
answers AS (
    SELECT request_id, sum(cell_size)::BIGINT AS n_points, {bounds("m")}
    FROM requests JOIN {neighborhoods("wanted", "d", group="concat(file_id, ' ', d)")}
      ON grp = concat(file_id, ' ', d)
    WHERE status = 'ok' GROUP BY request_id)
SELECT request_id, status, n_points, sure_outliers, uncertain_points
FROM requests LEFT JOIN answers USING (request_id)"""

POINT_FILE_INGEST = f"SELECT file_id, line_no, x, y FROM {PARSED_LINES} WHERE good"

POINT_FILE_VALIDATION = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (good) AS n_good,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'fields') AS n_wrong_fields,
       count(*) FILTER (kind = 'number') AS n_bad_number, count(*) FILTER (kind = 'range') AS n_out_of_range,
       min(line_no) FILTER (NOT good) AS first_bad_line, bool_and(good) AS accepted
FROM (SELECT *, CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank' WHEN len(fields) <> 2 THEN 'fields'
                     WHEN NOT regexp_full_match(raw_line, '{DECIMAL_PATTERN},{DECIMAL_PATTERN}') THEN 'number'
                     WHEN NOT good THEN 'range' END AS kind
      FROM {PARSED_LINES})
GROUP BY file_id"""

POINT_FILE_EXPORT = f"SELECT x, y FROM {SURVEY_POINTS}"

DOCUMENT_FILE_SCAN = _split_lines("documents")

CORPUS_REPORT = f"""
WITH lines AS ({_split_lines("corpus_lines")})
SELECT (SELECT count(*) FROM lines) AS n_documents, count(*) AS n_words, avg(length(word)) AS avg_word_length
FROM (SELECT DISTINCT unnest(string_split(text, ' ')) AS word FROM lines)"""
