"""Shared DuckDB SQL fragments used to build the reference queries."""

HAS_POSITION = "coalesce(abs(x) < 1e9 AND abs(y) < 1e9, false)"
PICKUPS = f"(SELECT * FROM pickups WHERE {HAS_POSITION})"
SURVEY_POINTS = f"(SELECT * FROM survey_points WHERE {HAS_POSITION})"
RADII = "(SELECT unnest([0.005, 0.01, 0.02, 0.04, 0.08])::DOUBLE AS d)"
PARAM_GRID = f"(SELECT d, unnest([3, 10, 30])::BIGINT AS m FROM {RADII})"
SQUARED_DISTANCE = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
DECIMAL_PATTERN = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
WORDS = "(SELECT * EXCLUDE (text), unnest(string_split(text, ' ')) AS word FROM corpus_lines)"


def parse_decimal(text: str) -> str:
    """Return an expression that parses a decimal, allowing surrounding spaces and tabs. Invalid input yields null."""
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN try_cast(trim({text}, ' ' || chr(9)) AS DOUBLE) END"


PARSED_LINES = f"""(
    SELECT *, len(fields) = 2 AND {HAS_POSITION} AS good
    FROM (SELECT *, {parse_decimal("fields[1]")} AS x, {parse_decimal("fields[2]")} AS y
          FROM (SELECT *, string_split(raw_line, ',') AS fields FROM point_lines)))"""


def cell_index(
    coord: str, radius: str, signed: bool = True, halvings: str = "0"
) -> str:
    """Return an expression for the grid cell index of a coordinate."""
    index = f"trunc({coord} / (({radius})::DOUBLE / (2 * sqrt(2::DOUBLE)) / pow(2, {halvings})))::BIGINT"
    return f"({index} - ({coord} < 0)::BIGINT)" if signed else index


def with_cells(points: str, radius: str, signed: bool = True) -> str:
    """Return a subquery that adds ``cell_i`` and ``cell_j`` to the points."""
    i, j = (cell_index(axis, radius, signed) for axis in "xy")
    return f"(SELECT *, {i} AS cell_i, {j} AS cell_j FROM {points})"


def cell_sizes(points: str, radius: str, signed: bool = True, group: str = "0") -> str:
    """Return a subquery that counts the points in each non-empty cell per ``grp``."""
    points_with_cells = with_cells(points, radius, signed)
    return f"(SELECT {group} AS grp, cell_i, cell_j, count(*) AS cell_size FROM {points_with_cells} GROUP BY ALL)"


def neighborhoods(
    points: str, radius: str, signed: bool = True, group: str = "0"
) -> str:
    """Return a subquery that extends ``cell_sizes`` with the 3x3 (``n3``) and 7x7 (``n7``) neighborhood counts."""
    return f"""(
    WITH sized AS MATERIALIZED {cell_sizes(points, radius, signed, group)}
    SELECT a.grp, a.cell_i, a.cell_j, a.cell_size,
           (sum(b.cell_size) FILTER (abs(di) <= 1 AND abs(dj) <= 1))::BIGINT AS n3, sum(b.cell_size)::BIGINT AS n7
    FROM (SELECT *, unnest(range(-3, 4)) AS dj FROM (SELECT *, unnest(range(-3, 4)) AS di FROM sized)) a
    JOIN sized b ON b.grp = a.grp AND b.cell_i = a.cell_i + di AND b.cell_j = a.cell_j + dj
    GROUP BY ALL)"""


def cell_class(min_neighbors: str) -> str:
    """Return an expression that classifies a cell by its ``n3`` and ``n7`` counts."""
    return f"CASE WHEN n7 <= {min_neighbors} THEN 'sure_outlier' WHEN n3 <= {min_neighbors} THEN 'uncertain' ELSE 'inlier' END"


def bounds(min_neighbors: str) -> str:
    """Return the ``sure_outliers`` and ``uncertain_points`` aggregate expressions over ``neighborhoods``."""
    return f"""coalesce(sum(cell_size) FILTER (n7 <= {min_neighbors}), 0)::BIGINT AS sure_outliers,
    coalesce(sum(cell_size) FILTER (n3 <= {min_neighbors} AND n7 > {min_neighbors}), 0)::BIGINT AS uncertain_points"""


def distance_join_clause(left: str, right: str, radius: str) -> str:
    """Return a FROM clause joining rows ``a`` and ``b`` closer than ``radius``.

    Candidate pairs come from an equi-join on grid blocks slightly wider than the radius.
    """
    d = f"({radius})::DOUBLE"
    return f"""
    (SELECT *, floor(y / (1.01 * {d}))::BIGINT + unnest([-1, 0, 1]) AS block_y
     FROM (SELECT *, floor(x / (1.01 * {d}))::BIGINT + unnest([-1, 0, 1]) AS block_x FROM {left})) a
    JOIN {right} b
      ON a.block_x = floor(b.x / (1.01 * {d}))::BIGINT AND a.block_y = floor(b.y / (1.01 * {d}))::BIGINT
     AND {SQUARED_DISTANCE} < {d} * {d}"""


def with_neighbors(
    points: str,
    radius: str,
    match_expr: str = "0",
    join_condition: str = "a.trait IS NOT DISTINCT FROM b.trait",
) -> str:
    """Return a subquery that adds each point's uncapped ``neighbors`` count.

    Only pairs that satisfy ``join_condition`` are counted. The condition can refer to ``match_expr`` as ``trait``.
    """
    return f"""(
    WITH members AS MATERIALIZED (SELECT *, {match_expr} AS trait FROM {points}),
    sites AS MATERIALIZED (SELECT x, y, trait, count(*) AS copies FROM members GROUP BY ALL),
    counts AS (
        SELECT a.x, a.y, a.trait, sum(b.copies)::BIGINT - 1 AS neighbors
        FROM {distance_join_clause("sites", "sites", radius)} AND {join_condition} GROUP BY ALL)
    SELECT members.* EXCLUDE (trait), counts.neighbors FROM members JOIN counts
      ON counts.x = members.x AND counts.y = members.y AND counts.trait IS NOT DISTINCT FROM members.trait)"""
