"""Brute-force DuckDB SQL versions of the exact vector queries. Only suitable for small tables."""


def _vectors(
    table: str, id_col: str, vector_col: str, dims: int, abs_limit: str
) -> str:
    projections = ", ".join(
        f"{vector_col}[{axis}]::DOUBLE AS v{axis}" for axis in range(1, dims + 1)
    )
    is_valid = f"len(list_filter({vector_col}, lambda v: abs(v::DOUBLE) < {abs_limit})) = {dims}"
    return f"(SELECT {id_col}, {projections} FROM {table} WHERE len({vector_col}) = {dims} AND {is_valid})"


def _squared_distance_sql(dims: int, excluded_axis: int = 0) -> str:
    axes = (axis for axis in range(1, dims + 1) if axis != excluded_axis)
    return " + ".join(
        f"(a.v{axis} - b.v{axis}) * (a.v{axis} - b.v{axis})" for axis in axes
    )


_FEATURES = _vectors("feature_vectors", "vector_id", "coords", 8, "1e9")
_EMBEDDINGS = _vectors("embeddings", "vec_id", "embedding", 64, "'inf'::DOUBLE")

VECTOR_OUTLIERS = f"""
WITH vectors AS MATERIALIZED {_FEATURES}
SELECT a.vector_id, count(*) - 1 AS neighbors FROM vectors a JOIN vectors b ON {_squared_distance_sql(8)} < 1
GROUP BY a.vector_id HAVING neighbors < 3"""

_LEAVE_ONE_OUT_COUNTS = " UNION ALL ".join(
    f"""
    SELECT a.vector_id, {axis}::BIGINT AS left_out, least(count(*) - 1, 4) AS neighbors, count(*) > 3 AS explains
    FROM outliers a JOIN vectors b ON {_squared_distance_sql(8, axis)} < 1 GROUP BY a.vector_id"""
    for axis in range(1, 9)
)

VECTOR_OUTLIER_EXPLANATIONS = f"""
WITH vectors AS MATERIALIZED {_FEATURES},
outliers AS MATERIALIZED (FROM vectors SEMI JOIN ({VECTOR_OUTLIERS}) USING (vector_id))
{_LEAVE_ONE_OUT_COUNTS}"""

EMBEDDING_OUTLIERS = f"""
WITH vectors AS MATERIALIZED {_EMBEDDINGS}
SELECT a.vec_id, least(count(*) - 1, 4) AS neighbors, count(*) <= 3 AS is_outlier
FROM vectors a JOIN vectors b ON {_squared_distance_sql(64)} < 1.2::DOUBLE * 1.2::DOUBLE GROUP BY a.vec_id"""

_NULL_SAFE_SQUARED_DISTANCE = " + ".join(
    f"coalesce((a.coords[{i}] - b.coords[{i}]) * (a.coords[{i}] - b.coords[{i}]), 0)"
    for i in range(1, 9)
)
_IMPUTED_COORDS = ", ".join(
    f"coalesce(coords[{axis}], median(given[{axis}]))" for axis in range(1, 9)
)

FILLED_VECTORS = f"""
WITH known AS MATERIALIZED (
    SELECT vector_id, list_transform(coords, lambda v: CASE WHEN abs(v) < 1e9 THEN v END) AS coords
    FROM feature_vectors WHERE len(coords) = 8
), complete AS MATERIALIZED (
    FROM known WHERE list_count(coords) = 8
), donors AS (
    SELECT a.*, b.vector_id AS donor_id, b.coords AS given,
        row_number() OVER (PARTITION BY a.vector_id ORDER BY {_NULL_SAFE_SQUARED_DISTANCE}, b.vector_id) AS place
    FROM known a, complete b WHERE list_count(a.coords) BETWEEN 1 AND 7 QUALIFY place <= 3
)
SELECT *, 0::BIGINT AS n_filled, []::BIGINT[] AS donor_ids FROM complete
UNION ALL SELECT vector_id, [{_IMPUTED_COORDS}], 8 - list_count(coords), list(donor_id ORDER BY place)
FROM donors GROUP BY vector_id, coords HAVING count(*) = 3"""
