"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from outskirts.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_points_df(spark: SparkSession, positions) -> DataFrame:
    """Create a DataFrame of points, using the list index as ``point_id``."""
    return make_df(
        spark,
        [(i, float(x), float(y)) for i, (x, y) in enumerate(positions)],
        SCHEMAS["survey_points"],
    )


def make_vectors_df(spark: SparkSession, vectors) -> DataFrame:
    """Create a DataFrame of vectors, using the list index as ``id``."""
    rows = [(i, list(map(float, vector))) for i, vector in enumerate(vectors)]
    return make_df(spark, rows, "id bigint, coords array<double>")


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables, empty unless rows are given."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_by_key(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique.

    Each value is the remaining column, or a tuple if there are several.
    """
    rows = df.collect()
    values_by_key = {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_tables_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a tolerance, as summation order may vary."""
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files to verify that they are not read."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path in original_contents:
        path.write_text("corrupted on purpose for the test")
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
