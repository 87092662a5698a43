"""Apply edits to a point set keyed by a unique ``point_id``: a 'put' upserts a point and a 'drop' deletes it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, desc, lit, when

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.operators.frames import top_n_per_group, union_by_name
from outskirts.operators.neighbors import outliers


def is_valid_edit() -> Column:
    """Return a predicate that is true for a drop, or for a put with valid coordinates. Never null."""
    kind = col("edit_kind")
    return kind.eqNullSafe("drop") | (kind.eqNullSafe("put") & has_valid_coordinates())


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each point's latest valid edit, breaking ties by highest ``edit_id``. Drops have null ``x`` and ``y``."""
    position = [when(col("edit_kind") == "put", col(axis)).alias(axis) for axis in "xy"]
    valid_edits = edits.filter(is_valid_edit()).select(
        "point_id", *position, "edited_at", "edit_id"
    )
    return top_n_per_group(
        valid_edits, 1, [desc("edited_at"), desc("edit_id")], ["point_id"]
    ).drop("place")


def apply_edits(points: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_edits`` to the points."""
    unchanged = points.join(latest_edits, "point_id", "left_anti")
    return union_by_name(unchanged, latest_edits.filter(col("x").isNotNull())).select(
        "point_id", "x", "y"
    )


def find_status_changes(
    before: DataFrame, after: DataFrame, radius: float, min_neighbors: int
) -> DataFrame:
    """Return the points whose status ('absent', 'outlier' or 'inlier') differs between two versions of a point set."""
    versions = union_by_name(
        before.withColumn("is_after", lit(False)),
        after.withColumn("is_after", lit(True)),
    )
    outliers_df = outliers(versions, radius, min_neighbors, ["is_after"])

    def status(in_version: Column) -> Column:
        return (
            when(bool_or(in_version & col("neighbors").isNotNull()), "outlier")
            .when(bool_or(in_version), "inlier")
            .otherwise("absent")
        )

    is_after = col("is_after")
    return (
        union_by_name(versions, outliers_df)
        .groupBy("point_id")
        .agg(
            status(~is_after).alias("status_before"),
            status(is_after).alias("status_after"),
        )
        .filter(col("status_before") != col("status_after"))
    )
