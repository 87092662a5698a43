"""Rankings, rates and cross-checks built on exact outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from outskirts.functions.geometry import CELL_COLUMNS, CELL_CLASSES, CELL_RULES
from outskirts.operators.frames import (
    sum_by_key,
    count_rows,
    top_n_per_group,
    build_param_grid,
    union_by_name,
)
from outskirts.operators.grid import cell_sizes, classify_cells
from outskirts.operators.neighbors import outliers
from outskirts.sources.scratch import materialize


def find_most_isolated(
    points: DataFrame,
    radius: float,
    min_neighbors: int,
    limit: int,
    ties: Sequence[str],
) -> DataFrame:
    """Return the outliers with the fewest neighbors, with their rank as ``place`` and the total outlier count."""
    outlier_points = materialize(outliers(points, radius, min_neighbors))
    n_outliers = count_rows(outlier_points, "n").scalar()
    return top_n_per_group(outlier_points, limit, ["neighbors", *ties]).withColumn(
        "n_outliers", n_outliers
    )


def compute_outlier_rates(
    points: DataFrame, radius: float, min_neighbors: int, group_column: str
) -> DataFrame:
    """Compute the fraction of outliers for each value of ``group_column``. Neighbors may come from any group."""
    points = points.select(group_column, "x", "y")
    outlier_points = outliers(points, radius, min_neighbors)
    counts = sum_by_key(
        points.select(group_column, lit(1).alias("n_points")),
        outlier_points.select(group_column, lit(1).alias("n_outliers")),
        by=[group_column],
    )
    return counts.withColumn("outlier_share", col("n_outliers") / col("n_points"))


def flag_global_outliers(
    local_outliers: DataFrame,
    points: DataFrame,
    radius: float,
    min_neighbors: int,
    name: str,
    among: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column ``name`` indicating which ``local_outliers`` are also outliers among all points.

    If ``local_outliers`` is materialized, pass it as ``among`` too: only its positions are then evaluated, which saves
    a scan and a shuffle of all points. For ``sample``, see ``outliers``.
    """
    candidate_positions = None if among is None else among.select("x", "y").distinct()
    outlier_positions = outliers(
        points.select("x", "y"),
        radius,
        min_neighbors,
        among=candidate_positions,
        sample=sample,
    ).distinct()
    outlier_flags = outlier_positions.select("x", "y", lit(True).alias(name))
    return local_outliers.join(outlier_flags, ["x", "y"], "left").fillna(False, [name])


def audit_grid(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Count the points and exact outliers for each combination of cell rule and cell class."""
    points = points.select("x", "y")

    def compute_sizes_by_rule(df: DataFrame) -> DataFrame:
        return union_by_name(
            *(
                cell_sizes(df, radius, rule).withColumn("cell_rule", lit(rule))
                for rule in CELL_RULES
            )
        )

    classified_cells = classify_cells(
        compute_sizes_by_rule(points), min_neighbors, ["cell_rule"]
    )
    outlier_counts = compute_sizes_by_rule(
        materialize(outliers(points, radius, min_neighbors))
    )
    counts = classified_cells.join(
        outlier_counts.withColumnRenamed("cell_size", "n_outliers"),
        [*CELL_COLUMNS, "cell_rule"],
        "left",
    )
    return sum_by_key(
        counts.select(
            "cell_rule", "cell_class", col("cell_size").alias("n_points"), "n_outliers"
        ),
        build_param_grid(
            points.sparkSession, cell_rule=CELL_RULES, cell_class=CELL_CLASSES
        ),
        by=["cell_rule", "cell_class"],
    )
