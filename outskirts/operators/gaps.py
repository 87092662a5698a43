"""Impute missing vector elements from the k nearest complete vectors (based on Troyanskaya et al., 2001)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnan,
    nanvl,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from outskirts.functions.geometry import in_range
from outskirts.operators.frames import top_n_per_group
from outskirts.operators.skew import salted_join, sample_for_skew
from outskirts.operators.tile_joins import (
    compute_greedy_knn_bounds,
    find_knn_candidates,
)
from outskirts.operators.tiles import sort_by_z_order, build_tile_index
from outskirts.sources.scratch import materialize
from outskirts.validation import require_integer


def _median(values: Column, count: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(count - 1) // 2] + sorted_values[count // 2]) / 2


def impute_missing_coords(
    partial: DataFrame, complete: DataFrame, dims: int, n_donors: int
) -> DataFrame:
    """Replace each invalid ``coords`` element of the partial vectors with their donors' median in that dimension.

    Both tables must have a unique ``id``, and there must be at least ``n_donors`` complete vectors. Donors are the
    nearest complete vectors over the valid dimensions only, with no distance limit and ties broken by lowest id. The
    result also has ``donor_ids``, nearest first, and the number of imputed elements as ``n_filled``.

    Partial vectors are deduplicated before the search, and of identical complete vectors only the first ``n_donors``
    can be donors.
    """
    require_integer("n_donors", n_donors, at_least=1)
    # The kNN search ignores dimensions in which the probe is NaN.
    masked_coords = transform(
        "coords", lambda value: when(in_range(value), value).otherwise(math.nan)
    )
    partial = partial.select("id", masked_coords.alias("coords"))
    probes = materialize(
        sort_by_z_order(partial.groupBy("coords").agg(F.min("id").alias("id")), dims)
    )
    donor_pool = materialize(
        top_n_per_group(complete, n_donors, ["id"], ["coords"]).select("id", "coords")
    )

    index = build_tile_index(donor_pool, dims, n_donors)
    bounded = materialize(
        sort_by_z_order(
            probes.join(compute_greedy_knn_bounds(index, probes, n_donors), "id"), dims
        )
    )
    candidates = find_knn_candidates(
        index, bounded, n_donors, with_ties=True, sample=sample_for_skew(bounded)
    )
    nearest = top_n_per_group(
        candidates.dropna(subset="other_id"),
        n_donors,
        ["squared_distance", "other_id"],
        ["id"],
    )
    by_probe = salted_join(
        materialize(nearest), donor_pool.toDF("other_id", "values"), ["other_id"]
    ).groupBy("id")
    donors = by_probe.agg(
        sort_array(collect_list(struct("place", "other_id", "values"))).alias("donors")
    )

    def impute(value: Column, axis: Column) -> Column:
        return nanvl(
            value,
            _median(transform("donors", lambda donor: donor["values"][axis]), n_donors),
        )

    return salted_join(
        partial, donors.join(probes, "id").drop("id"), ["coords"], salt="id"
    ).select(
        "id",
        transform("coords", impute).alias("coords"),
        size(F.filter("coords", isnan)).cast("long").alias("n_filled"),
        col("donors.other_id").alias("donor_ids"),
    )
