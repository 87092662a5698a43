"""Test SimHash and embedding near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from outskirts.llm import crowds, embedding_dedup, groups, pivot_index, queries, simhash
from outskirts.operators import skew
from outskirts.sources.scratch import materialize
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import (
    make_arrow_table,
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_multiset,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows):
    """Return each row's fingerprint and the index of the first row in its duplicate group."""
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    return fingerprints, brute_force.connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )


def min_ids_by_label(ids, labels):
    return [
        min(
            (
                i
                for i, row_label in zip(ids, labels)
                if row_label == label and i is not None
            ),
            default=None,
        )
        for label in labels
    ]


def make_near_duplicate_chain():
    """Return rows in which consecutive texts differ by a small edit but the first and last are dissimilar."""
    words = generate_text("chain", 400).split()
    return [
        (500 - step, " ".join(words[:-step] + generate_text("new", 200).split()[:step]))
        for step in range(1, 150)
    ]


@pytest.mark.parametrize(
    "links_per_task", [10**6, 60], ids=["at once", "by contraction"]
)
def test_connected_components_of_path_star_and_isolated_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(groups, "LINKS_PER_TASK", links_per_task)
    edges = (
        [(i, i + 1) for i in range(99)]
        + [(100, i) for i in range(101, 160)]
        + [(-1, -2), (-2, -1), (-5, -5)]
    )
    labels = collect_by_key(
        groups.connected_components(
            make_df(spark, edges, "node bigint, other_node bigint")
        )
    )
    components = sorted(
        sorted(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    )
    assert components == [[-2, -1], list(range(100)), list(range(100, 160))]


@given(st.integers(0, 10**12), st.sets(st.integers(0, 63), max_size=8))
def test_every_pair_within_radius_shares_a_shard(n_fingerprints, differing_bits):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(
        mask & diff_mask == 0
        for mask in simhash.shard_masks(n_fingerprints, len(differing_bits))
    )


@pytest.mark.parametrize(
    "n_fingerprints, n_masks",
    [(10**5, 1), (10**6, 5), (10**8, 5), (10**10, 15), (10**12, 35)],
)
def test_shard_size_is_bounded_as_corpus_grows(n_fingerprints, n_masks):
    masks = simhash.shard_masks(n_fingerprints, radius=4)
    assert len(masks) == n_masks
    assert all(
        n_fingerprints >> mask.bit_count() <= 4 * simhash.SHARD_FINGERPRINTS
        for mask in masks
    )


def test_large_corpus_sharding_finds_all_edges(spark, monkeypatch):
    masks = simhash.shard_masks(10**12, radius=4)
    monkeypatch.setattr(simhash, "shard_masks", lambda *_: masks)
    rng = np.random.default_rng(0)
    originals = rng.integers(0, 2**64, 600, np.uint64)
    flip_masks = np.array(
        [
            sum(1 << int(bit) for bit in rng.permutation(64)[: 4 + i % 2])
            for i in range(600)
        ],
        np.uint64,
    )
    pairs = np.stack([originals, originals ^ flip_masks], axis=1).view(np.int64)
    edges_df = simhash.find_hamming_edges(
        make_df(spark, zip(pairs.ravel().tolist()), "node bigint"), radius=4
    )
    assert set(map(frozenset, edges_df.collect())) == set(
        map(frozenset, pairs[::2].tolist())
    )


def test_pairs_only_tiles_with_popcounts_within_radius(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 5)
    nodes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 200).tolist()
    tile_pairs_df = simhash.build_tile_pairs(
        make_df(spark, zip(nodes), "node bigint"), radius=2
    )
    assert "Cartesian" not in get_physical_plan(
        tile_pairs_df
    ) and "NestedLoop" not in get_physical_plan(tile_pairs_df)
    candidate_pairs = {
        frozenset((a, b))
        for left, right in tile_pairs_df.collect()
        for a in left
        for b in right
    }
    popcounts = {node: (node % 2**64).bit_count() for node in nodes}
    assert candidate_pairs == {
        frozenset((a, b))
        for a in nodes
        for b in nodes
        if abs(popcounts[a] - popcounts[b]) <= 2
    }


@pytest.mark.parametrize("size", [2**15, 4], ids=["one shard", "tiny tiles and shards"])
def test_simhash_clusters_edge_case_rows_and_transitive_duplicates(
    spark, monkeypatch, size
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", size)
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", size)
    rows = EDGE_CASE_ROWS + make_near_duplicate_chain()
    ids, (fingerprints, labels) = [
        doc_id for doc_id, _ in rows
    ], reference_duplicate_groups(rows)
    assert (np.bitwise_count(fingerprints ^ fingerprints[labels]) > 8).any()
    expected = Counter(
        zip(ids, fingerprints.view(np.int64).tolist(), min_ids_by_label(ids, labels))
    )
    assert (
        collect_multiset(simhash.cluster_by_simhash(make_documents_df(spark, rows)))
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    expected_rows = [
        row
        for row in dict.fromkeys(EDGE_CASE_ROWS)
        if row not in [*EDGE_CASE_ROWS[1:4], (None, None), (22, generate_text(3, 60))]
    ]
    assert collect_multiset(
        simhash.drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    ) == collect_multiset(make_documents_df(spark, expected_rows))


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["few copies", "too many to broadcast"]
)
def test_deduplication_shuffles_texts_only_above_broadcast_limit(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(session, [(i, generate_text(i % 7, 60)) for i in range(30)])
    )
    assert ("hashpartitioning" in get_physical_plan(deduplicated_df)) == (
        broadcast_rows == 0
    )
    assert sorted(collect_by_key(deduplicated_df)) == list(range(7))


def test_simhash_query_matches_reference(spark, larger_dir):
    rows = sorted(read_parquet_rows(larger_dir, "documents", "doc_id", "text"))
    expected = {
        row[0]: (f"{fingerprint:016x}", rows[first_index][0])
        for row, fingerprint, first_index in zip(
            rows, *reference_duplicate_groups(rows)
        )
    }
    assert (
        collect_by_key(queries.near_duplicate_documents(spark, larger_dir)) == expected
    )


def test_empty_input_produces_no_clusters(spark):
    assert simhash.cluster_by_simhash(make_documents_df(spark, [])).isEmpty()
    assert embedding_dedup.cluster_embeddings(
        make_df(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_signature_order_and_shared_pivot_counts_match_reference():
    vectors, pivots = (
        l2_normalize(np.random.default_rng(n).normal(size=(n, 8))) for n in (20, 60)
    )
    signatures = pivot_index.nearest_pivots(
        vectors, pivots, pivot_index.SIGNATURE_PIVOTS
    )
    assert (
        signatures == np.argsort(-vectors @ pivots.T)[:, : pivot_index.SIGNATURE_PIVOTS]
    ).all()
    expected_counts = [
        [len(set(a) & set(b)) for b in signatures[5:]] for a in signatures[:5]
    ]
    assert (
        pivot_index.count_shared_pivots(signatures[:5], signatures[5:]).tolist()
        == expected_counts
    )


def test_nearest_pivots_breaks_ties_by_index():
    pivots = np.tile(np.eye(2), (40, 1))
    assert pivot_index.nearest_pivots(np.eye(2), pivots, 3).tolist() == [
        [0, 2, 4],
        [1, 3, 5],
    ]


def test_candidate_pair_fraction_is_small_and_shrinks_with_scale_for_correlated_vectors():
    rng, pair_fractions = np.random.default_rng(0), []
    for n_vectors in (50_000, 400_000):
        index, _ = pivot_index.plan_index(
            lambda n: rng.normal(3**0.5, 1, (n, 64)), n_vectors, 0.9, 0.98, 32_768
        )
        signal, noise = rng.normal(size=(2, 8000, 64))
        base, neighbors = l2_normalize(3**0.5 + signal), l2_normalize(
            3**0.5 + 0.6 * signal + 0.8 * noise
        )
        assert (base[:100] @ base[100:].T).mean() == pytest.approx(0.75, abs=0.01)
        pair_fractions.append(
            (
                (
                    np.bincount(index.describe(base)[:, : index.listed].ravel())
                    / len(base)
                )
                ** 2
            ).sum()
        )

        near_threshold = np.abs((base * neighbors).sum(axis=1) - 0.9025) <= 0.0025
        signature_pairs = zip(
            *(
                index.describe(side[near_threshold]).tolist()
                for side in (base, neighbors)
            )
        )
        candidate_pairs = [
            (a, b)
            for a, b in signature_pairs
            if set(a[: index.listed]) & set(b[: index.listed])
        ]
        assert (
            sum(len(set(a) & set(b)) >= index.min_shared for a, b in candidate_pairs)
            >= 0.95 * near_threshold.sum()
        )
    assert pair_fractions[1] < 0.7 * pair_fractions[0] < 0.2


def test_dense_clusters_of_correlated_vectors_are_cliques_without_cross_edges():
    rng = np.random.default_rng(0)
    sample = rng.normal(3**0.5, 1, (3000, 64))
    sample[1000:] = sample[rng.integers(20, size=2000)] + rng.normal(0, 0.1, (2000, 64))
    cluster_ids = crowds.find_dense_clusters(rng.permutation(sample), 0.9).of(
        pivot_index.normalize_rows(sample)
    )
    members = sample[cluster_ids >= 0]
    cluster_ids = cluster_ids[cluster_ids >= 0]
    assert (
        len(members) > 1800
        and (
            reference_adjacency_matrix(members)
            == (cluster_ids[:, None] == cluster_ids) - np.eye(len(cluster_ids))
        ).all()
    )


@pytest.mark.parametrize(
    "shift", [0, 0.8, 3**0.5], ids=["all directions", "a wide cone", "a narrow cone"]
)
def test_finds_edges_just_above_threshold_without_false_positives(spark, shift):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(shift, 1, (2000, 64)))
    noise = rng.normal(size=(2000, 64))
    cosines = rng.uniform(0.89, 0.91, (2000, 1))
    neighbors = cosines * base + np.sqrt(1 - cosines**2) * l2_normalize(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([base, 3 * neighbors])
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = materialize(embedding_dedup.cluster_embeddings(embeddings_df))
    actual_degrees = np.array(sorted(collect_multiset(result_df)))[:, 1]
    true_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (
        actual_degrees <= true_degrees
    ).all() and actual_degrees.sum() >= 0.95 * true_degrees.sum()
    assert (
        embedding_dedup.measure_recall(embeddings_df, result_df)
        == actual_degrees[::50].sum() / true_degrees[::50].sum()
    )


@pytest.mark.parametrize(
    "n_crowds, share",
    [(1, 1 / 3), (1, 0.99), (600, 0.8)],
    ids=["a third", "nearly all", "many"],
)
def test_recall_outside_dense_clusters_with_thousands_of_pivots(n_crowds, share):
    rng, n_pivots = np.random.default_rng(0), 4500
    sample = rng.normal(size=(n_pivots + pivot_index.TUNING_VECTORS, 64))
    duplicate_indices = np.flatnonzero(rng.random(len(sample)) < share)
    sample[duplicate_indices] = sample[
        rng.integers(n_crowds, size=len(duplicate_indices))
    ] + rng.normal(0, 0.02, (len(duplicate_indices), 64))
    index = pivot_index.fit_index(sample, n_pivots, min_cosine=0.9, recall=0.98)

    base = l2_normalize(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(4000, 64))
    neighbors = 0.9 * base + np.sqrt(1 - 0.9**2) * l2_normalize(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    signature_pairs = zip(
        *(index.describe(side).tolist() for side in (base, neighbors))
    )
    candidate_pairs = [
        (a, b)
        for a, b in signature_pairs
        if set(a[: index.listed]) & set(b[: index.listed])
    ]
    recall = sum(
        len(set(a) & set(b)) >= index.min_shared for a, b in candidate_pairs
    ) / len(base)
    assert recall >= 0.97


def test_counts_near_and_exact_duplicates_in_dense_clusters_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 50)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 32))
    vectors[300:600] = vectors[300] + rng.normal(0, 0.03, (300, 32))
    vectors[600:700] = vectors[301]
    # This cluster is spread out enough that only about half of its vectors are flagged as `inner`.
    vectors[900:] = l2_normalize(vectors[900]) + 0.16 * l2_normalize(
        rng.normal(size=(300, 32))
    )
    adjacency = reference_adjacency_matrix(vectors)
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    expected = {
        i: (adjacency[i].sum(), group_id, i == group_id)
        for i, group_id in enumerate(brute_force.connected_components(adjacency))
    }
    assert (
        collect_by_key(embedding_dedup.cluster_embeddings(embeddings_df, recall=1))
        == expected
    )


def test_inner_cluster_tiles_are_paired_only_with_outer_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 50)
    postings_df = spark.range(5010).selectExpr(
        "id AS node", "0 AS pivot", "id >= 10 AS inner"
    )
    replicated_df = embedding_dedup.replicate_to_tile_pairs(postings_df)
    assert collect_by_key(replicated_df.groupBy("is_left").count()) == {
        False: 5000,
        True: 10 * 100,
    }


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [0, 0, 0],
        [3, 1, None],
        [3, 1, np.nan],
        [3, 1, np.nan],
        [-np.inf, 1, 0],
        [3, 1],
    ]
    # The first two vectors have a cosine similarity of exactly 0.9.
    valid_rows = [
        (10, [3, 1, 0]),
        (11, [3, 0, 1]),
        *[(12, [0, -1e300, 0])] * 2,
        (None, [0, -1e-300, 0]),
        (None, None),
    ]
    valid_rows += [
        (20, [1, 0, 0, -1, 0, 0] * 50_000),
        (21, [2, 0, 0, -2, 0, 0] * 50_000),
    ]
    embeddings_df = make_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], EMBEDDING_SCHEMA
    ).selectExpr("*", "1 AS vector", "2 AS node")
    expected_clustered = [
        (10, 1, 10, True),
        (11, 1, 10, False),
        *[(12, 2, 12, True)] * 2,
        (None, 2, 12, False),
    ]
    expected_clustered += [(20, 1, 20, True), (21, 1, 20, False)]
    expected_singletons = [
        (i, 0, i, True) for i in [*range(len(invalid_vectors)), None]
    ]
    assert collect_multiset(
        embedding_dedup.cluster_embeddings(embeddings_df)
    ) == Counter(expected_clustered + expected_singletons)


def test_embedding_query_finds_injected_duplicates(spark, standard_dir, tmp_path):
    originals = np.array(
        [
            vector
            for (vector,) in read_parquet_rows(standard_dir, "embeddings", "embedding")
        ]
    )
    near_duplicates = l2_normalize(originals[:60]) + 0.3 * l2_normalize(
        np.random.default_rng(0).normal(size=originals[:60].shape)
    )
    vectors = np.vstack([originals, near_duplicates, originals[50:70]])
    pq.write_table(
        make_arrow_table(enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    adjacency = reference_adjacency_matrix(vectors)
    expected = {
        i: (adjacency[i].sum(), group_id, i == group_id)
        for i, group_id in enumerate(brute_force.connected_components(adjacency))
    }
    assert (
        adjacency.sum() >= 180
        and collect_by_key(queries.near_duplicate_embeddings(spark, str(tmp_path)))
        == expected
    )
