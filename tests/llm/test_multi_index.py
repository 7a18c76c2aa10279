"""Tests for embedding similarity grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm import multi_index
from tallyhouse.llm.multi_index import (
    MAX_CODES,
    MultiIndex,
    group_similar_vectors,
    link_recall,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import reference_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(num_vectors: int, num_clusters: int, dim: int) -> np.ndarray:
    """Generate noisy clusters with many pairs on either side of 0.9 cosine similarity."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=num_vectors)
    ]
    return centroids + 0.33 * rng.normal(size=centroids.shape)


def compute_exact_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_cells_are_probed_in_order_of_increasing_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(2, 5, 3)))
    vectors = rng.normal(size=(7, 6))
    rows, columns = np.divmod(list(index.traverse(vectors)), MAX_CODES)
    centroids = np.concatenate(
        [index.codebooks[0][rows], index.codebooks[1][columns]], axis=2
    )
    distances = np.linalg.norm(centroids - vectors, axis=2)
    assert len(distances) == 25 and (np.diff(distances, axis=0) > 0).all()


def test_links_are_counted_once_across_tiles(frame, as_if_large, monkeypatch):
    monkeypatch.setattr(multi_index, "TILE_RESIDENTS", 16)
    vectors = make_clustered_vectors(400, 6, 15)
    vectors[300:] = vectors[0]
    adjacency = compute_exact_adjacency(vectors)
    components = reference_connected_components(
        range(400), np.argwhere(adjacency).tolist()
    )
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    # An unreachable recall target forces every cell to be probed.
    grouped = group_similar_vectors(vectors_df, target_recall=math.inf)
    expected = [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(400)
    ]
    assert_rows_equal(grouped.drop("embedding"), expected)


def test_all_cells_are_probed_when_grid_row_spans_multiple_stripes(frame, monkeypatch):
    monkeypatch.setattr(multi_index, "VECTORS_PER_CELL", 0.04)
    vectors = make_clustered_vectors(200, 10, 16)
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    grouped = group_similar_vectors(vectors_df, target_recall=math.inf)
    expected = list(enumerate(compute_exact_adjacency(vectors).sum(axis=1).tolist()))
    assert_rows_equal(grouped.select("vec_id", "n_links"), expected)


def test_recall_meets_target_near_similarity_threshold(frame):
    vectors = make_clustered_vectors(4000, 800, 64)
    grouped = group_similar_vectors(
        frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    )
    approx_degrees = dict(collect_rows(grouped.select("vec_id", "n_links")))
    exact_degrees = compute_exact_adjacency(vectors).sum(axis=1)
    assert all(approx_degrees[n] <= degree for n, degree in enumerate(exact_degrees))
    recall = sum(approx_degrees.values()) / exact_degrees.sum()
    assert recall > 0.95
    assert math.isclose(link_recall(grouped, max_queries=4000), recall)


@pytest.mark.parametrize(
    ("crowd", "directions", "spread"), [(8000, 64, 0.25), (12_000, 6, 0.6)]
)
def test_recall_is_high_in_dense_and_sparse_regions(frame, crowd, directions, spread):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(20_000, 4000, 64)
    basis = np.linalg.qr(rng.normal(size=(64, directions)))[0].T * math.sqrt(
        64 / directions
    )
    vectors[:crowd] = vectors[0] + spread * rng.normal(size=(crowd, directions)) @ basis
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_degrees = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 40)
        ]
    )
    grouped = group_similar_vectors(
        frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    )
    approx_degrees = (
        grouped.select("vec_id", "n_links")
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert (approx_degrees <= exact_degrees).all()
    recalls = [
        approx_degrees[mask].sum() / exact_degrees[mask].sum()
        for mask in (exact_degrees > 16, exact_degrees <= 16)
    ]
    assert min(recalls) > 0.97, recalls


def test_invalid_vectors_have_no_links(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate([*invalid_vectors, *invalid_vectors, [1.0, 1.0, 0.0]]))
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = frame(VECTORS_SCHEMA, rows).selectExpr(
        "*", "'x' AS kept", "7 AS digest"
    )
    assert_rows_equal(
        group_similar_vectors(vectors_df).select(
            "vec_id", "n_links", "component_id", "kept", "digest"
        ),
        [(n, 0, n, True, 7) for n in [*range(13), None]]
        + [(20, 1, 20, True, 7), (20, 1, 20, True, 7), (21, 1, 20, False, 7)],
    )
    assert group_similar_vectors(vectors_df.limit(0)).count() == 0
