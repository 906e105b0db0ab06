"""Test that tiled comparison finds exactly the same links as an all-pairs comparison."""

import math

import numpy as np
import pytest

from innstar.llm import queries
from innstar.llm.embedding_dedup import (
    embedding_components,
    principal_axes,
    generate_tile_pairs,
)
from tests.llm.brute_force import connected_components
from tests.llm.corpus import embeddings, with_clashing_columns
from tests.support import assert_matches_sql, to_multiset


def clustered_rows(num_rows=500, dimensions=40):
    """Generate clusters with cosine similarities near 0.98, including exact duplicates.

    One cluster holds about a third of the rows.
    """
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, dimensions)) * np.linspace(3, 0.2, dimensions)
    vectors = centroids[
        np.where(rng.random(num_rows) < 0.33, 0, rng.integers(30, size=num_rows))
    ]
    vectors = (vectors + rng.normal(size=vectors.shape) * 0.28).astype(np.float32)
    vectors[-60:] = vectors[:3].repeat(20, axis=0)
    labels = rng.choice([0, 0, 0, 1, 2], size=num_rows)
    return list(
        zip(rng.permutation(num_rows).tolist(), vectors.tolist(), labels.tolist())
    )


@pytest.mark.parametrize("threshold, label", [(0.98, "label"), (0.5, None)])
def test_links_and_components_match_brute_force(spark, threshold, label):
    rows = clustered_rows()
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    adjacency &= labels[:, None] == labels if label else True
    components = connected_components(ids, ids[np.argwhere(adjacency)])
    result_df = embedding_components(
        embeddings(spark, rows), threshold, label=label, tile_rows=48
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, n_links, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    )


def test_invalid_rows_stay_isolated_and_duplicates_are_linked(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    isolated_rows += [(5, [1, 1], None), (6, [1, 1], None), (7, [1, 1], 2)]
    isolated_rows += [(8, [1, 1, 0], 1), (9, [-1, -1], 1)]
    linked_rows = [
        (1, [1, 1], 1),
        (1, [1, 1], 1),
        (2, [3e38, 3e38], 1),
        (3, [1e-44, 1e-44], 1),
    ]
    high_dim_rows = [(10, [1.0] * 5000, 1), (11, [2.0] * 5000, 1)]
    vectors_df = with_clashing_columns(
        embeddings(
            spark, [*isolated_rows, *linked_rows, *high_dim_rows, (None, [1, 1], 1)]
        )
    )
    assert to_multiset(embedding_components(vectors_df, tile_rows=3)) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
        + [(vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in linked_rows]
        + [(10, 1, 10, True), (11, 1, 10, False), (None, 0, None, True)]
    )


def test_similarity_threshold_is_inclusive(spark):
    vectors = [[1, 0, 0, 0], [1, 1, 1, 1], [1, -1, -1, -1.001]]
    vectors_df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    )
    assert to_multiset(
        embedding_components(vectors_df, 0.5).select("n_links")
    ) == to_multiset([(1,), (1,), (0,)])


def test_similarities_near_threshold_use_double_precision(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(12, 2))).Q.T
        cosine = 0.98 + (1e-11 if pair_id % 2 else -1e-11)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, base.tolist(), pair_id),
            (2 * pair_id + 1, rotated.tolist(), pair_id),
        ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = embedding_components(vectors_df).select("vec_id", "n_links")
    assert to_multiset(result_df) == to_multiset(
        (vec_id, pair_id % 2) for vec_id, _, pair_id in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []


def test_first_principal_axis_has_highest_variance(spark):
    vectors_df = spark.range(200).selectExpr(
        "array(9D, sin(id) / 50, cos(id)) AS vector"
    )
    axes = principal_axes(vectors_df)
    assert abs(axes[2, 0]) > 0.999 and np.allclose(axes @ axes.T, np.eye(3))


def test_pairs_only_nearby_tiles_with_same_label(spark):
    tiled_df = spark.range(60).selectExpr(
        "id div 10 AS tile", "id div 40 AS label", "id / 100 AS lead"
    )
    pairs_df = (
        generate_tile_pairs(tiled_df, reach=0.05)
        .filter("tile = left")
        .select("left", "right")
    )
    assert to_multiset(pairs_df) == to_multiset(
        [(n, n) for n in range(6)] + [(0, 1), (1, 2), (2, 3), (4, 5)]
    )


def test_report_matches_reference_sql(spark, tmp_path):
    invalid_rows = [
        (-1, None, 0),
        (-2, [0.0] * 40, 0),
        (-3, [math.nan] * 40, 0),
        (-4, [None] * 40, 0),
    ]
    embeddings(spark, clustered_rows() + invalid_rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    report_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(report_df, tmp_path, queries.EMBEDDING_DUPLICATES_SQL)
