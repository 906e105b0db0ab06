"""Test that graph-based nearest neighbour search has high recall and returns exact distances."""

import math

import numpy as np
import pytest

from innstar.llm import queries
from innstar.llm.neighbours import build_index, measure_recall, search_index
from innstar.llm.proximity_graph import NO_NODE, ProximityGraph
from tests.llm.corpus import embeddings, read_parquet_rows, with_clashing_columns
from tests.support import to_multiset


def exact_neighbours(vectors, query_ids, k):
    """Yield (query ID, rank, neighbour ID, distance) rows from a brute-force k-NN search."""
    for query_id in query_ids:
        candidate_ids = {
            vec_id
            for vec_id in vectors
            if len(vectors[vec_id]) == len(vectors[query_id])
        } - {query_id}
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        )


def recall(actual, expected):
    def drop_rank(rows):
        return to_multiset((row[0], row[2], row[3]) for row in rows)

    return (drop_rank(actual) & drop_rank(expected)).total() / len(expected)


def test_search_visits_few_nodes_and_escapes_dense_cluster():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16))
    points[::3] = rng.normal(size=(1000, 16)) / 1000
    graph = ProximityGraph.build(points, 16, 32, 1.2)
    query_vectors = rng.normal(size=(100, 16))
    neighbours, visited = graph.search(query_vectors, 64)
    hits = [
        len(set(a[:10]) & set(b))
        for a, b in zip(neighbours, graph.scan(query_vectors, 10), strict=True)
    ]
    assert np.mean(hits) >= 9 and (visited != NO_NODE).sum(axis=1).max() < 150
    assert set(graph.search(query_vectors[:1], 3000)[0][0]) == set(range(3000))


@pytest.mark.parametrize("size", [1, 2, 33, 500])
def test_search_deduplicates_nodes_reached_in_same_step(size):
    points = np.random.default_rng(1).normal(size=(size, 3))
    for node_lists in ProximityGraph.build(points, 8, 16, 1.2).search(points[:20], 24):
        for nodes in node_lists:
            valid_nodes = nodes[nodes != NO_NODE]
            assert len(set(valid_nodes)) == len(valid_nodes) >= min(size, 24)


def test_pruning_keeps_one_edge_in_each_direction_and_more_when_relaxed():
    collinear_points = np.arange(20.0)[:, None]
    strict_edges, relaxed_edges = (
        ProximityGraph.build(collinear_points, 8, 8, factor).edges[10]
        for factor in (1, 1.3)
    )
    assert set(strict_edges) == {9, 11, NO_NODE} and set(relaxed_edges) == {
        5,
        9,
        11,
        15,
        NO_NODE,
    }


def test_measured_recall_matches_brute_force_across_shards_and_blocks(spark):
    points = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = embeddings(spark, vectors.items())
    index_df = build_index(vectors_df, shard_rows=500, degree=6)
    query_df = vectors_df.filter("vec_id % 25 = 0")
    result_df = search_index(index_df, query_df, beam=12, block_rows=20)
    expected_recall = recall(
        result_df.collect(), list(exact_neighbours(vectors, range(0, 1500, 25), 10))
    )
    assert 0.5 < expected_recall < 1 and measure_recall(
        index_df, query_df, result_df
    ) == pytest.approx(expected_recall)
    assert to_multiset(index_df.selectExpr("explode(ids)")) == to_multiset(
        (vec_id,) for vec_id in vectors
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    vectors = {vec_id: [1.0, 1.0] for vec_id in range(100, 400)}
    vectors |= {
        1: [1.0, 2.0],
        2: [2.0, 1.0],
        3: [1.0, 3.0],
        4: [1.0] * 3000,
        5: [2.0] * 3000,
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 2.0]),
        (3, vectors[3]),
    ]
    vectors_df = with_clashing_columns(
        embeddings(spark, [*vectors.items(), *ignored_rows])
    )
    result_df = search_index(
        build_index(vectors_df, shard_rows=100),
        vectors_df.filter("nvl(vec_id, 0) < 102"),
        k=4,
    )
    assert to_multiset(result_df) == to_multiset(
        exact_neighbours(vectors, [1, 2, 3, 4, 5, 100, 101], 4)
    )


@pytest.mark.parametrize("indexed", [[], [(1, [1.0])], [(2, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, indexed):
    index_df = build_index(embeddings(spark, indexed))
    assert search_index(index_df, embeddings(spark, [(1, [1.0])])).collect() == []


def test_report_has_high_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(data_dir / "sf0.1", "embeddings")
    }
    expected = list(
        exact_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
    )
    actual = queries.nearest_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert recall(actual, expected) >= 0.95
