"""Approximate nearest neighbour search by Euclidean distance, using sharded proximity graphs.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates cannot
cause skew. One task builds each shard's graph, and the index is an ordinary table with a row per
node. A search sends blocks of queries to every shard. Each shard runs a beam search and reranks
its candidates by exact distance, and the per-shard results are merged into a global top k.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, size, xxhash64

from innstar.llm.proximity_graph import BATCH_ROWS, NO_NODE, ProximityGraph
from innstar.llm.vectors import as_matrix, is_usable, squared_norms
from innstar.llm.workers import list_array
from innstar.sources.scratch import materialize

CandidateGenerator = Callable[[ProximityGraph, np.ndarray], np.ndarray]

# Every query fans out to every shard, so shard size grows with the input, as long as there are
# enough shards for parallelism and each one can be built in minutes.
MIN_SHARD_ROWS = 8192
MAX_SHARD_ROWS = 65_536
MAX_SHARD_VALUES = 8 * 1024 * 1024
MIN_SHARDS = 256
MIN_SEARCH_BEAM = 96

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int | None = None,
    degree: int = 32,
    beam: int = 48,
    relaxation: float = 1.2,
) -> DataFrame:
    """Index all valid rows in shards of about ``shard_rows``. The result can be stored anywhere.

    A row is skipped if its integer id is null, or if its vector is null, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Identical
    vectors in a shard share a node, and vectors of different dimensions get separate graphs. Other
    columns are not read.
    """
    deduped_df = materialize(_deduplicate_by_id(embeddings, key, vector))

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points, first_indices, inverse, counts = np.unique(
            as_matrix(shard["vector"]),
            return_index=True,
            return_inverse=True,
            return_counts=True,
            axis=0,
        )
        sorted_ids = (
            shard["id"]
            .take(np.argsort(inverse.ravel(), kind="stable"))
            .combine_chunks()
        )
        ids = pa.ListArray.from_arrays(np.append(0, counts.cumsum()), sorted_ids)
        order = np.random.default_rng(0).permutation(len(points))
        graph = ProximityGraph.build(points[order], degree, beam, relaxation)
        return (
            shard.select(["shard", "length", "vector"])
            .take(first_indices[order])
            .append_column("node", pa.array(range(len(points)), pa.int32()))
            .append_column("ids", ids.take(order))
            .append_column("edges", list_array(graph.edges))
        )

    nodes = (
        deduped_df.withColumn(
            "shard", _hash_partition_id(_compute_num_partitions(deduped_df, shard_rows))
        )
        .groupBy("shard", "length")
        .applyInArrow(
            build_shard,
            f"shard long, length int, vector {dict(deduped_df.dtypes)['vector']},"
            " node int, ids array<long>, edges array<int>",
        )
    )
    return materialize(nodes)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` as query_id, rank, neighbour_id and distance.

    A query never matches the row with its own id. If at most ``k`` other rows have its dimension,
    all are returned. Distances are exact, in double precision, and ties go to the smaller id.
    Queries are filtered and deduplicated as in ``build_index``. The result is empty if either
    input is empty.

    By default, ``beam`` scales with the square root of the shard size to keep recall stable.
    """

    def beam_search(graph: ProximityGraph, vectors: np.ndarray) -> np.ndarray:
        beam_width = beam or max(math.isqrt(len(graph.points)), MIN_SEARCH_BEAM)
        return graph.search(vectors, max(beam_width, 2 * (k + 1)))[0]

    return _find_nearest_neighbours(
        index, _deduplicate_by_id(queries, key, vector), k, block_rows, beam_search
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
) -> float:
    """Return the recall@k of ``results`` against a brute-force search."""
    deduped_queries = _deduplicate_by_id(queries, key, vector)
    ground_truth = _find_nearest_neighbours(
        index,
        deduped_queries,
        k,
        block_rows,
        lambda graph, vectors: graph.scan(vectors, 4 * k + 1),
    )
    hits = results.select("query_id", "neighbour_id", lit(1).alias("hit"))
    joined_df = ground_truth.join(hits, ["query_id", "neighbour_id"], "left")
    return joined_df.selectExpr(
        "coalesce(try_divide(count(hit), count(*)), 1D)"
    ).first()[0]


def _deduplicate_by_id(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.filter(col(key).isNotNull() & is_usable(vector))
        .groupBy(col(key).cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
        .withColumn("length", size("vector"))
    )


def _compute_num_partitions(df: DataFrame, target_rows: int | None) -> int:
    """Return the number of index shards or query blocks to partition the rows into."""
    row_count, max_dim = df.selectExpr("count(*)", "nvl(max(length), 1)").first()
    max_rows = min(MAX_SHARD_ROWS, math.ceil(MAX_SHARD_VALUES / max_dim))
    default_rows = min(max(row_count // MIN_SHARDS, MIN_SHARD_ROWS), max_rows)
    return max(math.ceil(row_count / (target_rows or default_rows)), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return expr(f"explode(sequence(0L, {num_partitions - 1}L))")


def _find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int | None,
    generate_candidates: CandidateGenerator,
) -> DataFrame:
    queries = materialize(queries)
    num_blocks = _compute_num_partitions(queries, block_rows)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    cogroup_keys = ["shard", "length", "block"]

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(nodes.sort_by("node"), query_block, k, generate_candidates)
            if len(nodes)
            else []
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    replicated_queries = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    shard_results = (
        index.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(*cogroup_keys)
        .cogroup(replicated_queries.groupBy(*cogroup_keys))
        .applyInArrow(search_block, "query_id long, neighbour_id long, distance double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked_df = shard_results.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, generate_candidates: CandidateGenerator
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's top ``k`` per query. Only a node's ``k + 1`` smallest ids can qualify."""
    graph = ProximityGraph(
        as_matrix(nodes["vector"]), as_matrix(nodes["edges"]).astype(np.int32)
    )
    smallest_ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1)
    for start in range(0, len(queries), BATCH_ROWS):
        batch = queries.slice(start, BATCH_ROWS)
        vectors = as_matrix(batch["vector"])
        candidates = generate_candidates(graph, vectors)
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        node_idx = candidates[candidates != NO_NODE]
        distance = np.sqrt(squared_norms(graph.points[node_idx] - vectors[query_idx]))
        ids = smallest_ids.take(node_idx)
        pair_idx = ids.value_parent_indices().to_numpy()
        results = pa.record_batch(
            [
                batch["id"].to_numpy()[query_idx[pair_idx]],
                ids.flatten(),
                distance[pair_idx],
            ],
            schema=_RESULT_SCHEMA,
        )
        results = results.filter(
            pc.not_equal(results["query_id"], results["neighbour_id"])
        ).sort_by(
            [(name, "ascending") for name in ("query_id", "distance", "neighbour_id")]
        )
        query_ids = results["query_id"].to_numpy()
        yield results.filter(
            np.arange(len(results)) - np.searchsorted(query_ids, query_ids) < k
        )
