"""Exact near-duplicate detection for embeddings, using PCA-ordered tiled comparison.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates variance in the leading dimensions. They are sorted by label and first coordinate and
partitioned into equal-sized tiles, so a large label is spread over many tasks. Two tiles are
compared only if they share a label and their first coordinates are close enough to allow a match.

For each tile pair, dot products are accumulated over the leading dimensions first. The remaining
dimensions can add at most the product of the two suffix norms, so a candidate pair is pruned once
this upper bound falls below the threshold. Identical vectors are deduplicated before comparison,
and each task emits match counts and one edge per vector instead of all matching pairs.

There are no false negatives. The trade-off is that few tile pairs can be pruned when a label's
vectors have no dominant direction, making the cost quadratic in that label's size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
)

from innstar.llm.linking import Pairs, find_component_roots
from innstar.llm.vectors import as_matrix, is_usable, squared_norms
from innstar.llm.workers import PerWorker
from innstar.operators.components import component_roots
from innstar.operators.ranking import add_row_numbers
from innstar.operators.skew import lookup_join
from innstar.sources.scratch import materialize

# Skip PCA for vectors with more dimensions than this. Caps the axes matrix at 128 MiB.
MAX_PCA_DIMENSIONS = 4096
# Each vector is shuffled once per tile pair it belongs to, so tile size grows with the input,
# provided there are enough tiles for parallelism and two fit comfortably in a task's memory.
MIN_TILE_ROWS = 2048
MIN_TILES = 256
MAX_TILE_VALUES = 2 * 1024 * 1024
LEADING_DIMENSIONS = 16
# Block size for the pairwise comparisons within a tile pair.
STRIP_ROWS = 128
STRIP_COLUMNS = 2048
# Slack applied to pruning bounds, well above any floating-point rounding error.
TOLERANCE = 1e-9
SINGLE_PRECISION_TOLERANCE = 1e-4
# Round first coordinates so that a task retried on a different CPU produces the same sort order.
LEAD_DIGITS = 7


class _ProjectedVectors(NamedTuple):
    """Equal-length vectors, stored as rescaled inputs and as unit vectors on the principal axes."""

    given: np.ndarray
    coordinates: np.ndarray
    suffix_norms: np.ndarray

    def heads(self) -> np.ndarray:
        """Return each vector's leading coordinates with its suffix norm appended.

        The dot product of two such rows is an upper bound on the vectors' cosine similarity.
        """
        leading = self.coordinates[:, :LEADING_DIMENSIONS]
        return np.column_stack(
            [leading, self.suffix_norms[:, leading.shape[1]]]
        ).astype(np.float32)


class _VectorComparator(NamedTuple):
    axes: np.ndarray
    threshold: float

    @property
    def reach(self) -> float:
        """Maximum Euclidean distance between matching unit vectors, and thus along any one axis."""
        return math.sqrt(2 - 2 * self.threshold + TOLERANCE) + 2 * 10**-LEAD_DIGITS

    def first_coordinates(self, vectors: pa.Array) -> pa.Array:
        first_coords = np.empty(len(vectors))
        for indices, projected in self._by_length(vectors):
            first_coords[indices] = projected.coordinates[:, 0]
        return pa.array(first_coords.round(LEAD_DIGITS))

    def compare(self, tiles: pa.Table) -> pa.Table:
        """Return each matched vector's match count and minimum reachable id in one or two tiles."""
        tiles = tiles.sort_by("position")
        copies = tiles["copies"].to_numpy()
        match_counts = np.zeros(len(tiles), np.int64)
        nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)

        def count_and_yield_edges() -> Iterator[Pairs]:
            for left, right in self._links(tiles):
                np.add.at(match_counts, left, copies[right])
                np.add.at(match_counts, right, copies[left])
                yield node_indices[left], node_indices[right]

        roots = nodes[find_component_roots(len(nodes), count_and_yield_edges())][
            node_indices
        ]
        result = {
            "position": tiles["position"],
            "node": tiles["node"],
            "root": roots,
            "n": match_counts,
        }
        return pa.table(result).filter(match_counts > 0)

    def _links(self, tiles: pa.Table) -> Iterator[Pairs]:
        all_labels = (
            tiles["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        tile_ids = tiles["tile"].to_numpy()
        for indices, projected in self._by_length(tiles["vector"]):
            labels = all_labels[indices]
            first_coords = projected.coordinates[:, 0]
            prefixes = projected.heads()
            left_idx, right_idx = (
                np.flatnonzero(tile_ids[indices] == tile_ids[i]) for i in (0, -1)
            )
            for block in _iter_chunks(left_idx, STRIP_ROWS):
                in_range = (labels[right_idx] < labels[block[-1]]) | (
                    (labels[right_idx] == labels[block[-1]])
                    & (first_coords[right_idx] <= first_coords[block[-1]] + self.reach)
                )
                for candidates in _iter_chunks(
                    right_idx[in_range & (right_idx > block[0])], STRIP_COLUMNS
                ):
                    # This first bound prunes nearly all pairs, so keep it to one cheap matmul.
                    upper_bounds = prefixes[block] @ prefixes[candidates].T
                    mask = upper_bounds >= self.threshold - SINGLE_PRECISION_TOLERANCE
                    col_mask = mask.any(axis=0)
                    candidates = candidates[col_mask]
                    mask = mask[:, col_mask]
                    mask &= (labels[block, None] == labels[candidates]) & (
                        block[:, None] < candidates
                    )
                    left, right = self._survivors(projected, block, candidates, mask)
                    yield indices[left], indices[right]

    def _survivors(
        self,
        projected: _ProjectedVectors,
        left: np.ndarray,
        right: np.ndarray,
        mask: np.ndarray,
    ) -> Pairs:
        """Return the candidate pairs in ``mask`` that meet the similarity threshold.

        Rows with no remaining candidates are pruned early.
        """
        scaled, coordinates, suffix_norms = projected
        partial_dots, start = np.zeros(mask.shape), 0
        while mask.any():
            rows, cols = mask.any(axis=1), mask.any(axis=0)
            left, right = left[rows], right[cols]
            mask = mask[rows][:, cols]
            partial_dots = partial_dots[rows][:, cols]
            if start == coordinates.shape[1]:
                norms = np.sqrt(
                    np.outer(squared_norms(scaled[left]), squared_norms(scaled[right]))
                )
                mask &= scaled[left] @ scaled[right].T / norms >= self.threshold
                break
            stop = min(2 * max(start, LEADING_DIMENSIONS), coordinates.shape[1])
            partial_dots += (
                coordinates[left, start:stop] @ coordinates[right, start:stop].T
            )
            suffix_bounds = np.outer(
                suffix_norms[left, stop], suffix_norms[right, stop]
            )
            mask &= partial_dots + suffix_bounds >= self.threshold - TOLERANCE
            start = stop
        rows, cols = np.nonzero(mask)
        return left[rows], right[cols]

    def _by_length(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, _ProjectedVectors]]:
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            scaled = _rescale_rows(as_matrix(vectors.take(indices)))
            coordinates = (
                _l2_normalize(scaled) @ self.axes
                if length == len(self.axes)
                else _l2_normalize(scaled)
            )
            squares = np.pad(coordinates**2, ((0, 0), (0, 1)))
            suffix_norms = np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1])
            yield indices, _ProjectedVectors(scaled, coordinates, suffix_norms)


def embedding_components(
    df: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = "label",
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each row's integer ``id_col``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows match if they share a label and their double-precision cosine similarity is at least
    ``threshold``; without a ``label`` column all rows are compared. ``n_links`` counts a row's
    matches. ``component_id`` is the minimum id in its connected component, and the row with that
    id is marked as kept.

    Every row is returned; empty input gives empty output. A row has no matches if its id or label
    is null, or if its vector is null, zero, or has a null or non-finite element. Vectors of
    different lengths never match. Duplicate rows match each other, and rows that share an id may
    have their components merged. Other columns are not read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    group_key = col(label).cast("string") if label else lit("")
    is_valid = is_usable(vector_col) & group_key.isNotNull() & col(id_col).isNotNull()
    vectors_df = df.select(
        col(id_col).cast("long"), group_key, when(is_valid, col(vector_col))
    )
    vectors_df = vectors_df.toDF("id", "label", "vector")
    distinct_df = materialize(
        vectors_df.dropna()
        .groupBy("label", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    config = _VectorComparator(principal_axes(distinct_df), threshold)
    comparator = PerWorker(vectors_df.sparkSession, _VectorComparator, *config)
    tiled_df = _assign_tiles(
        distinct_df, comparator, tile_rows or _choose_tile_rows(distinct_df)
    )
    matches_df = materialize(
        tiled_df.join(generate_tile_pairs(tiled_df, config.reach), "tile")
        .groupBy("left", "right")
        .applyInArrow(
            lambda tiles: comparator.get().compare(tiles),
            "position long, node long, root long, n long",
        )
    )
    nodes_df = tiled_df.join(
        matches_df.groupBy("position").agg(F.sum("n").alias("n")), "position", "left"
    )
    nodes_df = lookup_join(
        nodes_df,
        component_roots(matches_df.select("node", "root")),
        ["node"],
        "left",
        probe=tiled_df,
    )
    component_id = coalesce("root", "node", "id")
    return lookup_join(
        vectors_df, nodes_df, ["label", "vector"], "left", spread_by=["id"]
    ).select(
        col("id").alias(id_col),
        expr("coalesce(n, 0) + coalesce(copies, 1) - 1").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the principal axes as matrix columns, ordered by descending variance.

    Expects valid ``vector`` values, and uses only those of the most common length.
    """
    lengths_df = vectors_df.groupBy(size("vector").alias("length")).count()
    most_common = lengths_df.orderBy(desc("count"), "length").first()
    if most_common is None or most_common.length > MAX_PCA_DIMENSIONS:
        return np.empty((0, 0))
    matrix_size = most_common.length + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Accumulate products, sums and the count in one matrix by appending 1 to each vector."""
        gram = np.zeros((matrix_size, matrix_size))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [_l2_normalize(_rescale_rows(as_matrix(batch[0]))), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        nonzero_idx = np.flatnonzero(gram)
        yield pa.record_batch({"cell": nonzero_idx, "value": gram.ravel()[nonzero_idx]})

    cells = (
        vectors_df.filter(size("vector") == most_common.length)
        .select("vector")
        .mapInArrow(compute_gram_matrix, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments = np.zeros((matrix_size, matrix_size))
    moments.flat[cells["cell"].to_numpy()] = (
        cells["value"].to_numpy() / most_common["count"]
    )
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1].copy()


def _choose_tile_rows(distinct_df: DataFrame) -> int:
    count, max_length = distinct_df.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    return min(
        max(count // MIN_TILES, MIN_TILE_ROWS), math.ceil(MAX_TILE_VALUES / max_length)
    )


def _assign_tiles(
    distinct_df: DataFrame, comparator: PerWorker[_VectorComparator], tile_rows: int
) -> DataFrame:
    def project_first_axis(vectors: pa.Array) -> pa.Array:
        return comparator.get().first_coordinates(vectors)

    projected_df = distinct_df.withColumn(
        "lead", arrow_udf(project_first_axis, "double")("vector")
    )
    numbered_df, _ = add_row_numbers(
        projected_df, ["label", "lead", "node", "vector"], "position"
    )
    return numbered_df.withColumn("tile", expr(f"(position - 1) div {tile_rows}"))


def generate_tile_pairs(tiled_df: DataFrame, reach: float) -> DataFrame:
    """Return the (``left``, ``right``) tile pairs to compare, with one row per member ``tile``.

    Each tile is paired with itself and with later tiles that start in its last label and within
    ``reach`` of its last ``lead`` value.
    """
    sort_key = struct("label", "lead")
    bounds_df = (
        tiled_df.groupBy("tile")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .selectExpr(
            "tile",
            f"stack(2, first.label, first.lead, false, last.label, last.lead + {reach}D, true)"
            " AS (label, lead, is_end)",
        )
    )
    label_window = Window.partitionBy("label").orderBy("lead", "is_end")
    return (
        bounds_df.withColumn("furthest", F.max("tile").over(label_window))
        .filter("is_end")
        .selectExpr("tile AS left", "explode(sequence(tile, furthest)) AS right")
        .selectExpr(
            "left", "right", "explode(array_distinct(array(left, right))) AS tile"
        )
    )


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(squared_norms(vectors))[:, None]
