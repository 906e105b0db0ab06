"""A directed proximity graph over the vectors of one shard, built and searched in batches.

Construction follows Subramanya et al., "DiskANN", 2019: a greedy search finds candidate neighbours
for a new point, and robust pruning keeps those that lead in different directions. Points are
inserted in growing batches, as in Manohar et al., "ParlayANN", 2024, so that each step is
vectorized over many points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from innstar.llm.vectors import squared_norms

NO_NODE = -1
# Every search starts from the first N nodes, an unbiased sample if the order is random.
ENTRY_NODES = 32
BATCH_ROWS = 256
VISITS_PER_STEP = 4
# Gather vectors about this many values at a time so that they fit in the CPU cache.
GATHERED_VALUES = 32_768
# A node counts as clustered if the query is this many times further off than its nearest neighbour.
CROWD_RATIO = 3


class ProximityGraph:
    """A matrix of ``points`` and their adjacency lists, ``edges``, padded with ``NO_NODE``."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.points, self.edges = points, edges
        # Distances come from dot products, so centre the points to minimize rounding error.
        self._centre = points.mean(axis=0)
        self._centred = points - self._centre
        self._norms = squared_norms(self._centred)
        self._crowd_distances = np.full(len(points) + 1, np.inf)
        for start in range(0, len(points), BATCH_ROWS):
            self._note_crowds(np.arange(start, min(start + BATCH_ROWS, len(points))))

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> ProximityGraph:
        """Build the graph, pruning a node to ``degree`` edges when it exceeds 1.5 times that."""
        graph = cls(
            points, np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
        )
        entry_nodes = np.arange(min(len(points), ENTRY_NODES))
        graph._prune(
            entry_nodes, np.tile(entry_nodes, (len(entry_nodes), 1)), degree, alpha
        )
        n_added = len(entry_nodes)
        while n_added < len(points):
            batch = np.arange(
                n_added, min(n_added + min(n_added // 4, BATCH_ROWS), len(points))
            )
            _, visited = graph.search(points[batch], beam_width)
            graph._prune(batch, visited, degree, alpha)
            graph._link_back(batch, degree, alpha)
            n_added += len(batch)
        # Link each node to the next in a ring so that every node is reachable.
        ring = np.roll(np.arange(len(points), dtype=np.int32), -1)
        return cls(
            points,
            np.column_stack(
                [graph.edges, _mask_existing_neighbours(ring, graph.edges)]
            ),
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found for each query, and the nodes visited.

        Each step expands the nearest few unvisited nodes in the beam. Clustered nodes are
        deprioritized once they fill half the beam, so that near-duplicates cannot dominate it.
        """
        queries, active = queries - self._centre, np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), NO_NODE)
        costs = np.full(nodes.shape, np.inf)
        unvisited = np.zeros(nodes.shape, bool)
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        candidates = np.tile(
            np.arange(min(len(self.points), ENTRY_NODES)), (len(queries), 1)
        )
        history = []
        while len(active):
            candidates = _mark_new_nodes(candidates, seen, active)
            new_costs = self._costs(queries[active], candidates)
            pairs = (
                (nodes, candidates),
                (costs, new_costs),
                (unvisited, candidates != NO_NODE),
            )
            merged = [np.hstack([current[active], new]) for current, new in pairs]
            best = self._next_beam(*merged[:2], beam_width)
            for (current, _), values in zip(pairs, merged, strict=True):
                current[active] = values.take(best)
            active = active[unvisited[active].any(axis=1)]
            visited = np.full((len(queries), VISITS_PER_STEP), NO_NODE)
            for i in range(VISITS_PER_STEP):
                nearest = active, unvisited[active].argmax(axis=1)
                visited[active, i] = np.where(
                    unvisited[nearest], nodes[nearest], NO_NODE
                )
                unvisited[nearest] = False
            history.append(visited)
            candidates = np.hstack(
                [self._edges_of(column) for column in visited[active].T]
            )
        return nodes, _trim_padding(np.hstack(history))

    def scan(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the ``k`` nearest nodes for each query by brute-force search."""
        costs = self._norms - 2 * (queries - self._centre) @ self._centred.T
        return np.argsort(costs, axis=1)[:, :k]

    def _edges_of(self, nodes: np.ndarray) -> np.ndarray:
        return np.where(nodes[:, None] == NO_NODE, NO_NODE, self.edges[nodes])

    def _gathered(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield small row slices of ``nodes`` together with their centred vectors."""
        step = max(GATHERED_VALUES // (nodes.shape[1] * self.points.shape[1]), 1)
        for start in range(0, len(nodes), step):
            rows = slice(start, start + step)
            yield rows, self._centred.take(nodes[rows], axis=0)

    def _costs(self, centred: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the squared distances from each vector to its row of nodes."""
        products = np.empty(nodes.shape)
        for rows, vectors in self._gathered(nodes):
            np.matmul(vectors, centred[rows, :, None], out=products[rows, :, None])
        distances = (
            self._norms.take(nodes) + squared_norms(centred)[:, None] - 2 * products
        )
        return np.where(nodes == NO_NODE, np.inf, distances)

    def _note_crowds(self, nodes: np.ndarray) -> None:
        nearest = self._costs(self._centred[nodes], self.edges[nodes]).min(axis=1)
        self._crowd_distances[nodes] = CROWD_RATIO**2 * nearest

    def _next_beam(
        self, nodes: np.ndarray, costs: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Return the flat indices of the nodes to keep in each row, best first."""
        order = (
            np.argsort(costs, axis=1)
            + np.arange(0, costs.size, costs.shape[1])[:, None]
        )
        in_cluster = costs > self._crowd_distances.take(nodes)
        if np.count_nonzero(in_cluster, axis=1).max() > beam_width // 2:
            in_cluster = in_cluster.take(order)
            excess = in_cluster & (in_cluster.cumsum(axis=1) > beam_width // 2)
            demoted = excess | (nodes == NO_NODE).take(order)
            order = np.take_along_axis(
                order, np.argsort(demoted, axis=1, kind="stable"), axis=1
            )
        return order[:, :beam_width]

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Link each node to its candidates, nearest first, skipping occluded ones (robust pruning).

        A candidate is occluded if a nearer selected neighbour is ``alpha`` times closer to it than
        the node is. A strict pass runs first so that a tight cluster cannot use up the edges that
        should lead out of it.
        """
        candidates = np.where(candidates == nodes[:, None], NO_NODE, candidates)
        distances = self._costs(self._centred[nodes], candidates)
        order = np.argsort(distances, axis=1)[:, : 8 * degree]
        candidates, distances = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, distances)
        )
        norms = self._norms[candidates]
        pairwise = np.empty((*candidates.shape, candidates.shape[1]))
        for rows, vectors in self._gathered(candidates):
            pairwise[rows] = (
                -2 * vectors @ vectors.mT + norms[rows, :, None] + norms[rows, None, :]
            )
        dist_to_selected = np.full(candidates.shape, np.inf)
        selected = np.zeros(candidates.shape, bool)
        self.edges[nodes], n_edges = NO_NODE, np.zeros(len(nodes), int)
        for factor in (1, alpha**2):
            for i in range(candidates.shape[1]):
                unoccluded = factor * dist_to_selected[:, i] > distances[:, i]
                rows = np.flatnonzero(unoccluded & ~selected[:, i] & (n_edges < degree))
                self.edges[nodes[rows], n_edges[rows]] = candidates[rows, i]
                selected[rows, i] = True
                n_edges[rows] += 1
                current_min = dist_to_selected[rows, i:]
                dist_to_selected[rows, i:] = np.minimum(
                    current_min, pairwise[rows, i, i:]
                )
        self._note_crowds(nodes)

    def _link_back(self, new_nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges from each neighbour to up to ``degree`` new nodes that rank it best."""
        ranks, rows = np.nonzero(self.edges[new_nodes].T != NO_NODE)
        targets = self.edges[new_nodes[rows], ranks]
        order = np.argsort(targets, kind="stable")
        nodes, starts, inverse = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        positions = np.arange(len(order)) - starts[inverse]
        accepted = positions < degree
        incoming = np.full((len(nodes), degree), NO_NODE)
        incoming[inverse[accepted], positions[accepted]] = new_nodes[
            rows[order][accepted]
        ]
        candidates = -np.sort(-np.hstack([self.edges[nodes], incoming]), axis=1)
        max_edges = self.edges.shape[1]
        self.edges[nodes] = candidates[:, :max_edges]
        overflow_rows = np.flatnonzero(candidates[:, max_edges] != NO_NODE)
        for start in range(0, len(overflow_rows), BATCH_ROWS):
            batch = overflow_rows[start : start + BATCH_ROWS]
            width = (candidates[batch] != NO_NODE).sum(axis=1).max()
            self._prune(nodes[batch], candidates[batch, :width], degree, alpha)


def _mark_new_nodes(
    candidates: np.ndarray, seen: np.ndarray, query_rows: np.ndarray
) -> np.ndarray:
    """Return each query's unseen candidates, deduplicated, and mark them as seen."""
    candidates = np.sort(candidates, axis=1)
    # NO_NODE maps to the extra last column of ``seen``.
    flat_indices = candidates + (query_rows * seen.shape[1])[:, None]
    already_seen = seen.take(flat_indices)
    already_seen[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    seen.put(flat_indices, True)
    return _trim_padding(np.where(already_seen, NO_NODE, candidates))


def _trim_padding(nodes: np.ndarray) -> np.ndarray:
    """Sort each row and drop columns that contain only padding, keeping at least one column."""
    nodes = np.sort(nodes, axis=1)
    return nodes[:, -max(np.count_nonzero(nodes.max(axis=0) != NO_NODE), 1) :]


def _mask_existing_neighbours(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.where((edges == nodes[:, None]).any(axis=1), NO_NODE, nodes)
