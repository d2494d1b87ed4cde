"""Build and search the robust-pruned directed graph for one shard of vectors, following Subramanya et al. (2019).

Points are inserted in batches of increasing size. The nodes visited by a greedy search for each point become its
candidate neighbours. Robust pruning selects the nearest candidate, then only those that are not much closer to an
already selected one. Selected neighbours get a reverse edge, and are pruned in turn when their adjacency lists
overflow. All searches in a batch are vectorized, expanding one node per query at each step.
"""

from dataclasses import dataclass

import numpy as np

from showtally.llm.arrays import concat_ranges, run_start_mask

_SEARCHES_PER_BATCH = 256
ENTRY_POINTS = 32


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters: maximum out-degree, search beam width and pruning slack factor."""

    degree: int = 48
    beam: int = 64
    alpha: float = 1.2


class InnerProductSpace:
    """Points compared by inner product, where larger is nearer. ``none`` is the sentinel node id used for padding."""

    def __init__(self, points: np.ndarray):
        self.none = len(points)
        self.points = np.vstack([points, np.zeros(points.shape[1])])

    def farness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the negated inner product of each query with each node in its row, or infinity for padding."""
        products = np.matmul(self.points.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes < self.none, -products, np.inf)


def build_graph(space: InnerProductSpace, params: GraphParams) -> np.ndarray:
    """Build the graph and return each node's adjacency list, padded with ``space.none``.

    The points must be L2-normalized, so that one minus their inner product is half their squared distance. The first
    ``ENTRY_POINTS`` points are the entry points for every search, and the rest must be in random order.
    """
    # Reserve 50% extra slots for reverse edges, so that nodes only need pruning occasionally.
    edges = np.full((space.none + 1, params.degree * 3 // 2), space.none, np.int32)
    num_inserted = 1
    while num_inserted < space.none:
        nodes = np.arange(
            num_inserted,
            min(
                space.none,
                num_inserted + min(_SEARCHES_PER_BATCH, 1 + num_inserted // 4),
            ),
        )
        _, visited = beam_search(
            space,
            edges,
            space.points[nodes],
            params.beam,
            min(num_inserted, ENTRY_POINTS),
        )
        edges[nodes, : params.degree] = _robust_prune(space, nodes, visited, params)
        _add_reverse_edges(space, edges, nodes, params)
        num_inserted += len(nodes)
    overfull = np.flatnonzero(
        edges[:, params.degree :].min(axis=1, initial=space.none) < space.none
    )
    edges[overfull, : params.degree] = _robust_prune(
        space, overfull, edges[overfull], params
    )
    # Add an edge from each node to the next, forming a cycle that keeps every node reachable.
    return np.column_stack(
        [
            edges[:-1, : params.degree],
            np.roll(np.arange(space.none, dtype=np.int32), -1),
        ]
    )


def beam_search(
    space: InnerProductSpace,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    entry_points: int = ENTRY_POINTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found for each query, nearest first, and the nodes visited."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), space.none + 1), bool)
    beam = np.full((len(queries), beam_width), space.none, np.int32)
    distances = np.full((len(queries), beam_width), np.inf)
    unvisited = np.zeros((len(queries), beam_width), bool)
    visited = []
    candidates = np.tile(
        np.arange(min(entry_points, space.none), dtype=np.int32), (len(queries), 1)
    )
    while len(rows):
        active = rows[:, 0]
        candidates = np.sort(np.where(seen[rows, candidates], space.none, candidates))
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = space.none
        candidates = candidates[:, candidates.min(axis=0) < space.none]
        seen[rows, candidates] = True
        all_distances = np.hstack(
            [distances[active], space.farness(queries[active], candidates)]
        )
        best = (
            np.argsort(all_distances, kind="stable")[:, :beam_width]
            + all_distances.shape[1] * np.arange(len(active))[:, None]
        )
        distances[active], beam[active] = all_distances.take(best), np.hstack(
            [beam[active], candidates]
        ).take(best)
        unvisited[active] = np.hstack(
            [unvisited[active], candidates < space.none]
        ).take(best)

        active = active[unvisited[active].any(axis=1)]
        nearest = unvisited[active].argmax(axis=1)
        unvisited[active, nearest] = False
        visited.append(np.full(len(queries), space.none, np.int32))
        visited[-1][active] = beam[active, nearest]
        rows = active[:, None]
        candidates = edges[beam[active, nearest]]
    return beam, np.column_stack(visited)


def _robust_prune(
    space: InnerProductSpace,
    nodes: np.ndarray,
    candidates: np.ndarray,
    params: GraphParams,
) -> np.ndarray:
    """Greedily select each node's nearest candidates, dropping any that are ``alpha`` times closer to one selected."""
    selected = np.full((len(nodes), params.degree), space.none, np.int32)
    for start in range(0, len(nodes), _SEARCHES_PER_BATCH):
        batch = slice(start, start + _SEARCHES_PER_BATCH)
        distances = 1 + space.farness(space.points[nodes[batch]], candidates[batch])
        order = np.argsort(distances, kind="stable")[
            :, : 2 * max(params.beam, params.degree)
        ]
        pool, distances = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates[batch], distances)
        )
        points = space.points.take(pool, axis=0)
        products = np.matmul(points, points.transpose(0, 2, 1))
        rows = np.arange(len(pool))
        eligible = pool < space.none
        for slot in range(params.degree):
            nearest = eligible.argmax(axis=1)
            selected[batch, slot] = np.where(
                eligible[rows, nearest], pool[rows, nearest], space.none
            )
            eligible &= params.alpha**2 * (1 - products[rows, nearest]) > distances
            eligible[rows, nearest] = False
    return selected


def _add_reverse_edges(
    space: InnerProductSpace, edges: np.ndarray, nodes: np.ndarray, params: GraphParams
) -> None:
    """Add a reverse edge from each new neighbour of ``nodes``, pruning any adjacency list that overflows."""
    source_idx, slot = np.nonzero(edges[nodes] < space.none)
    order = np.argsort(edges[nodes[source_idx], slot], kind="stable")
    sources = nodes[source_idx][order]
    targets = edges[nodes[source_idx], slot][order]
    run_starts = np.flatnonzero(run_start_mask(targets))
    targets, num_added = targets[run_starts], np.diff(run_starts, append=len(targets))
    degrees = (edges[targets] < space.none).sum(axis=1)
    capacity = edges.shape[1]
    padded = np.pad(
        edges[targets], ((0, 0), (0, num_added.max())), constant_values=space.none
    )
    padded[
        np.repeat(np.arange(len(targets)), num_added), concat_ranges(degrees, num_added)
    ] = sources
    overflows = degrees + num_added > capacity
    edges[targets] = np.where(overflows[:, None], space.none, padded[:, :capacity])
    edges[targets[overflows], : params.degree] = _robust_prune(
        space, targets[overflows], padded[overflows], params
    )
