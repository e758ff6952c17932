"""Proximity graph for one shard of unit vectors, with robust pruning and greedy range search.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node" (2019). Pruning
and search are vectorized over batches of nodes or queries. The adjacency matrix stores one row of neighbour ids per
node, padded with the node's own id.
"""

import numpy as np

from registry_lake.llm.arrays import lengths_to_offsets, run_starts

BATCH_SIZE = 256
_NEAR_CANDIDATES, _RANDOM_CANDIDATES = 40, 16
_NUM_MEDOIDS = 8
_PAIRS_PER_BATCH = 4096


def build_adjacency(
    sources: np.ndarray,
    targets: np.ndarray,
    num_nodes: int,
    max_degree: int | None = None,
) -> np.ndarray:
    """Build an adjacency matrix from deduplicated edges in input order, keeping at most ``max_degree`` per node."""
    unique_idx = np.sort(np.unique(sources * num_nodes + targets, return_index=True)[1])
    order = unique_idx[np.argsort(sources[unique_idx], kind="stable")]
    sources, targets = sources[order], targets[order]
    degrees = np.bincount(sources, minlength=num_nodes)
    columns = np.arange(len(sources)) - lengths_to_offsets(degrees)[sources]
    matrix = np.repeat(
        np.arange(num_nodes)[:, None], max_degree or degrees.max(initial=1), axis=1
    )
    in_bounds = columns < matrix.shape[1]
    matrix[sources[in_bounds], columns[in_bounds]] = targets[in_bounds]
    return matrix


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its row of ``candidates``.

    Candidates are visited nearest first and skipped if an already selected neighbour is ``alpha`` times closer to
    them than the node is. The first pass uses an alpha of 1 to preserve long-range edges, and the second fills the
    remaining slots. Returns the edges as a two-row array of sources and targets.
    """
    distances = 1 - np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes])
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    points = vectors[candidates]
    pairwise_dist = np.where(
        candidates[:, :, None] == candidates[:, None, :],
        -1,
        1 - points @ points.transpose(0, 2, 1),
    )
    selected = np.zeros(candidates.shape, bool)
    dist_to_selected = np.where(candidates == nodes[:, None], -1, np.inf)
    for slack in (1, alpha**2):
        for rank in range(candidates.shape[1]):
            accepted = (slack * dist_to_selected[:, rank] > distances[:, rank]) & (
                selected.sum(axis=1) < degree
            )
            selected[accepted, rank] = True
            dist_to_selected[accepted] = np.minimum(
                dist_to_selected[accepted], pairwise_dist[accepted, rank]
            )
    return np.stack([nodes[np.nonzero(selected)[0]], candidates[selected]])


def build_graph(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build the graph by pruning each node's nearest and random candidates, then add reverse edges up to ``degree``."""
    vectors, num_nodes, rng, edges = (
        vectors.astype(np.float32),
        len(vectors),
        np.random.default_rng(0),
        [],
    )
    num_nearest = min(_NEAR_CANDIDATES, num_nodes)
    for nodes in np.split(
        np.arange(num_nodes), range(BATCH_SIZE, num_nodes, BATCH_SIZE)
    ):
        nearest = np.argpartition(
            -(vectors[nodes] @ vectors.T), num_nearest - 1, axis=1
        )[:, :num_nearest]
        candidates = np.hstack(
            [nearest, rng.integers(num_nodes, size=(len(nodes), _RANDOM_CANDIDATES))]
        )
        edges.append(
            robust_prune(vectors, nodes, candidates, max(2 * degree // 3, 1), alpha)
        )
    forward_edges = np.hstack(edges)
    return build_adjacency(
        *np.hstack([forward_edges, forward_edges[::-1]]), num_nodes, degree
    )


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoids of a few well-separated regions, so entry points do not all fall in one dense cluster."""
    similarities = [vectors @ vectors[0]]
    while len(similarities) < _NUM_MEDOIDS:
        similarities.append(vectors @ vectors[np.max(similarities, axis=0).argmin()])
    region_ids = np.argmax(similarities, axis=0)
    members = [
        np.flatnonzero(region_ids == region_id) for region_id in np.unique(region_ids)
    ]
    return np.array(
        [
            nodes[(vectors[nodes] @ vectors[nodes].sum(axis=0)).argmax()]
            for nodes in members
        ]
    )


class ShardSearch:
    """Range search for graph nodes whose cosine similarity to a query is at least ``threshold``."""

    def __init__(
        self, vectors: np.ndarray, neighbours: np.ndarray, threshold: float, beam: int
    ):
        self._exact = vectors
        self._vectors = vectors.astype(np.float32)
        self._neighbours = neighbours
        self._threshold = threshold
        self._beam = beam
        self._medoids = find_medoids(vectors)
        # Also expand nodes slightly below the threshold, since they may be the only path to a match.
        self._reach = 1 - 1.5 * (1 - threshold) - 1e-6
        is_adjacent = np.zeros((len(vectors), -(-len(vectors) // 64) * 64), bool)
        sources = np.arange(len(vectors))[:, None]
        is_adjacent[sources, neighbours] = is_adjacent[neighbours, sources] = True
        self._linked = np.packbits(is_adjacent, axis=1).view(np.uint64)

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run greedy beam search from the medoids and return each query's best nodes and their cosine similarities."""
        shape = len(queries), self._beam
        beam_nodes = np.zeros(shape, int)
        cosines = np.full(shape, -np.inf, np.float32)
        unexpanded = np.zeros(shape, bool)
        visited = np.zeros((len(queries), len(self._vectors)), bool)
        active = np.arange(len(queries))
        candidates = np.tile(self._medoids, (len(queries), 1))
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            scores = np.where(
                unvisited,
                (self._vectors[candidates] @ queries[active, :, None])[:, :, 0],
                -np.inf,
            )
            order = np.argsort(-np.hstack([cosines[active], scores]), axis=1)[
                :, : self._beam
            ]
            for state, new_values in (
                (beam_nodes, candidates),
                (cosines, scores),
                (unexpanded, unvisited),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), order, 1
                )
            active = active[unexpanded[active].any(axis=1)]
            next_idx = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_idx] = False
            candidates = self._neighbours[beam_nodes[active, next_idx]]
        return beam_nodes, cosines

    def within_range(self, queries: np.ndarray, entry_nodes: np.ndarray) -> np.ndarray:
        """Return a boolean query-by-node matrix of matches, each verified in double precision.

        The search expands breadth-first from the beam search results and each query's entry node (-1 for none) until
        it finds no more nearby nodes, so the number of matches is not limited by the beam width.
        """
        beam_nodes, cosines = self._descend(queries.astype(np.float32))
        matches, frontier, visited = np.zeros(
            (3, len(queries), len(self._vectors)), bool
        )
        frontier[
            np.nonzero(cosines >= self._reach)[0], beam_nodes[cosines >= self._reach]
        ] = True
        frontier[np.flatnonzero(entry_nodes >= 0), entry_nodes[entry_nodes >= 0]] = True
        reached_bits = np.zeros((len(queries), self._linked.shape[1]), np.uint64)
        while len(pairs := np.flatnonzero(frontier)):
            for batch in np.split(
                pairs, range(_PAIRS_PER_BATCH, len(pairs), _PAIRS_PER_BATCH)
            ):
                query_idx, nodes = np.divmod(batch, len(self._vectors))
                exact_cosines = np.einsum(
                    "pd,pd->p", queries[query_idx], self._exact[nodes]
                )
                matches[query_idx, nodes] = exact_cosines >= self._threshold
                query_idx = query_idx[exact_cosines >= self._reach]
                nodes = nodes[exact_cosines >= self._reach]
                starts = run_starts(query_idx)
                reached_bits[query_idx[starts]] |= np.bitwise_or.reduceat(
                    self._linked[nodes], starts
                )
            visited |= frontier
            frontier = (
                np.unpackbits(
                    reached_bits.view(np.uint8), axis=1, count=len(self._vectors)
                ).view(bool)
                & ~visited
            )
        return matches
