"""A flat proximity graph over the unit vectors of one shard: robust-pruned neighbour lists
(Subramanya et al., 2019), and greedy search in it."""

from __future__ import annotations

import numpy as np

DEGREE = 16
BEAM = 32
SLACK = 1.2  # a neighbour is left out if a kept one is this much nearer to it
QUERIES = 256  # searched side by side


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def _greedy(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` nodes found for each query, and a table of all nodes seen."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), dtype=bool)
    seen[:, start] = True
    nodes = np.full((len(queries), beam), start)
    likeness = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    likeness[:, 0] = queries @ vectors[start]
    done = likeness == -np.inf
    while not done.all():
        best = np.where(done, -np.inf, likeness).argmax(axis=1)
        active = ~done[rows, best]
        done[rows, best] = True
        near = graph[nodes[rows, best]]
        fresh = ~seen[rows[:, None], near] & active[:, None]
        seen[rows[:, None], near] |= active[:, None]
        found = np.where(fresh, np.einsum("qrd,qd->qr", vectors[near], queries), -np.inf).astype(np.float32)
        merged = np.concatenate((likeness, found), axis=1)
        top = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        likeness = np.take_along_axis(merged, top, axis=1)
        nodes = np.take_along_axis(np.concatenate((nodes, near), axis=1), top, axis=1)
        done = np.take_along_axis(np.concatenate((done, ~fresh), axis=1), top, axis=1) | (likeness == -np.inf)
    return nodes, seen


def _pruned(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Robust pruning of each row of candidates; free places point to the node itself."""
    near = vectors[candidates]
    distance = 1 - (near @ vectors[own][:, :, None])[:, :, 0]
    between = 1 - near @ near.transpose(0, 2, 1)
    alive = candidates != own[:, None]
    rows, chosen = np.arange(len(own)), np.repeat(own[:, None], degree, axis=1)
    for k in range(degree):
        nearest = np.where(alive, distance, np.inf).argmin(axis=1)
        some = alive[rows, nearest]
        chosen[some, k] = candidates[rows, nearest][some]
        alive &= (SLACK * between[rows, nearest] > distance) & (candidates != candidates[rows, nearest][:, None])
        alive[rows, nearest] = False
    return chosen


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbour lists of all nodes, as one row of node numbers each."""
    rng = np.random.default_rng(0)
    graph = rng.integers(0, len(vectors), (len(vectors), degree))
    start, order = medoid(vectors), rng.permutation(len(vectors))
    for at in range(0, len(order), QUERIES):
        own = order[at:at + QUERIES]
        nodes, _ = _greedy(vectors, graph, vectors[own], start, beam)
        graph[own] = _pruned(vectors, own, np.concatenate((nodes, graph[own]), axis=1), degree)
        target, source = graph[own].ravel(), np.repeat(own, degree)
        order_in = np.lexsort((source, target))  # links back, at most one list's worth a node at a time
        target, source = target[order_in], source[order_in]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        target, source, rank = target[rank < degree], source[rank < degree], rank[rank < degree]
        touched = np.unique(target)
        back = np.repeat(touched[:, None], degree, axis=1)
        back[np.searchsorted(touched, target), rank] = source
        graph[touched] = _pruned(vectors, touched, np.concatenate((graph[touched], back), axis=1), degree)
    return graph


def within_range(vectors: np.ndarray, graph: tuple[np.ndarray, np.ndarray], own: np.ndarray, queries: np.ndarray,
                 least: float, beam: int = BEAM) -> np.ndarray:
    """Which nodes a range-expanding search finds for each query at a similarity of ``least`` or more.

    ``graph`` holds the neighbours of all nodes in turn and where each node's begin (and end).  A
    query that is a node itself (``own``, else -1) starts there, the others where greedy search from
    the medoid gets closest.  From then on the neighbours of every node in range are looked at until
    none of them adds another one, so the search widens with the number of vectors in range.
    """
    near, begins = graph
    seen = np.zeros((len(queries), len(vectors)), dtype=bool)
    inside = np.zeros_like(seen)
    here = np.flatnonzero(own >= 0)
    seen[here, own[here]] = inside[here, own[here]] = True
    guests = np.flatnonzero(own < 0)
    if len(guests):
        lists = np.diff(begins)
        square = np.repeat(np.arange(len(vectors))[:, None], max(lists.max(), 1), axis=1)
        square[np.repeat(np.arange(len(vectors)), lists), np.arange(len(near)) - np.repeat(begins[:-1], lists)] = near
        nodes, _ = _greedy(vectors, square, queries[guests], medoid(vectors), min(beam, len(vectors)))
        inside[guests[:, None], nodes] = np.einsum("qbd,qd->qb", vectors[nodes], queries[guests]) >= least
        seen[guests[:, None], nodes] = True
    query, node = np.nonzero(inside)
    while len(query):
        lists = begins[node + 1] - begins[node]
        at = np.arange(lists.sum()) - np.repeat(lists.cumsum() - lists, lists) + np.repeat(begins[node], lists)
        pairs = np.unique(np.repeat(query, lists) * len(vectors) + near[at])
        query, node = np.divmod(pairs[~seen.ravel()[pairs]], len(vectors))
        seen[query, node] = True
        close = np.einsum("nd,nd->n", vectors[node], queries[query]) >= least
        query, node = query[close], node[close]
        inside[query, node] = True
    return inside
