"""Hierarchical navigable small-world graphs over the vectors of one shard, as flat neighbour arrays.

Layer by layer the graph holds more of the nodes: the first nodes form the top layer and the
bottom one has them all.  Row ``i`` of a layer's array names the neighbours of node ``i``; -1
fills the rest.  Nearness is the inner product.  Vectors of unequal length get one more
component that makes all of them equally long; a query has zero there, so its inner products
stay as they are and the nearest node is also the one with the least distance.

Searches of many queries advance together, one node of each query at a time.
"""

from __future__ import annotations

import numpy as np

BATCH = 256  # nodes that enter a layer together, and queries that advance together


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a further component that gives all of them the length of the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    scale = np.sqrt(squares.max(initial=0)) or 1.0
    rest = np.sqrt(np.maximum(1 - squares / scale**2, 0))
    return np.column_stack([vectors / scale, rest]).astype(np.float32)


def _expand(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entry: np.ndarray,
            width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes that each query finds in one layer, and their scores, in no order."""
    n = len(queries)
    nodes = np.full((n, width), -1)
    scores = np.full((n, width), -np.inf, np.float32)
    done = np.zeros((n, width), bool)
    seen = np.zeros((n, len(links)), bool)
    nodes[:, 0] = entry
    scores[:, 0] = np.einsum("ij,ij->i", vectors[entry], queries)
    seen[np.arange(n), entry] = True
    live = np.arange(n)
    while len(live):
        waiting = np.where(done[live], -np.inf, scores[live])
        best = waiting.argmax(axis=1)
        more = waiting[np.arange(len(live)), best] > -np.inf
        live, best = live[more], best[more]
        done[live, best] = True
        near = links[nodes[live, best]]
        new = (near >= 0) & ~seen[live[:, None], near]
        row, slot = np.nonzero(new)
        if not len(row):
            continue
        node = near[row, slot]
        seen[live[row], node] = True
        found = np.full(near.shape, -np.inf, np.float32)
        found[row, slot] = np.einsum("ij,ij->i", vectors[node], queries[live[row]])
        gain = found.max(axis=1) > scores[live].min(axis=1)
        live_gain, found, near = live[gain], found[gain], near[gain]
        both = np.concatenate([scores[live_gain], found], axis=1)
        keep = np.argpartition(-both, width - 1, axis=1)[:, :width]
        scores[live_gain] = np.take_along_axis(both, keep, 1)
        nodes[live_gain] = np.take_along_axis(np.concatenate([nodes[live_gain], near], axis=1), keep, 1)
        done[live_gain] = np.take_along_axis(
            np.concatenate([done[live_gain], np.zeros(near.shape, bool)], axis=1), keep, 1)
    nodes[scores == -np.inf] = -1
    return nodes, scores


def search(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray,
           width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` near nodes of each query with their scores, best first; -1 fills the rest."""
    entry = np.zeros(len(queries), np.int64)
    for links in layers[:-1]:
        entry = _expand(links, vectors, queries, entry, 1)[0][:, 0]
    nodes, scores = _expand(layers[-1], vectors, queries, entry, width)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Choose ``most`` neighbours among candidates, best first, that lie in different directions.

    A candidate counts as another direction if it is nearer to the node than to every neighbour
    chosen before it.  Places left over go to the nearest of the others.
    """
    order = np.argsort(-scores, axis=1, kind="stable")
    nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
    points = vectors[nodes]
    alike = points @ points.transpose(0, 2, 1)
    closest = np.full(nodes.shape, -np.inf, np.float32)
    chosen = np.zeros(nodes.shape, bool)
    for j in range(nodes.shape[1]):
        chosen[:, j] = (closest[:, j] < scores[:, j]) & (nodes[:, j] >= 0)
        np.maximum(closest, alike[:, j], out=closest, where=chosen[:, j, None])
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(np.where(scores > -np.inf, nodes, -1), order, 1)


def _link_back(links: np.ndarray, vectors: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Add ``source`` to the neighbours of ``target``; where they are too many, a spread choice stays."""
    most = links.shape[1]
    new = (links[target] != source[:, None]).all(axis=1)
    source, target = source[new], target[new]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    for first in range(0, int(place.max(initial=-1)) + 1, 8):  # a node that many link to takes them by eights
        now = (place >= first) & (place < first + 8)
        rows, row = np.unique(target[now], return_inverse=True)
        fresh = np.full((len(rows), 8), -1)
        fresh[row, place[now] - first] = source[now]
        nodes = np.concatenate([links[rows], fresh], axis=1)
        for part in np.array_split(np.arange(len(rows)), len(rows) // 1024 + 1):
            scores = np.einsum("ijk,ik->ij", vectors[nodes[part]], vectors[rows[part]])
            scores[nodes[part] < 0] = -np.inf
            links[rows[part]] = _spread(vectors, nodes[part], scores, most)


def build(vectors: np.ndarray, degree: int, width: int) -> list[np.ndarray]:
    """The layers of a graph over ``vectors`` (equally long), top first.

    Each layer starts as a copy of the one above.  The other nodes enter in batches: each is
    linked to ``degree`` of the nodes that a search of ``width`` and its own batch offer.
    """
    sizes = [len(vectors)]
    while sizes[-1] > BATCH:
        sizes.append(sizes[-1] // degree)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * degree), -1)
        inside = len(layers[-1]) if layers else 0
        if layers:
            links[:inside] = layers[-1]
        for start in range(inside, size, BATCH):
            batch = np.arange(start, min(start + BATCH, size))
            peers = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(peers, -np.inf)
            some = np.argsort(-peers, axis=1, kind="stable")[:, :2 * degree]
            nodes, scores = batch[some], np.take_along_axis(peers, some, 1)
            if start:
                found = search([*layers, links], vectors, vectors[batch], width)
                nodes, scores = np.hstack([found[0], nodes]), np.hstack([found[1], scores])
            links[batch, :degree] = near = _spread(vectors, nodes, scores, degree)
            row, slot = np.nonzero(near >= 0)
            _link_back(links, vectors, batch[row], near[row, slot])
        layers.append(links)
    return layers
