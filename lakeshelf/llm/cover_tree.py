"""Exact search for the largest inner products with two cover trees.

Vectors of a node lie within ``radius`` of its centre, and centres of sibling
nodes are further apart than the radius that made them.  For a node of queries
and a node of vectors, the inner product of the centres, widened by both radii,
bounds every score between them; a pair of nodes whose bound is below the worst
of the queries' k best scores so far is skipped with all below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Vectors that a leaf holds; leaves are compared with one matrix product.
LEAF = 512


class Node:
    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        """Cover ``vectors[rows]``; splits until nodes have few vectors or equal ones."""
        self.rows = rows
        own = vectors[rows]
        self.centre = own.mean(axis=0, dtype=np.float64)
        self.length = float(np.linalg.norm(self.centre))
        away = np.sqrt(np.square(own - self.centre).sum(axis=1))
        self.radius = float(away.max(initial=0.0))
        self.children, self.own = [], None
        if len(rows) > LEAF and self.radius > 0:
            parts = list(_cover(vectors, rows, self.radius))
            self.children = [Node(vectors, part) for part in (parts if len(parts) > 1 else np.array_split(rows, 2))]
        else:
            self.own = own


def _cover(vectors: np.ndarray, rows: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Balls around vectors that no earlier ball covers.

    A ball has half the node's radius, or more where the vectors are so far
    apart that it would hold less than half of those that are left.  The last
    ones stay together once a leaf holds them.
    """
    while len(rows) > LEAF:
        away = np.sqrt(np.square(vectors[rows] - vectors[rows[0]]).sum(axis=1))
        near = away <= max(radius / 2, float(np.median(away)))
        yield rows[near]
        rows = rows[~near]
    if len(rows):
        yield rows


class Best:
    """The k best scores of each query so far, ties going to smaller ids; a match found again counts once.

    Each query has k places; those without a match yet score minus infinity.
    ``worst`` is what a match must reach to be worth adding.
    """

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.score = np.full((len(ids), k), -np.inf)
        self.worst = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        """Take up matches; only the queries that they belong to are ranked again."""
        last = self.score[query, -1]
        better = (score > last) | ((score == last) & (found < self.found[query, -1]))
        query, found, score = query[better], found[better], score[better]
        if not len(query):
            return
        changed = np.unique(query)
        query = np.concatenate((np.repeat(changed, self.k), query))
        found, score = np.concatenate((self.found[changed].ravel(), found)), np.concatenate((self.score[changed].ravel(), score))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        new = score > -np.inf
        new[1:] &= (query[1:] != query[:-1]) | (found[1:] != found[:-1]) | (score[1:] != score[:-1])
        query, found, score = query[new], found[new], score[new]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.found[query[kept], place[kept]], self.score[query[kept], place[kept]] = found[kept], score[kept]
        self.worst[changed] = np.maximum(self.worst[changed], self.score[changed, -1])

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, found id and score of every match."""
        query, place = np.nonzero(self.score > -np.inf)
        return self.ids[query], self.found[query, place], self.score[query, place]


def search(query_tree: Node, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` what ``vectors`` named ``ids`` have for the queries; a query is no match for its own id."""
    waiting = [(query_tree, Node(vectors, np.arange(len(vectors))))] if len(vectors) and len(query_tree.rows) else []
    while waiting:
        q, v = waiting.pop()
        worst = best.worst[q.rows]
        reach = float(q.centre @ v.centre) + q.radius * v.length + v.radius * q.length + q.radius * v.radius
        if reach * (1 + 1e-9) + 1e-6 < worst.min():
            continue
        if q.children and (q.radius >= v.radius or not v.children):
            waiting += [(child, v) for child in q.children]
        elif v.children:
            # The node most like the queries is searched first, as the last one on the stack.
            waiting += [(q, child) for child in sorted(v.children, key=lambda c: float(q.centre @ c.centre))]
        else:
            scores = q.own @ v.own.T
            row, column = np.divmod(np.flatnonzero(scores >= worst.astype(scores.dtype)[:, None]), len(v.rows))
            query, found = q.rows[row], ids[v.rows[column]]
            other = best.ids[query] != found
            best.add(query[other], found[other], scores[row, column][other].astype(np.float64))
