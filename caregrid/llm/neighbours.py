"""Approximate nearest neighbours from a few random projections.

A Gaussian projection keeps distances in a known way: the squared projected distance over the
squared true one follows a chi-square distribution with as many degrees as there are projections.
Projected vectors are indexed in a kd-tree, neighbours are taken from it in order of projected distance
and verified on the whole vectors, until the distribution says that a nearer one is unlikely to
be left.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.vectors import is_complete, search_blocks

#: Projections (an even number), and the most vectors in a leaf of the tree.
PROJECTIONS, LEAF = 8, 64


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which a chi-square variable with an even number of degrees lies with a chance of ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


class KdTree:
    """Points in leaves of at most ``LEAF``, split at the median of their widest side."""

    def __init__(self, points: np.ndarray):
        self.order, self.leaves = np.arange(len(points)), []
        parts = [(0, len(points))]
        while parts:
            start, end = parts.pop()
            own = self.order[start:end]
            if end - start <= LEAF:
                self.leaves.append((start, end))
                continue
            side = int(np.argmax(np.ptp(points[own], axis=0)))
            half = (end - start) // 2
            self.order[start:end] = own[np.argpartition(points[own, side], half)]
            parts += [(start, start + half), (start + half, end)]
        self.low = np.array([points[self.order[a:b]].min(axis=0) for a, b in self.leaves])
        self.high = np.array([points[self.order[a:b]].max(axis=0) for a, b in self.leaves])

    def nearest_leaves(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaves by squared distance from a point, and these distances."""
        away = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distance = (away * away).sum(axis=1)
        order = np.argsort(distance)
        return order, distance[order]


def nearest_by_cosine(certainty: float):
    """A block search that stops once no nearer vector is left with a chance of ``certainty`` for each."""
    limit = chi_square_quantile(certainty, PROJECTIONS)

    def search(query_ids, queries, ids, vectors, k):
        if not len(ids) or not len(query_ids):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        lengths, query_lengths = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
        units, asked = vectors / lengths[:, None], queries / query_lengths[:, None]
        projection = np.random.default_rng(3).normal(size=(vectors.shape[1], PROJECTIONS))
        tree = KdTree(units @ projection)
        units, ids_in_order = units[tree.order], ids[tree.order]
        rows, others, scores = [], [], []
        for i, point in enumerate(asked @ projection):
            leaves, distance = tree.nearest_leaves(point)
            seen, cosines, at, best = [], [], 0, -np.inf
            # Copies of the query are all at distance 0 but for rounding; the smallest ids can be in any of their leaves.
            while at < len(leaves) and not (best > -np.inf and distance[at] > limit * max(0.0, 2 - 2 * best) + 1e-12):
                # More leaves at a time the longer it takes.
                take = max(4, at)
                own = np.concatenate([np.arange(*tree.leaves[leaf]) for leaf in leaves[at:at + take]])
                own = own[ids_in_order[own] != query_ids[i]]
                seen.append(own)
                cosines.append(units[own] @ asked[i])
                at += take
                found = np.concatenate(cosines)
                if len(found) >= k:
                    best = np.partition(found, -k)[-k]
            seen, cosines = np.concatenate(seen), np.concatenate(cosines)
            near = tree.order[seen[cosines >= best - 1e-9]]
            # The original vectors decide, each summed in the same order, so that equal vectors tie.
            exact = (vectors[near] * queries[i]).sum(axis=1) / (lengths[near] * query_lengths[i])
            top = np.lexsort((ids[near], -exact))[:k]
            rows.append(np.full(len(top), i))
            others.append(near[top])
            scores.append(exact[top])
        return np.concatenate(rows), np.concatenate(others), np.concatenate(scores)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, certainty: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest cosine for each query among ``vectors`` (``vec_id``, ``vector``).

    Returns ``query_id, rank, vec_id, score``. Null vectors, zero vectors and those with a null or
    non-finite component take no part. Each true neighbour is found with a chance of ``certainty`` or more. Fewer
    than k candidates are all returned, ties go to the smaller id, and rows that repeat an id are not
    candidates for it.
    """
    usable = vectors.where(is_complete(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return search_blocks(usable, is_query, nearest_by_cosine(certainty), k, "double")
