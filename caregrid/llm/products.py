"""Exact top-k search by inner product, in buckets of vectors of similar length.

A product is two lengths times a cosine. With the k-th best product so far, each bucket therefore
needs a certain cosine. Where that is above 1, no vector of the bucket can win and none of the shorter
ones after it. Where it is high, the vectors' largest coordinates rule most out; where it is low,
their lengths do as much for less. What remains is multiplied out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.vectors import is_complete, search_blocks

#: Vectors in a bucket, coordinates looked at first, and the cosine from which they are looked at.
BUCKET, FOCUS, HIGH_COSINE = 1024, 4, 0.6


def _multiply(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers."""
    if len(vectors) and np.abs(vectors).max() * np.abs(query).max() * len(query) < 2**53:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def _could_win(units: np.ndarray, query: np.ndarray, needed: float) -> np.ndarray:
    """Whether a few coordinates still allow the cosine needed: the others add at most their lengths' product."""
    focus = np.argsort(-np.abs(query))[:FOCUS]
    own, asked = units[:, focus], query[focus]
    rest = np.sqrt(np.maximum(1 - (own * own).sum(axis=1), 0) * max(1 - float(asked @ asked), 0))
    return own @ asked + rest >= needed - 1e-9


def largest_products(query_ids, queries, ids, vectors, k):
    """A block search for the largest products."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    rows, others, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, query in enumerate(queries):
        size = float(np.sqrt(query @ query))
        top, best, least = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for start in range(0, len(ids), BUCKET):
            own = np.arange(start, min(start + BUCKET, len(ids)))
            if least is not None and least > 0:
                needed = least / max(size * lengths[start], 1e-300)
                if needed > 1 + 1e-9:
                    break
                if needed >= HIGH_COSINE:
                    own = own[_could_win(units[own], query / size, needed)]
                else:
                    own = own[:np.searchsorted(-lengths[own], -least / size * (1 - 1e-9), "right")]
            own = own[ids[own] != query_ids[i]]
            products = _multiply(vectors[own], query)
            if least is not None:
                own, products = own[products >= least], products[products >= least]
            top, best = np.concatenate((top, own)), np.concatenate((best, products))
            keep = np.lexsort((ids[top], -best))[:k]
            top, best = top[keep], best[keep]
            if len(best) == k:
                least = int(best[-1])
        rows.append(np.full(len(top), i))
        others.append(order[top])
        scores.append(best)
    return np.concatenate(rows), np.concatenate(others), np.concatenate(scores)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query among ``vectors`` (``vec_id``, ``vector``).

    The components are whole numbers, and the products exact. Returns ``query_id, rank, vec_id, score``. Null vectors
    and those with a null or non-finite component take no part; zero vectors do. Fewer than k
    candidates are all returned, and ties go to the smaller id.
    """
    return search_blocks(vectors.where(is_complete(F.col("vector"))), is_query, largest_products, k, "long")
