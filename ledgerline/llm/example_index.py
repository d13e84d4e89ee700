"""Exact nearest examples by cosine over a block-max inverted index.

Examples are numbered so that those with the same heaviest term stand together,
and cut into blocks.  Each term has its postings and, per block, the highest
weight it reaches there.  A query's terms times these maxima bound what any
example of a block can score; blocks are opened from the highest bound down until
no other can hold one of the k nearest.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


def unit_vectors(terms: np.ndarray, counts: np.ndarray, owners: np.ndarray, idf: np.ndarray, n_owners: int) -> np.ndarray:
    """TF-IDF weights, (1 + ln count) times idf, scaled to length one per owner."""
    weights = (1 + np.log(counts)) * idf[terms]
    lengths = np.sqrt(np.bincount(owners, weights * weights, n_owners))
    return weights / lengths[owners]


class ExampleIndex:
    """Examples given by their entries: the owner's number, a term and its count."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_examples: int, n_terms: int):
        documents = np.bincount(terms, minlength=n_terms)
        self.idf = np.log((n_examples + 1) / (documents + 0.5))
        weights = unit_vectors(terms, counts, owners, self.idf, n_examples)
        by_weight = np.lexsort((-weights, owners))
        heaviest = np.full(n_examples, n_terms)
        first = by_weight[np.flatnonzero(np.diff(owners[by_weight], prepend=-1))]
        heaviest[owners[first]] = terms[first]
        #: The examples' own numbers, in the index's order.
        self.order = np.argsort(heaviest, kind="stable")
        places = np.argsort(self.order)[owners]

        self.n_blocks = -(-n_examples // BLOCK)
        cells = terms * self.n_blocks + places // BLOCK
        by_cell = np.lexsort((places, cells))
        self.places, self.weights = places[by_cell], weights[by_cell]
        self.starts = np.searchsorted(cells[by_cell], np.arange(n_terms * self.n_blocks + 1))
        self.maxima = np.zeros(n_terms * self.n_blocks)
        np.maximum.at(self.maxima, cells, weights)
        self.maxima = self.maxima.reshape(n_terms, self.n_blocks)

    def nearest(self, terms: list[int], counts: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0, and these cosines.

        Equal cosines go by place in the index.  Bounds and scores are added up in
        the same order, so a bound is never below a score, rounding included.
        """
        at = np.array(terms, np.int64)
        query = unit_vectors(at, np.array(counts, float), np.zeros(len(at), np.int64), self.idf, 1)
        bounds = np.zeros(self.n_blocks)
        for term, weight in zip(terms, query, strict=True):
            bounds += weight * self.maxima[term]
        best, best_scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            bound = bounds[block]
            if bound <= 0 or len(best) == k and bound < best_scores[-1]:
                break
            if len(best) == k and bound == best_scores[-1] and block * BLOCK > best[-1]:
                continue
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, query, strict=True):
                start, end = self.starts[term * self.n_blocks + block : term * self.n_blocks + block + 2]
                scores[self.places[start:end] - block * BLOCK] += weight * self.weights[start:end]
            found = np.flatnonzero(scores)
            best = np.concatenate([best, found + block * BLOCK])
            best_scores = np.concatenate([best_scores, scores[found]])
            kept = np.lexsort((best, -best_scores))[:k]
            best, best_scores = best[kept], best_scores[kept]
        return self.order[best], best_scores
