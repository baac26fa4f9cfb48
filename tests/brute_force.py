"""Brute-force reference implementations for verifying the search operators and solvers."""

from __future__ import annotations

import math
import random
from collections.abc import Container, Mapping

import numpy as np
import pyarrow as pa

Vectors = Mapping[int, Mapping[object, float]]


def sparse_scores(queries: Vectors, corpus: Vectors) -> list[tuple]:
    """Return ``(query_id, match_id, score, n_shared_terms)`` for every pair with a positive dot product."""
    rows = []
    for query_id, query in queries.items():
        for match_id, match in corpus.items():
            products = [
                weight * match[term] for term, weight in query.items() if term in match
            ]
            if sum(products) > 1e-12:
                rows.append((query_id, match_id, sum(products), len(products)))
    return rows


def dense_scores(
    queries: Mapping[int, list], corpus: Mapping[int, list], excluded: Container = ()
) -> list[tuple]:
    """Return ``(query_id, match_id, score)`` for every pair not in ``excluded``."""
    return [
        (query_id, match_id, float(np.dot(np.float64(query), np.float64(match))))
        for query_id, query in queries.items()
        for match_id, match in corpus.items()
        if (query_id, match_id) not in excluded
    ]


def top_k_per_query(scores: list[tuple], k: int) -> list[tuple]:
    """Return the ``k`` highest-scoring rows for each query, with their rank appended."""
    rows, counts = [], {}
    for row in sorted(scores, key=lambda row: (-round(row[2], 9), row[1])):
        counts[row[0]] = counts.get(row[0], 0) + 1
        if counts[row[0]] <= k:
            rows.append((*row, counts[row[0]]))
    return rows


def connected_components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of node IDs."""
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def random_sparse_vectors(seed: int, count: int, weights=(1, 1, 1, 2, 3)) -> Vectors:
    """Generate unit vectors with skewed terms and many ties. A third are duplicates, and one contains every term."""
    rng = random.Random(seed)
    raw = [
        {
            int(rng.paretovariate(0.5)) % 60: rng.choice(weights)
            for _ in range(rng.randint(1, 7))
        }
        for _ in range(count)
    ]
    raw[::3] = [raw[0]] * len(raw[::3])
    raw[-1] = dict.fromkeys(range(60), 1)
    norms = [math.hypot(*vector.values()) or 1 for vector in raw]
    ids = rng.sample(range(-(2**40), 2**40), count)
    return {
        key: {term: w / norm for term, w in vector.items()}
        for key, vector, norm in zip(ids, raw, norms)
    }


class Factors:
    """User and movie factor vectors keyed by ID, loaded from a model's factor table."""

    def __init__(self, table: pa.Table):
        self.user, self.movie = (
            {
                row["id"]: np.float64(row["factors"])
                for row in table.to_pylist()
                if row["side"] == side
            }
            for side in ("user", "movie")
        )

    def predict(self, user: int | None, movie: int) -> float | None:
        return (
            float(self.user[user] @ self.movie[movie])
            if user in self.user and movie in self.movie
            else None
        )

    def rmse(self, ratings: list[tuple]) -> float:
        """Compute the RMSE over ``(user, movie, rating)`` tuples, skipping those without a prediction."""
        pairs = [(rating, self.predict(user, movie)) for user, movie, rating in ratings]
        return math.sqrt(
            np.mean(
                [
                    (rating - predicted) ** 2
                    for rating, predicted in pairs
                    if predicted is not None
                ]
            )
        )

    def best_user_vectors(
        self, ratings: list[tuple], reg: float = 0.1
    ) -> dict[int, np.ndarray]:
        """Solve regularized least squares for each user's factors, holding the movie factors fixed."""
        by_user: dict[int, list] = {}
        for user, movie, rating in ratings:
            if movie in self.movie:
                by_user.setdefault(user, []).append([rating, *self.movie[movie]])
        optimal_factors = {}
        for user, rows in by_user.items():
            targets = np.array(rows)[:, 0]
            features = np.array(rows)[:, 1:]
            optimal_factors[user] = np.linalg.solve(
                features.T @ features + reg * len(rows) * np.eye(features.shape[1]),
                features.T @ targets,
            )
        return optimal_factors

    def assert_users_are_optimal(self, ratings: list[tuple]) -> None:
        expected = self.best_user_vectors(ratings)
        assert expected.keys() == self.user.keys()
        assert (
            max(
                np.abs(vector - self.user[user]).max()
                for user, vector in expected.items()
            )
            < 1e-4
        )
