"""Vector distance and similarity metrics, all expressed as a cost: lower is better.

Matrix multiplication is fast, but its rounding error depends on a vector's position in the batch,
so identical vectors would not tie. It is therefore only used for a lower bound (``floor``). The
few remaining candidate pairs are then rescored by ``cost``, which depends only on the two vectors.
"""

from abc import ABC, abstractmethod

import numpy as np

from dustjacket.kernels.arrays import spans

# Well above the relative error of a double-precision dot product of a few thousand terms.
ROUNDING_TOLERANCE = 1e-11

_PAIR_BATCH_SIZE = 256


class Metric(ABC):
    higher_is_better = False

    def prepare_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(np.float64)

    def prepare_corpus(self, vectors: np.ndarray) -> np.ndarray:
        return self.prepare_queries(vectors)

    @abstractmethod
    def floor(self, queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
        """Return tight lower bounds on pairwise costs of prepared vectors, one row per query."""

    @abstractmethod
    def cost(self, queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
        """Return the cost between each query and the corpus vector in the same row."""

    def cost_of_pairs(
        self,
        queries: np.ndarray,
        corpus: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the costs of the given (query, row) index pairs in small batches."""
        costs = np.empty(len(query_idx))
        for span in spans(len(query_idx), _PAIR_BATCH_SIZE):
            costs[span] = self.cost(queries[query_idx[span]], corpus[row_idx[span]])
        return costs

    def flip(self, values: np.ndarray | float) -> np.ndarray | float:
        """Convert costs to user-facing scores, or vice versa."""
        return 0.0 - values if self.higher_is_better else values


class SquaredDistance(Metric):
    """Squared Euclidean distance, without normalisation."""

    def floor(self, queries, corpus):
        lower_bound = (-2 * queries) @ corpus.T
        lower_bound += (1 - ROUNDING_TOLERANCE) * squared_norms(queries)[:, None]
        lower_bound += (1 - ROUNDING_TOLERANCE) * squared_norms(corpus)
        return lower_bound

    def cost(self, queries, corpus):
        return squared_norms(queries - corpus)


class Cosine(Metric):
    """Cosine similarity, defined as 0 if either vector is zero."""

    higher_is_better = True

    def prepare_queries(self, vectors):
        vectors = vectors.astype(np.float64)
        norms = np.sqrt(squared_norms(vectors))
        vectors /= np.where(norms > 0, norms, 1)[:, None]
        return vectors

    def floor(self, queries, corpus):
        lower_bound = -queries @ corpus.T
        lower_bound -= ROUNDING_TOLERANCE * queries.any(axis=1)[:, None]
        return lower_bound

    def cost(self, queries, corpus):
        return -(queries * corpus).sum(axis=1)


class MeanOfTwoCosines(Cosine):
    """Mean cosine similarity between a query and the two vectors concatenated in a corpus row."""

    def prepare_corpus(self, vectors):
        first, second = np.hsplit(vectors, 2)
        return (self.prepare_queries(first) + self.prepare_queries(second)) / 2


class CosineOrDistance(Metric):
    """Per-query metric, selected by the query's last element: 1 for cosine, 0 for squared distance.

    The score is a cost in both cases, so cosine similarity is negated.
    """

    def prepare_queries(self, vectors):
        raw_vectors = vectors[:, :-1].astype(np.float64)
        metric_flag = vectors[:, -1:]
        return np.c_[
            np.where(metric_flag, COSINE.prepare_queries(raw_vectors), raw_vectors),
            metric_flag,
        ]

    def prepare_corpus(self, vectors):
        return np.stack(
            [vectors.astype(np.float64), COSINE.prepare_corpus(vectors)], axis=1
        )

    def floor(self, queries, corpus):
        lower_bound = np.empty((len(queries), len(corpus)))
        for metric_flag, metric in enumerate((SQUARED_DISTANCE, COSINE)):
            uses_metric = queries[:, -1] == metric_flag
            lower_bound[uses_metric] = metric.floor(
                queries[uses_metric, :-1], corpus[:, metric_flag]
            )
        return lower_bound

    def cost(self, queries, corpus):
        distance_cost = SQUARED_DISTANCE.cost(queries[:, :-1], corpus[:, 0])
        return np.where(
            queries[:, -1], COSINE.cost(queries[:, :-1], corpus[:, 1]), distance_cost
        )


COSINE = Cosine()
SQUARED_DISTANCE = SquaredDistance()


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)


def nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance. Ties go to the lowest index."""
    points = SQUARED_DISTANCE.prepare_queries(points)
    lower_bound = SQUARED_DISTANCE.floor(points, centroids)
    nearest = lower_bound.argmin(axis=1)
    distance = SQUARED_DISTANCE.cost(points, centroids[nearest])
    lower_bound[np.arange(len(points)), nearest] = np.inf
    # Compute exact distances to other centroids only if the lower bound does not rule them out.
    point_idx, centroid_idx = np.divmod(
        np.flatnonzero(lower_bound <= distance[:, None]), len(centroids)
    )
    costs = np.r_[
        distance,
        SQUARED_DISTANCE.cost_of_pairs(points, centroids, point_idx, centroid_idx),
    ]
    point_idx = np.r_[np.arange(len(points)), point_idx]
    centroid_idx = np.r_[nearest, centroid_idx]
    order = np.lexsort((centroid_idx, costs, point_idx))
    best = order[np.searchsorted(point_idx[order], np.arange(len(points)))]
    return centroid_idx[best], costs[best]
