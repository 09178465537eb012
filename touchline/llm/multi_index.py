"""The inverted multi-index of unit vectors (Babenko and Lempitsky, CVPR 2012), as it is used inside tasks.

Each half of a vector has a codebook of its own, and a pair of codes names a cell of their product grid. The squared
distance to a cell is the sum of those of the halves, so the cells can be listed from the nearest on by merging two
sorted sequences.
"""

from dataclasses import dataclass

import numpy as np

from touchline.llm.vectors import normalize_rows

KMEANS_STEPS = 12


@dataclass(frozen=True)
class MultiIndex:
    """The centroids of the vectors' first and second halves. Cell ``i * len(second) + j`` pairs the i-th and j-th."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int) -> "MultiIndex":
        """Up to ``codes`` centroids per half, by k-means."""
        half = (sample.shape[1] + 1) // 2
        return cls(
            _fit_kmeans(sample[:, :half], codes), _fit_kmeans(sample[:, half:], codes)
        )

    @property
    def cells(self) -> int:
        """How many cells the grid has."""
        return len(self.first) * len(self.second)

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest cell of each vector."""
        across, down = self._distances(vectors)
        return across.argmin(axis=1) * len(self.second) + down.argmin(axis=1)

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Each vector's ``count`` nearest cells in order, by the multi-sequence algorithm, for all vectors in step.

        With both halves' codes sorted by distance, the cells visited form a staircase. ``front`` has the distance of
        the next cell on each stair, and the least of these is visited next.
        """
        across, down = self._distances(vectors)
        firsts, seconds = (
            np.argsort(half, axis=1, kind="stable")[:, :count]
            for half in (across, down)
        )
        across, down = np.take_along_axis(across, firsts, axis=1), np.take_along_axis(
            down, seconds, axis=1
        )
        down = np.column_stack([down, np.full(len(down), np.inf)])
        each = np.arange(len(vectors))
        front = across + down[:, :1]
        taken = np.zeros(across.shape, np.intp)
        visited = np.empty((len(vectors), min(count, self.cells)), np.int32)
        for step in range(visited.shape[1]):
            stair = front.argmin(axis=1)
            along = taken[each, stair]
            visited[:, step] = (
                firsts[each, stair] * len(self.second) + seconds[each, along]
            )
            taken[each, stair], front[each, stair] = (
                along + 1,
                across[each, stair] + down[each, along + 1],
            )
        return visited

    def visits_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells one vector's traversal has visited, at most, when it reaches each of these."""
        (across,), (down,) = self._distances(vector[None])
        different, places = np.unique(cells, return_inverse=True)
        reach = (
            across[different // len(self.second)]
            + down[different % len(self.second)]
            + 1e-12
        )
        return np.searchsorted(np.sort(down), reach[:, None] - across, "right").sum(
            axis=1
        )[places]

    def visits_at_cosine(
        self, sample: np.ndarray, cosine: float, trials: int
    ) -> np.ndarray:
        """:meth:`visits_to_reach` made-up neighbours at just this cosine, which are the hardest ones to find.

        Half of them lie in random directions, and half in those in which the sample's vectors differ.
        """
        if sample.shape[1] < 2:
            return np.ones(1, np.intp)
        pick = np.random.default_rng(0)
        vectors, others = (
            sample[pick.integers(len(sample), size=trials)] for _ in range(2)
        )
        away = others * (np.arange(trials) % 2)[:, None] + 1e-6 * pick.normal(
            size=vectors.shape
        )
        away = normalize_rows(
            away - vectors * (away * vectors).sum(axis=1, keepdims=True)
        )
        cells = self.home_cells(cosine * vectors + np.sqrt(1 - cosine**2) * away)
        return np.concatenate(
            [
                self.visits_to_reach(vector, cell[None])
                for vector, cell in zip(vectors, cells)
            ]
        )

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _relative_squared_distances(
            vectors[:, :half], self.first
        ), _relative_squared_distances(vectors[:, half:], self.second)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Squared distances, less the part that depends on the point alone."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, codes: int) -> np.ndarray:
    """Lloyd's algorithm from the first points, which are in random order. A centroid without points is dropped."""
    centroids = points[:codes]
    for _ in range(KMEANS_STEPS):
        blocks = np.array_split(points, len(points) // 1024 + 1)
        nearest = np.concatenate(
            [
                _relative_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
