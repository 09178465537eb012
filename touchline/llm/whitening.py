"""Embedding whitening with shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Eigendecomposition of the covariance matrix squares the data's condition number, losing twice as many digits. A QR
factorization of the centered rows avoids this and still needs only Gram matrices, which can be summed across tasks.
Each pass preconditions the rows with the triangular factors found so far and factors the resulting Gram matrix. A small
diagonal shift prevents Cholesky breakdown. Once the result is orthogonal, the product of the factors is R, whose SVD
gives the principal components. Input rows are never shuffled, and each pass collects one square matrix to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, posexplode, size, when

from touchline.llm.frames import pack_row, unpack_row
from touchline.llm.vectors import as_matrix, as_vectors, is_finite

MAX_PASSES = 6

_MACHINE_EPSILON = np.finfo(np.float64).eps
# If the Gram matrix's condition number is below this, one more factorization is accurate to machine precision.
_ORTHOGONALITY_THRESHOLD = 4


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` and principal ``components`` (one per row, by descending ``variances``) of ``count`` vectors.

    Variances are population variances (divided by ``count``). Directions whose variance is within rounding error are
    dropped, so there are fewer components than vectors. ``passes`` is the number of Gram matrix passes used in the fit.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def covers(self, vector: Column | str) -> Column:
        """Return whether a vector is finite and matches the model's dimension."""
        return is_finite(vector) & (size(vector) == len(self.mean))

    def project(
        self, vectors: np.ndarray, num_components: int | None = None
    ) -> np.ndarray:
        """Project row vectors onto the leading components and scale them to unit variance."""
        return (
            (vectors - self.mean)
            @ self.components[:num_components].T
            / np.sqrt(self.variances[:num_components])
        )


def fit_whitening(df: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a whitening model to the valid vectors in ``column``.

    A vector is skipped if it is null or empty, has a null or non-finite entry, or does not have the most common
    dimension (ties go to the larger one). Rows are not deduplicated. Empty or constant input yields no components. Each
    component's largest-magnitude entry is positive. Components of equal variance form an arbitrary orthonormal basis of
    their subspace.
    """
    vectors = df.select(col(column).alias("vector")).filter(is_finite("vector"))
    mode_row = (
        vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), desc("size"))
        .first()
    )
    if mode_row is None:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    dim, count = mode_row
    vectors = vectors.filter(size("vector") == dim)
    mean = (
        _sum_over_blocks(vectors, lambda block: block.sum(axis=0, keepdims=True))[0]
        / count
    )

    factors = []
    while True:
        gram = _sum_over_blocks(
            vectors, partial(_preconditioned_gram, mean, tuple(factors))
        )
        eigvals, eigvecs = np.linalg.eigh(gram)
        is_orthogonal = factors and eigvals[-1] < _ORTHOGONALITY_THRESHOLD * eigvals[0]
        if is_orthogonal or eigvals[-1] <= 0 or len(factors) + 1 == MAX_PASSES:
            break
        factors.append(_shifted_cholesky(gram, count))
    # Rank-deficient input never becomes orthogonal, so its singular last factor comes from the eigendecomposition.
    factors.append(
        np.linalg.cholesky(gram).T
        if is_orthogonal
        else np.sqrt(eigvals.clip(0))[:, None] * eigvecs.T
    )

    _, singular_values, components = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    rank_mask = singular_values > 4 * _MACHINE_EPSILON * (
        dim * singular_values[0] + np.sqrt(count) * np.linalg.norm(mean)
    )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return WhiteningModel(
        count,
        mean,
        (signs * components)[rank_mask],
        singular_values[rank_mask] ** 2 / count,
        len(factors),
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    num_components: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Add a ``whitened`` column with each vector's projection onto the first ``num_components`` (default: all).

    The value is null for vectors that the fit would have skipped. An existing ``whitened`` column is replaced.
    """

    @arrow_udf("array<double>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        is_valid = np.asarray(pc.is_valid(vectors))
        whitened = as_vectors(
            model.project(as_matrix(vectors.drop_null()), num_components)
        )
        return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a downstream filter on its result.
    whitened = project_udf.asNondeterministic()(when(model.covers(column), col(column)))
    return unpack_row(df.select(pack_row(), whitened.alias("whitened")), "whitened")


def identity_error(
    df: DataFrame,
    model: WhiteningModel,
    num_components: int | None = None,
    column: str = "embedding",
) -> float:
    """Return the largest absolute difference between the whitened covariance and the identity, or 0 if it is empty."""

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(block)), model.project(block, num_components)]
        )
        return augmented.T @ augmented

    sums = _sum_over_blocks(
        df.select(col(column).alias("vector")).filter(model.covers("vector")),
        compute_moments,
    )
    if len(sums) < 2:
        return 0.0
    mean = sums[0, 1:] / sums[0, 0]
    second_moments = sums[1:, 1:] / sums[0, 0]
    return float(
        np.abs(second_moments - np.outer(mean, mean) - np.eye(len(mean))).max()
    )


def _sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the resulting matrices, pre-aggregating per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(block_fn(as_matrix(batch["vector"])) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch(
                [np.arange(len(total)), as_vectors(total)], ["line", "entries"]
            )

    entries = vectors.mapInArrow(
        sum_partition, "line long, entries array<double>"
    ).select("line", posexplode("entries"))
    sums = entries.groupBy("line", "pos").agg(F.sum("col")).toArrow()
    row_indices, col_indices, values = (column.to_numpy() for column in sums.columns)
    matrix = np.zeros(
        (row_indices.max(initial=-1) + 1, col_indices.max(initial=-1) + 1)
    )
    matrix[row_indices, col_indices] = values
    return matrix


def _preconditioned_gram(
    mean: np.ndarray, factors: tuple[np.ndarray, ...], block: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of the centered rows after a triangular solve with each upper triangular factor."""
    columns = np.ascontiguousarray((block - mean).T)
    for factor in factors:
        for i in range(len(columns)):
            columns[i] = (columns[i] - factor[:i, i] @ columns[:i]) / factor[i, i]
    return columns @ columns.T


def _shifted_cholesky(gram: np.ndarray, count: int) -> np.ndarray:
    """Return the upper Cholesky factor of a Gram matrix, with a diagonal shift that exceeds its rounding error.

    The initial shift assumes that the error of summing ``count`` terms grows like a random walk. If the factorization
    fails, it is retried with a larger shift.
    """
    dim = len(gram)
    shift = max(
        11 * (np.sqrt(count) + dim + 1) * _MACHINE_EPSILON * np.trace(gram),
        np.finfo(np.float64).tiny,
    )
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(dim)).T
        except np.linalg.LinAlgError:
            shift *= 100
