"""Minimum covariance determinant (MCD) estimation per group, using only Spark SQL expressions.

The estimate is the mean and covariance of the most tightly clustered fraction of a group's vectors. It is found by
concentration steps (Rousseeuw and Van Driessen, 1999): keep the vectors nearest to the current estimate and refit,
which never increases the determinant. Each step processes all groups in one pass over the vectors, using map-side
partial aggregation. Matrices are stored as flat arrays in row-major order.
"""

import math
import warnings
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    min_by,
    octet_length,
    posexplode,
    rint,
    size,
    struct,
    to_json,
    transform,
    when,
)

from touchline.llm.frames import broadcast_or_salted_join
from touchline.workspace import materialize

# Vectors are ranked by log-scale distance buckets (shells), each about 3% wide. The bucket at the support cutoff gets
# a fractional weight.
SHELLS_PER_LOG = 32
# Coordinates are quantized to whole thousandths before summing, so that sums do not depend on row order.
GRID = 1000.0
CONVERGENCE_TOLERANCE = 0.01


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def squared_mahalanobis_distance(dim: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``center``, given inverse covariance ``precision``."""
    deviations = [f"(vector[{i}] - center[{i}])" for i in range(dim)]
    terms = (
        f"{1 + (i != j)} * precision[{i * dim + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in _upper_triangle_indices(dim)
    )
    return F.abs(expr(" + ".join(terms)))


def estimate_table_bytes(estimates: DataFrame) -> int:
    """Return an upper bound on the size of the estimates table, in bytes."""
    row_bytes = octet_length(to_json("group")) + 16 * size("precision") + 128
    return estimates.agg(F.sum(row_bytes)).first()[0] or 0


def fit_robust_covariance(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Return the number of ``vectors`` and the robust ``center`` and ``precision`` for each ``group`` of ``points``.

    ``points`` has a ``vector``, and an ``id`` used to salt large groups. The squares of ``std_floors`` are added to the
    covariance diagonal to keep it invertible when most vectors share a coordinate value. The search is initialized
    from both the classical estimate and the medians, and the result with the lower determinant is kept. It stops when
    no log-determinant decreases by more than ``CONVERGENCE_TOLERANCE``, or with a warning after ``max_steps``.
    """
    classical = _estimate_from_moments(
        points.groupBy("group").agg(*_moment_aggregates(len(std_floors))),
        std_floors,
        1.0,
    )
    initial_estimates = classical.withColumn("start", lit(0)).unionByName(
        _initial_median_estimates(points, std_floors), allowMissingColumns=True
    )
    estimates = materialize(initial_estimates.withColumn("log_det", lit(math.inf)))
    size_bytes = estimate_table_bytes(estimates)
    for _ in range(max_steps):
        estimates = materialize(
            _concentration_step(
                broadcast_or_salted_join(points, estimates, "group", "id", size_bytes),
                std_floors,
                support,
            )
        )
        if not estimates.filter(
            col("before") - col("log_det") > CONVERGENCE_TOLERANCE
        ).count():
            break
    else:
        warnings.warn(
            f"Some estimates were still improving after {max_steps} steps.",
            RuntimeWarning,
            stacklevel=2,
        )
    best = min_by(
        struct("vectors", "center", "precision"), struct("log_det", "start")
    ).alias("best")
    return materialize(estimates.groupBy("group").agg(best).select("group", "best.*"))


def _upper_triangle_indices(dim: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dim) for j in range(i, dim)]


def _moment_aggregates(dim: int) -> list[Column]:
    """Return aggregates for the count ``m``, the sums ``m_i`` and the sums of products ``m_i_j``."""
    quantized = [f"rint(vector[{i}] * {GRID}D)" for i in range(dim)]
    sums = (f"sum({quantized[i]}) AS m_{i}" for i in range(dim))
    products = (
        f"sum({quantized[i]} * {quantized[j]}) AS m_{i}_{j}"
        for i, j in _upper_triangle_indices(dim)
    )
    return [expr(sql) for sql in ("count(*) AS m", *sums, *products)]


def _initial_median_estimates(
    points: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Build initial estimates from the coordinate-wise medians, rounded to 0.01, with ``std_floors`` as the scale."""
    values = points.select("group", posexplode("vector").alias("axis", "value"))
    counts = values.groupBy(
        "group", "axis", (rint(col("value") * 100) / 100).alias("value")
    ).count()
    axis_window = Window.partitionBy("group", "axis")
    in_upper_half = 2 * F.sum("count").over(axis_window.orderBy("value")) >= F.sum(
        "count"
    ).over(axis_window)
    center = array(
        *(F.min(when(col("axis") == i, col("value"))) for i in range(len(std_floors)))
    )
    precision = [
        floor**-2 * (i == j)
        for i, floor in enumerate(std_floors)
        for j in range(len(std_floors))
    ]
    medians = (
        counts.withColumn("upper", in_upper_half)
        .filter("upper")
        .groupBy("group")
        .agg(center.alias("center"))
    )
    return medians.withColumns({"precision": lit(precision), "start": lit(1)})


def _concentration_step(
    points_with_estimates: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Run one C-step: refit each group on the ``support`` fraction of its vectors nearest to the current estimate."""
    dim = len(std_floors)
    keys = ["group", "start", "before"]
    bucket = F.floor(log1p(squared_mahalanobis_distance(dim)) * SHELLS_PER_LOG).alias(
        "shell"
    )
    bucket_moments = (
        points_with_estimates.withColumn("before", col("log_det"))
        .groupBy(*keys, bucket)
        .agg(*_moment_aggregates(dim))
    )
    window = Window.partitionBy(*keys)
    total_count = F.sum("m").over(window)
    nearer_count = F.sum("m").over(window.orderBy("shell")) - col("m")
    weight = least((support * total_count - nearer_count) / col("m"), lit(1))
    weighted_buckets = bucket_moments.withColumns(
        {"vectors": total_count, "share": weight}
    )
    weighted_sums = (
        F.sum(col(name) * col("share")).alias(name)
        for name in bucket_moments.columns[len(keys) + 1 :]
    )
    # Consistency correction: truncating a normal distribution to its central fraction scales its variance by this ratio.
    cutoff = (chi_square_quantile(support, dim) / (dim + 2)) ** (1 / 3)
    variance_ratio = (
        NormalDist(1 - 2 / (9 * (dim + 2)), math.sqrt(2 / (9 * (dim + 2)))).cdf(cutoff)
        / support
    )
    return _estimate_from_moments(
        weighted_buckets.filter("share > 0")
        .groupBy(*keys, "vectors")
        .agg(*weighted_sums),
        std_floors,
        variance_ratio,
    )


def _estimate_from_moments(
    moments: DataFrame, std_floors: Sequence[float], variance_ratio: float
) -> DataFrame:
    """Replace the moment columns with ``center``, ``precision`` and the covariance's ``log_det``."""
    dim = len(std_floors)

    def covariance_sql(i: int, j: int) -> str:
        unregularized = f"(m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j} / m) / m / {GRID**2 * variance_ratio}D"
        return f"{unregularized} + {std_floors[i] ** 2 * (i == j)}D"

    def sweep(state: Column, k: Column) -> Column:
        """Apply the sweep operator at pivot k. Sweeping all k negates the inverse; the pivots give the determinant."""
        matrix = state["cells"]
        pivot = state["cells"][k * dim + k]

        def sweep_cell(cell: Column, index: Column) -> Column:
            i, j = (index / dim).cast("int"), index % dim
            off_pivot_value = cell - matrix[i * dim + k] * matrix[k * dim + j] / pivot
            return (
                when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), cell / pivot)
                .otherwise(off_pivot_value)
            )

        return struct(
            transform(matrix, sweep_cell).alias("cells"),
            (state["log_det"] + log(pivot)).alias("log_det"),
        )

    covariance = expr(
        f"array({', '.join(covariance_sql(i, j) for i in range(dim) for j in range(dim))})"
    )
    swept = aggregate(
        lit(list(range(dim))),
        struct(covariance.alias("cells"), lit(0.0).alias("log_det")),
        sweep,
    )
    center = expr(f"array({', '.join(f'm_{i} / m / {GRID}D' for i in range(dim))})")
    keys = moments.columns[: moments.columns.index("m")]
    estimates = moments.select(*keys, center.alias("center"), inline(array(swept)))
    return estimates.select(
        *keys,
        "center",
        transform("cells", lambda cell: -cell).alias("precision"),
        "log_det",
    )
