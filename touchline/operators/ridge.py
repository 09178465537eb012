"""Distributed ridge regression for models whose weight vector does not fit on one machine.

The normal equations are solved by conjugate gradients with a Jacobi (diagonal) preconditioner. The Gram matrix is never
formed, since a sample with n features would add n squared entries. Each iteration multiplies by the sparse design
matrix and its transpose. The design matrix stays partitioned in blocks of samples that share features. Only one value
per block and feature is shuffled in each direction, and only about a dozen inner products are collected to the driver.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
    zeroifnull,
)

from touchline.operators.ordering import number_rows
from touchline.operators.salting import build_skew_join_lookup
from touchline.workspace import materialize, release_materialized

MAX_STEPS = 2000
BLOCK_SAMPLES = 8192
_BLOCKS_PER_TASK = 3

# Inner products per iteration: r = residual, p = search direction, q = matrix times p, d = diagonal, c = column sums.
_INNER_PRODUCT_TERMS = (
    "p*q p*c r*r r*q r*c q*q q*c c*c r*r/d r*q/d r*c/d q*q/d q*c/d c*c/d".split()
)


def fit_ridge(
    entries: DataFrame, targets: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the ``weight`` of each ``feature`` and the intercept that minimise the L2-regularised squared error.

    ``entries`` has one ``value`` per ``sample`` and ``feature``, and ``targets`` has the ``target`` of each sample. Both
    are read many times, so they should be materialized. The intercept is not penalised. Every coefficient is within
    ``tolerance`` of the exact solution: the system's smallest eigenvalue is at least the penalty, so the residual
    bounds the error.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    num_samples, target_mean = targets.agg(
        greatest(count("*"), lit(1)), zeroifnull(avg("target"))
    ).first()
    targets_with_blocks = targets.join(_assign_blocks(entries), "sample").select(
        "sample", "target", "block"
    )
    design = entries.select("sample", "feature", "value").join(
        targets_with_blocks, "sample"
    )
    design = materialize(design.withColumn("value", col("value").cast("double")))
    block_aggs = (
        "sum(value) AS c",
        "sum(value * value) AS squares",
        f"sum(value * (target - {_sql_double_literal(target_mean)})) AS r",
    )
    block_stats = design.groupBy("feature", "block").agg(*map(expr, block_aggs))
    feature_aggs = (F.sum(name).alias(name) for name in ("c", "squares", "r"))
    feature_stats = block_stats.groupBy("feature").agg(
        collect_list("block").alias("blocks"), *feature_aggs
    )
    diagonal = f"greatest(squares - c * c / {num_samples}, 0) + {_sql_double_literal(penalty)} AS d"
    state = materialize(
        feature_stats.selectExpr(
            "feature", "blocks", "c", diagonal, "0D AS weight", "r", "r / d AS p"
        )
    )
    # Caching preserves the partitioning, so iterations do not reshuffle the design matrix.
    tasks = math.ceil(num_samples / BLOCK_SAMPLES / _BLOCKS_PER_TASK)
    partitioned_design = (
        design.drop("target")
        .repartition(tasks, "block")
        .sortWithinPartitions("block", "sample")
    )
    partitioned_design.persist(StorageLevel.DISK_ONLY).count()
    try:
        return _solve_conjugate_gradient(
            state,
            partial(_add_matrix_vector_product, partitioned_design, tasks, penalty),
            num_samples,
            target_mean,
            tolerance * penalty,
        )
    finally:
        partitioned_design.unpersist()


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Assign each sample a ``block``, sorting by the minimum hash of the samples that share a feature with it."""
    feature_min_hashes = build_skew_join_lookup(
        entries, ["feature"], F.min(xxhash64("sample")).alias("label")
    )
    hashes_by_sample = (
        entries.select("sample", "feature")
        .join(feature_min_hashes, "feature")
        .groupBy("sample")
    )
    numbered_df = number_rows(
        hashes_by_sample.agg(F.min("label").alias("label")),
        ["label", "sample"],
        "place",
        first=0,
    )
    return numbered_df.selectExpr("sample", f"place div {BLOCK_SAMPLES} AS block")


def _solve_conjugate_gradient(
    state: DataFrame,
    add_product: Callable[[DataFrame], DataFrame],
    num_samples: int,
    target_mean: float,
    limit: float,
) -> tuple[DataFrame, float]:
    checkpoint = state
    residual_norm, column_sums_norm = state.agg(
        *(expr(f"sqrt(zeroifnull(sum({name} * {name})))") for name in "rc")
    ).first()
    # Tighten the threshold because errors in the weights propagate to the intercept through the feature means.
    convergence_threshold = limit / max(1, column_sums_norm / num_samples)
    for _ in range(MAX_STEPS):
        if residual_norm <= convergence_threshold:
            fitted_sum = state.agg(zeroifnull(F.sum(col("c") * col("weight")))).first()[
                0
            ]
            return (
                state.select("feature", "weight"),
                target_mean - fitted_sum / num_samples,
            )
        previous_checkpoint = checkpoint
        checkpoint = materialize(add_product(state))
        release_materialized(previous_checkpoint)
        state, residual_norm = _conjugate_gradient_step(checkpoint, num_samples)
    raise ArithmeticError(f"No solution after {MAX_STEPS} steps.")


def _add_matrix_vector_product(
    design: DataFrame, tasks: int, penalty: float, state: DataFrame
) -> DataFrame:
    """Add ``q``, the product of the uncentred, regularised Gram matrix and the search direction ``p``."""

    def multiply_block(block: pa.Table, direction: pa.Table) -> pa.Table:
        row_idx = pc.index_in(block["sample"], block["sample"].unique()).to_numpy()
        col_idx = pc.index_in(
            block["feature"], direction["feature"].combine_chunks()
        ).to_numpy()
        values = block["value"].to_numpy()
        fitted = np.bincount(row_idx, values * direction["p"].to_numpy()[col_idx])
        return pa.table(
            {
                "feature": direction["feature"],
                "q": np.bincount(col_idx, values * fitted[row_idx]),
            }
        )

    block_directions = state.select(
        explode("blocks").alias("block"), "feature", "p"
    ).repartition(tasks, "block")
    schema = state.selectExpr("feature", "p AS q").schema
    partial_products = (
        design.groupBy("block")
        .cogroup(block_directions.groupBy("block"))
        .applyInArrow(multiply_block, schema)
    )
    products = partial_products.groupBy("feature").agg(F.sum("q").alias("q"))
    return state.join(products.hint("merge"), "feature").withColumn(
        "q", expr(f"q + {_sql_double_literal(penalty)} * p")
    )


def _conjugate_gradient_step(
    state: DataFrame, num_samples: int
) -> tuple[DataFrame, float]:
    """Take the optimal step along ``p`` and return the updated state and its residual norm.

    Centring the samples accounts for the intercept and replaces ``q`` with ``q - centring_shift * c``.
    """
    inner_products = dict(
        zip(
            _INNER_PRODUCT_TERMS,
            state.agg(*(expr(f"sum({term})") for term in _INNER_PRODUCT_TERMS)).first(),
        )
    )
    centring_shift = inner_products["p*c"] / num_samples
    step_size = inner_products["r*r/d"] / (
        inner_products["p*q"] - centring_shift * inner_products["p*c"]
    )
    coefficients = {"r": 1, "q": -step_size, "c": step_size * centring_shift}

    def squared_residual_norm(scale_suffix: str) -> float:
        terms = ("r*r", 1), ("q*q", 1), ("c*c", 1), ("r*q", 2), ("r*c", 2), ("q*c", 2)
        return abs(
            sum(
                multiplicity
                * coefficients[term[0]]
                * coefficients[term[2]]
                * inner_products[term + scale_suffix]
                for term, multiplicity in terms
            )
        )

    residual_expr = " + ".join(
        f"{_sql_double_literal(coefficient)} * {name}"
        for name, coefficient in coefficients.items()
    )
    updated_state = state.withColumns(
        {
            "weight": expr(f"weight + {_sql_double_literal(step_size)} * p"),
            "r": expr(residual_expr),
        }
    ).drop("q")
    next_direction = expr(
        f"r / d + {_sql_double_literal(squared_residual_norm('/d') / inner_products['r*r/d'])} * p"
    )
    return updated_state.withColumn("p", next_direction), math.sqrt(
        squared_residual_norm("")
    )


def _sql_double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
