"""Solve ``value = base + weighted sum of incoming values`` on a graph, for PageRank and rating systems.

Fixed-point iteration can take thousands of passes when a few links have very large weights. Instead, each cycle
propagates the residual along the links a few times, then picks the combination of those iterates and the last few
estimates that minimizes the residual (restarted GMRES with memory; Baker, Jessup and Manteuffel, 2005). The
coefficients come from about a dozen rows of inner products, the only data collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, struct

from touchline.operators.combine import union_all
from touchline.workspace import materialize, release_materialized

ITERATIONS_PER_CYCLE = 8
HISTORY_SIZE = 3
MAX_CYCLES = 1000
MAX_REFINEMENTS = 5

# To avoid join skew, the links of a high-degree node are salted into splits of about this size.
LINKS_PER_SPLIT = 50_000
LINKS_PER_TASK = 500_000

# Relative differences below this are treated as rounding error.
_ROUNDOFF_TOLERANCE = 1e-14

PropagateFn = Callable[[DataFrame, str, str], DataFrame]


def solve(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float,
    links_per_piece: int = LINKS_PER_SPLIT,
) -> DataFrame:
    """Return (node, value) rows that satisfy every equation to within ``tolerance``, up to rounding error.

    ``nodes`` has columns (node, base, scale), where ``scale`` is the approximate relative magnitude of the value.
    ``links`` has columns (node, target, weight), where ``weight`` is the fraction of the node's value propagated to
    the target. Each node's outgoing weights must sum to less than 1.
    """
    split_counts = links.groupBy("node").agg(
        ceil(count("*") / links_per_piece).alias("pieces")
    )
    nodes = materialize(nodes.join(split_counts, "node", "left").fillna({"pieces": 0}))
    salted_df = links.join(nodes, "node").selectExpr(
        "node", "pmod(xxhash64(target), pieces) AS piece", "target", "weight"
    )
    salted_df = materialize(
        salted_df.join(
            nodes.selectExpr("node AS target", "pieces AS target_pieces"), "target"
        )
    )
    num_links = salted_df.count()
    parallelism = salted_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_links / LINKS_PER_TASK),
        min(parallelism, num_links // LINKS_PER_SPLIT + 2),
    )
    # A cached DataFrame keeps its partitioning, so propagation steps do not have to shuffle the links.
    salted_df = salted_df.repartition(
        num_partitions, "node", "piece"
    ).sortWithinPartitions("node", "piece")
    salted_df.persist(StorageLevel.DISK_ONLY).count()
    try:
        return _refine_solution(
            nodes, partial(_propagate, salted_df, num_partitions), tolerance
        )
    finally:
        salted_df.unpersist()


def _refine_solution(
    nodes: DataFrame, propagate: PropagateFn, tolerance: float
) -> DataFrame:
    unconverged_sql = f"abs(r0) > {tolerance}D + {_ROUNDOFF_TOLERANCE}D * abs(value)"
    state = nodes.selectExpr("*", "0D AS value", "base AS r0")
    for _ in range(MAX_REFINEMENTS):
        if state.filter(unconverged_sql).isEmpty():
            return state.select("node", "value")
        # The incrementally updated residual drifts from the true residual, so recompute it from the equations.
        estimate = _iterate_until_converged(state, propagate, unconverged_sql).select(
            *nodes.columns, "value"
        )
        joined_df = estimate.join(
            propagate(estimate, "value", "arrived").drop("pieces").hint("merge"),
            "node",
            "left",
        )
        state = materialize(
            joined_df.selectExpr(
                *estimate.columns, "base + zeroifnull(arrived) - value AS r0"
            )
        )
    raise ArithmeticError(
        f"Rounding errors keep the equations from being met within {tolerance}."
    )


def _iterate_until_converged(
    state: DataFrame, propagate: PropagateFn, unconverged_sql: str
) -> DataFrame:
    """Update ``value`` until its residual ``r0`` is within tolerance at every node."""
    static_cols = [column for column in state.columns if column not in ("value", "r0")]
    step_cols = [f"r{step}" for step in range(ITERATIONS_PER_CYCLE + 1)]
    history_cols, best_sq_norm = [], np.inf
    for cycle in range(MAX_CYCLES):
        step_dfs = [state]
        for input_col, output_col in zip(step_cols, step_cols[1:]):
            step_dfs.append(materialize(propagate(step_dfs[-1], input_col, output_col)))
        tagged_dfs = (
            df.selectExpr("node", f"{n} AS step", f"r{n} AS r")
            for n, df in enumerate(step_dfs[1:], 1)
        )
        residuals_df = union_all(tagged_dfs).repartition("node")
        pivot_exprs = (
            expr(f"sum(if(step = {n}, r, 0)) AS r{n}") for n in range(1, len(step_cols))
        )
        joined_df = state.join(
            residuals_df.groupBy("node").agg(*pivot_exprs).hint("merge"), "node", "left"
        )
        state = materialize(joined_df.fillna(0.0, step_cols[1:]))
        release_materialized(*step_dfs[1:])

        # Express each candidate as a delta from the current estimate. Each fixed-point step adds the next residual.
        residuals = [f"{name}.r0" for name in history_cols] + step_cols
        deltas = [f"{name}.value - value" for name in history_cols]
        deltas += [
            " + ".join(step_cols[:num_steps]) or "0"
            for num_steps in range(len(step_cols))
        ]
        weights, best_sq_norm = _solve_mixing_weights(
            _inner_products(state, residuals), best_sq_norm
        )

        history_cols = [f"estimate{cycle % HISTORY_SIZE}", *history_cols][:HISTORY_SIZE]
        state = state.withColumn(history_cols[0], struct("value", "r0")).selectExpr(
            *static_cols,
            *history_cols,
            f"value + {_linear_combination_sql(weights, deltas)} AS value",
            f"{_linear_combination_sql(weights, residuals)} AS r0",
        )
        if state.filter(unconverged_sql).isEmpty():
            return state
    raise ArithmeticError(f"No solution after {MAX_CYCLES} cycles.")


def _propagate(
    dealt: DataFrame, tasks: int, state: DataFrame, column: str, name: str
) -> DataFrame:
    """Return each target node's ``pieces`` and, as ``name``, the weighted sum of ``column`` over its incoming links.

    ``dealt`` holds the salted links, already split into ``tasks`` partitions on the join key.
    """
    sources = state.filter("pieces > 0").selectExpr(
        "node", "explode(sequence(0, pieces - 1)) AS piece", column
    )
    messages = sources.repartition(tasks, "node", "piece").join(
        dealt.hint("merge"), ["node", "piece"]
    )
    return (
        messages.groupBy("target", "target_pieces")
        .agg(expr(f"sum(weight * {column})"))
        .toDF("node", "pieces", name)
    )


def _inner_products(state: DataFrame, residuals: Sequence[str]) -> np.ndarray:
    exploded_df = state.selectExpr(
        "*", f"posexplode(array({', '.join(residuals)})) AS (line, residual)"
    )
    sums_sql = ", ".join(f"sum(residual / scale * {other})" for other in residuals)
    return np.array(
        [
            products
            for _, products in sorted(
                exploded_df.groupBy("line").agg(expr(f"array({sums_sql})")).collect()
            )
        ]
    )


def _solve_mixing_weights(
    gram: np.ndarray, best_sq_norm: float
) -> tuple[np.ndarray, float]:
    """Return weights that sum to 1 and minimize the combined residual, and the best squared residual norm so far.

    If the combination does not improve on ``best_sq_norm``, fall back to the last fixed-point iterate, since
    fixed-point iteration always converges.
    """
    norms = np.sqrt(gram.diagonal())
    if norms.all():
        cosines = gram / np.outer(norms, norms) + _ROUNDOFF_TOLERANCE * np.eye(
            len(norms)
        )
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        weights /= weights.sum()
        sq_norm = max(
            weights @ gram @ weights,
            _ROUNDOFF_TOLERANCE * np.sum((weights * norms) ** 2),
        )
        if sq_norm < 0.9999 * best_sq_norm:
            return weights, sq_norm
    return np.eye(len(norms))[-1], best_sq_norm


def _linear_combination_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(
            f"{float(weight)!r}D * ({term})" for weight, term in zip(weights, terms)
        )
        + ")"
    )
