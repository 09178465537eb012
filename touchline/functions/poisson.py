"""Match outcome probabilities, modelling each side's goals as an independent Poisson variable."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

# A count is within _DEVIATIONS standard deviations plus _MARGIN of its mean, except with probability 1e-15.
_DEVIATIONS, _MARGIN = 9, 12
_MAX_FACTORIAL_INPUT = 20


def outcome_probabilities(team_mean: Column, opponent_mean: Column) -> Column:
    """Return a struct of ``win`` and ``draw`` probabilities, given each side's non-negative mean goals.

    Sums over the weaker side's plausible goal counts while accumulating each side's CDF. The team's upper
    tail beyond that range is added as a win in one step, so a lopsided match needs no extra terms.
    """
    min_goals = greatest(
        floor(
            least(
                team_mean - _goal_upper_bound(team_mean),
                opponent_mean - _goal_upper_bound(opponent_mean),
            )
        ),
        lit(0),
    )
    min_mean = least(team_mean, opponent_mean)
    goal_counts = sequence(min_goals, ceil(min_mean + _goal_upper_bound(min_mean)))
    pmf_pairs = transform(
        goal_counts,
        lambda goals: array(
            _poisson_pmf(goals, team_mean), _poisson_pmf(goals, opponent_mean)
        ),
    )
    initial_value = struct(
        *(lit(0.0).alias(name) for name in ("win", "draw", "own_fewer", "other_fewer"))
    )

    def accumulate(acc: Column, pmf_pair: Column) -> Column:
        return struct(
            (acc["win"] + pmf_pair[0] * acc["other_fewer"]).alias("win"),
            (acc["draw"] + pmf_pair[0] * pmf_pair[1]).alias("draw"),
            (acc["own_fewer"] + pmf_pair[0]).alias("own_fewer"),
            (acc["other_fewer"] + pmf_pair[1]).alias("other_fewer"),
        )

    def add_tail_probability(acc: Column) -> Column:
        tail_probability = (1 - acc["own_fewer"]) * acc["other_fewer"]
        return struct(
            (acc["win"] + tail_probability).alias("win"), acc["draw"].alias("draw")
        )

    return aggregate(pmf_pairs, initial_value, accumulate, add_tail_probability)


def _goal_upper_bound(mean: Column) -> Column:
    return sqrt(mean) * _DEVIATIONS + _MARGIN


def _poisson_pmf(goals: Column, mean: Column) -> Column:
    """Evaluate the Poisson PMF in log space to avoid overflow in the power and factorial terms."""
    log_pmf = goals * log(mean) - mean - _log_factorial(goals)
    return when(mean > 0, exp(log_pmf)).when(goals == 0, 1.0).otherwise(0.0)


def _log_factorial(count: Column) -> Column:
    n = count.cast("double")
    stirling = (
        n * log(n)
        - n
        + log(n * math.tau) / 2
        + 1 / (n * 12)
        - 1 / (n**3 * 360)
        + 1 / (n**5 * 1260)
    )
    return when(
        count <= _MAX_FACTORIAL_INPUT, log(factorial(count.cast("int")))
    ).otherwise(stirling)
