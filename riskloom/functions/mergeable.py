"""Aggregates with mergeable partial states, for rolling windows that span multiple tasks."""

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Applies a window spec to an aggregate expression, or returns it unchanged for use in a groupBy.
Scope = Callable[[Column], Column]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate defined by how its partial states are initialized, merged and finalized."""

    state: Column
    """The partial state for a single row, or null if the row is excluded."""
    merge: Callable[[Column, Scope], Column]
    """Merges partial states across rows, ignoring nulls. Returns null if there are none."""
    combine: Callable[[Column, Column], Column]
    """Combines two non-null partial states."""
    finish: Callable[[Column], Column] = lambda state: state
    """Converts a state to the final result."""
    is_exact_sum: bool = False
    """Whether the aggregate is invertible, so a partial state can be removed by subtraction."""

    def merged(self, states: Column, window: WindowSpec | None = None) -> Column:
        return self.merge(
            states, lambda expr: expr if window is None else expr.over(window)
        )

    def result(self, left: Column, right: Column) -> Column:
        """Combine and finalize two partial states, either of which may be null."""
        combined = F.when(
            left.isNotNull() & right.isNotNull(), self.combine(left, right)
        )
        return self.finish(F.coalesce(combined, left, right))


def associative_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> MergeableAggregate:
    """Build an aggregate whose partial results are merged by the same aggregate function.

    Example: ``associative_aggregate(flag, F.bool_or, or_)``.
    """
    return MergeableAggregate(
        value, lambda states, scope: scope(aggregate(states)), combine
    )


def count() -> MergeableAggregate:
    return exact_sum(F.lit(1))


def exact_sum(value: Column) -> MergeableAggregate:
    """Sum integers or decimals exactly, treating null as 0."""
    return replace(total(F.coalesce(value, F.lit(0))), is_exact_sum=True)


def total(value: Column) -> MergeableAggregate:
    """Sum values of any numeric type, returning null if there are none."""
    return associative_aggregate(value, F.sum, operator.add)


def minimum(value: Column) -> MergeableAggregate:
    return associative_aggregate(value, F.min, F.least)


def maximum(value: Column) -> MergeableAggregate:
    return associative_aggregate(value, F.max, F.greatest)


def mean(value: Column) -> MergeableAggregate:
    """Compute the mean as a double."""
    return MergeableAggregate(
        _initial_moments(value),
        _merge_moments,
        _combine_moments,
        lambda state: state.mean,
    )


def stddev(value: Column) -> MergeableAggregate:
    """Compute the sample standard deviation, or null for a single value.

    The state holds the count, mean and sum of squared deviations from the mean. A naive sum of
    squares would suffer catastrophic cancellation on large values with low variance.
    """
    return MergeableAggregate(
        _initial_moments(value),
        _merge_moments,
        _combine_moments,
        lambda state: F.sqrt(
            F.try_divide(F.greatest(state.squares, F.lit(0.0)), state.n - 1)
        ),
    )


def _moments_struct(
    n: Column, mean_value: Column, squared_deviations: Column
) -> Column:
    return F.struct(
        n.alias("n"), mean_value.alias("mean"), squared_deviations.alias("squares")
    )


def _initial_moments(value: Column) -> Column:
    return F.when(
        value.isNotNull(), _moments_struct(F.lit(1.0), value.cast("double"), F.lit(0.0))
    )


def _merge_moments(piece: Column, scope: Scope) -> Column:
    partial_sum = piece.n * piece.mean
    n = scope(F.sum(piece.n))
    grand_mean = scope(F.sum(partial_sum)) / n
    # The between-group sum of squares is sum(n * (mean - grand_mean)^2). Expressing it as two
    # covariances lets Spark compute it stably in one pass, before the grand mean is known.
    ss_between = scope(F.count(piece.n)) * (
        scope(F.covar_pop(partial_sum, piece.mean))
        - grand_mean * scope(F.covar_pop(piece.n, piece.mean))
    )
    return F.when(
        n > 0, _moments_struct(n, grand_mean, scope(F.sum(piece.squares)) + ss_between)
    )


def _combine_moments(left: Column, right: Column) -> Column:
    n = left.n + right.n
    delta = right.mean - left.mean
    ss_between = delta * delta * left.n * right.n / n
    return _moments_struct(
        n, left.mean + delta * right.n / n, left.squares + right.squares + ss_between
    )
