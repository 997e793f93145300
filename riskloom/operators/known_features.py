"""Point-in-time values of all eight user features, for training without data leakage.

Each payment has a validity interval, from its load time until it leaves the lookback window. For
users with few rows, lookup timestamps are range-joined to these intervals. That join is quadratic
for heavy users, so their features use running totals of deltas, at a much higher cost per row.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.money import TOTAL_TYPE, mean_amount
from riskloom.functions.tiers import HIGH_AMOUNT
from riskloom.functions.times import DAY, MICROSECOND, MINUTE
from riskloom.operators.feature_store import FALLBACK_FEATURES
from riskloom.operators.keyed import BusyKeys, repartition_by_size
from riskloom.operators.velocity import LOOKBACK
from riskloom.operators.windows import running_totals
from riskloom.session import materialize

# With this many payments and lookups combined, a user has at most 500 join pairs per input row.
MAX_PAIRED_ROWS = 2_000

_DISTINCT = {"unique_devices_30d": "device_id", "unique_countries_30d": "country"}

# Time is bucketed into blocks of 64^level microseconds, up to about 19 hours.
_LEVELS = range(7)
_MAXIMA = [f"_max_{level}" for level in _LEVELS]

# Split cents into high and low parts so that sums of their products do not overflow a decimal.
_SPLIT = 10**9
_SUMS = {
    "tx_count_30d": "1",
    "intl_tx_count_30d": "int(is_international)",
    "high_amount_count_30d": f"int(cents > {100 * HIGH_AMOUNT})",
    "_high": "high",
    "_low": "low",
    "_high_high": "high * high",
    "_high_low": "high * low",
    "_low_low": "low * low",
}


def with_point_in_time_features(
    lookups: DataFrame,
    staged: DataFrame,
    time_col: str,
    max_paired_rows: int = MAX_PAIRED_ROWS,
) -> DataFrame:
    """Add features for each row's ``user_id`` as of ``time_col``, using fallbacks where missing.

    Users with more than ``max_paired_rows`` payments and lookups combined are treated as heavy.
    The threshold affects performance, never results.
    """
    min_time, max_time = lookups.agg(
        *(agg(F.unix_micros(time_col)) for agg in (F.min, F.max))
    ).first()
    expires_at = F.unix_micros("event_at") + (LOOKBACK // MICROSECOND + 1)
    margin = DAY // MICROSECOND
    intervals = staged.select(
        "user_id",
        F.greatest(F.unix_micros("loaded_at"), F.lit(min_time) - margin).alias("start"),
        F.least(expires_at, F.lit(max_time) + margin).alias("end"),
        (F.col("amount") * 100).cast("long").alias("cents"),
        "is_international",
        *_DISTINCT.values(),
    )
    intervals = materialize(intervals.filter("start < end"), "known-payments")
    user_ids = intervals.select("user_id").union(lookups.select("user_id"))
    # Null IDs count as one user. Treat it as heavy, since an equi-join would not match its rows.
    user_id = F.col("user_id")
    heavy_users = (
        user_ids.groupBy(user_id)
        .count()
        .filter((F.col("count") > max_paired_rows) | user_id.isNull())
    )
    heavy_users = materialize(
        heavy_users.select(user_id.alias("_heavy")), "heavy-users"
    )
    is_heavy = user_id.eqNullSafe(F.col("_heavy"))

    light_inputs = (
        rows.join(heavy_users, is_heavy, "left_anti") for rows in (lookups, intervals)
    )
    enriched = _features_by_range_join(*light_inputs, time_col, user_ids.count())
    if not heavy_users.isEmpty():
        heavy_inputs = (
            materialize(rows.join(heavy_users, is_heavy, "left_semi"), "heavy-rows")
            for rows in (lookups, intervals)
        )
        enriched = enriched.unionByName(
            _features_by_running_totals(*heavy_inputs, time_col, max_time)
        )
    return enriched.select(*lookups.columns, *FALLBACK_FEATURES).fillna(
        FALLBACK_FEATURES
    )


def _features_by_range_join(
    lookups: DataFrame, intervals: DataFrame, time_col: str, row_count: int
) -> DataFrame:
    """Compute features by range join, shuffling payments once and aggregating in the join stage."""
    as_of = F.unix_micros(time_col)
    # A payment adds to a distinct count only once all earlier payments with its value have expired.
    distinct_starts = {
        name: F.when(
            F.col(column).isNotNull(), _non_overlapping_start("user_id", column)
        )
        for name, column in _DISTINCT.items()
    }
    payments = _with_split_cents(
        repartition_by_size(intervals, row_count, "user_id").withColumns(
            distinct_starts
        )
    )
    lookup_keys = repartition_by_size(
        lookups.select("user_id", time_col), row_count, "user_id"
    ).distinct()
    totals = (
        lookup_keys.join(payments, "user_id")
        .filter((F.col("start") <= as_of) & (as_of < F.col("end")))
        .groupBy("user_id", time_col)
        .agg(
            *(_exact_sum(term).alias(name) for name, term in _SUMS.items()),
            *(F.count_if(F.col(name) <= as_of).alias(name) for name in _DISTINCT),
            F.max("cents").alias("_largest"),
        )
    )
    return lookups.join(
        _features_from_totals(totals, lookup_keys.columns), lookup_keys.columns, "left"
    )


def _exact_sum(term: str) -> Column:
    """Sum ``term`` as two longs, which is much faster than a decimal sum and as overflow-safe."""
    high_sum = f"sum(({term}) div {_SPLIT})"
    low_sum = f"sum(({term}) % {_SPLIT})"
    return F.expr(
        f"coalesce(CAST({high_sum} AS decimal(20,0)) * {_SPLIT} + {low_sum}, 0)"
    )


def _features_by_running_totals(
    lookups: DataFrame, intervals: DataFrame, time_col: str, last: int | None
) -> DataFrame:
    """Compute features from running totals, skipping deltas after the ``last`` lookup time."""
    deltas = _sum_deltas(intervals).unionByName(
        _distinct_count_deltas(intervals), allowMissingColumns=True
    )
    deltas = deltas.unionByName(_max_amount_deltas(intervals), allowMissingColumns=True)
    deltas = deltas.filter(F.col("at") <= F.lit(last))
    deltas = materialize(
        deltas.withColumn(time_col, F.timestamp_micros("at")), "feature-steps"
    )

    hot_keys = BusyKeys.count(
        intervals.select("user_id").union(lookups.select("user_id")), "user_id"
    )
    totals = running_totals(
        lookups, deltas, hot_keys, time_col, [*_SUMS, *_DISTINCT, *_MAXIMA], MINUTE
    )
    return _features_from_totals(
        totals.withColumn("_largest", F.greatest(*_MAXIMA)), lookups.columns
    )


def _features_from_totals(
    totals: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and the derived features, which are null without any payments."""
    totals = totals.selectExpr(
        "*",
        f"CAST(_high * {_SPLIT} + _low AS decimal(34,0)) AS _cents",
        "_cents div nullif(tx_count_30d, 0) AS _mean",
    )
    count = F.col("tx_count_30d").cast("long")
    total = F.expr("_cents * 0.01BD").cast(TOTAL_TYPE)
    derived = {
        "avg_amount_30d": mean_amount(total, count),
        "stddev_amount_30d": F.when(
            count > 1, F.sqrt(_squared_deviations() / (count - 1)) / 100
        ),
        "max_amount_30d": F.col("_largest").cast("decimal(20,0)") / 100,
    }
    values = {
        name: F.when(count > 0, derived.get(name, F.col(name)))
        for name in FALLBACK_FEATURES
    }
    features = (value.cast("double").alias(name) for name, value in values.items())
    return totals.select(*passthrough_cols, *features)


def _with_split_cents(intervals: DataFrame) -> DataFrame:
    return intervals.selectExpr(
        "*", f"cents div {_SPLIT} AS high", f"cents % {_SPLIT} AS low"
    )


def _non_overlapping_start(*keys: str) -> Column:
    """Return each interval's start, advanced past all earlier intervals with the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.greatest("start", max_previous_end)


def _to_boundary_events(intervals: DataFrame) -> DataFrame:
    return intervals.selectExpr("*", "stack(2, start, 1, end, -1) AS (at, sign)")


def _sum_deltas(intervals: DataFrame) -> DataFrame:
    delta_exprs = (
        f"CAST(sign * {term} AS decimal(22,0)) AS {name}"
        for name, term in _SUMS.items()
    )
    return _to_boundary_events(_with_split_cents(intervals)).selectExpr(
        "user_id", "at", *delta_exprs
    )


def _squared_deviations() -> Column:
    """Return the sum of squared deviations from the mean.

    Centering on an integer mean keeps the terms exact, even for large, nearly equal amounts.
    """
    means = {"high": f"(_mean div {_SPLIT})", "low": f"(_mean % {_SPLIT})"}
    high, cross, low = (
        f"(_{left}_{right} - {means[left]} * _{right} - {means[right]} * _{left}"
        f" + tx_count_30d * {means[left]} * {means[right]})"
        for left, right in combinations_with_replacement(means, 2)
    )
    upper = f"try_add(try_multiply({high}, {_SPLIT}), 2 * {cross})"
    exact = f"double(try_add(try_multiply({upper}, {_SPLIT}), {low}))"
    overflow_fallback = (
        f"(double({high}) * {_SPLIT} + 2 * double({cross})) * {_SPLIT} + double({low})"
    )
    mean_correction = "pow(_cents % tx_count_30d, 2) / tx_count_30d"
    return F.expr(
        f"greatest(coalesce({exact}, {overflow_fallback}) - {mean_correction}, 0)"
    )


def _distinct_count_deltas(intervals: DataFrame) -> DataFrame:
    """Return distinct-count deltas. A value counts once while any of its intervals is active."""
    stack_args = ", ".join(f"'{name}', {column}" for name, column in _DISTINCT.items())
    day_micros = DAY // MICROSECOND
    # Pre-merge intervals spanning the same midnight, so even frequent values leave few rows.
    merge_key = F.expr(f"greatest(start, (end - 1) div {day_micros} * {day_micros})")
    merged = (
        intervals.selectExpr(
            "*", f"stack({len(_DISTINCT)}, {stack_args}) AS (counter, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("user_id", "counter", "value", merge_key)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    start = _non_overlapping_start("user_id", "counter", "value")
    disjoint = merged.withColumn("start", start).filter("start < end")
    delta_exprs = (
        f"if(counter = '{name}', sign, NULL) AS {name}" for name in _DISTINCT
    )
    return _to_boundary_events(disjoint).selectExpr("user_id", "at", *delta_exprs)


def _max_amount_deltas(intervals: DataFrame) -> DataFrame:
    """Return deltas of the maximum active amount, separately for each block level.

    Each interval is assigned the level with the largest block size not exceeding its length, so it
    always covers a whole block, a suffix or a prefix. The maximum within a block is therefore the
    greatest of a constant, a forward running maximum and a backward running maximum.
    """
    level_expr = f"least((length(bin(end - start)) - 1) div 6, {_LEVELS[-1]})"
    with_levels = intervals.selectExpr(
        "*", f"{level_expr} AS level", f"shiftleft(1L, int(6 * {level_expr})) AS size"
    )
    block_keys = ["user_id", "level", "size", "block"]
    first_full_block = "(start + size - 1) div size"
    last_full_block = "end div size - 1"
    full_block_maxima = (
        with_levels.filter(f"{first_full_block} <= {last_full_block}")
        .selectExpr(
            "*", f"explode(sequence({first_full_block}, {last_full_block})) AS block"
        )
        .groupBy(*block_keys)
        .agg(F.max("cents").alias("floor"))
    )
    full_block_maxima = materialize(full_block_maxima, "block-maxima")
    # Few of a heavy user's payments exceed the full-block maximum, so most events are pruned.
    events = (
        _to_boundary_events(with_levels)
        .filter("at % size != 0")
        .withColumn("block", F.expr("at div size"))
        .join(full_block_maxima, block_keys, "left")
        .filter("floor IS NULL OR cents > floor")
        .selectExpr(
            *block_keys, "at", "sign * cents AS rises", "-sign * cents AS falls"
        )
        .union(full_block_maxima.selectExpr(*block_keys, "block * size", "floor", "0L"))
    )
    boundaries_expr = (
        "stack(3, at, rises, falls, block * size, 0L, 0L, (block + 1) * size, 0L, 0L)"
    )
    change_points = (
        events.selectExpr(*block_keys, f"{boundaries_expr} AS (at, rises, falls)")
        .groupBy(*block_keys, "at")
        .agg(F.max("rises").alias("rises"), F.max("falls").alias("falls"))
    )
    block_window = Window.partitionBy(*block_keys)
    forward_window = block_window.orderBy("at")
    backward_window = block_window.orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_cents = F.greatest(
        F.max("rises").over(forward_window), F.max("falls").over(backward_window)
    )
    max_in_block = F.when(F.expr("at div size = block"), max_cents).otherwise(0)
    delta = F.col("largest") - F.lag("largest", default=0).over(forward_window)
    delta_exprs = (
        f"if(level = {level}, change, NULL) AS {name}"
        for level, name in enumerate(_MAXIMA)
    )
    return (
        change_points.withColumn("largest", max_in_block)
        .withColumn("change", delta.cast("decimal(22,0)"))
        .filter("change != 0")
        .selectExpr("user_id", "at", *delta_exprs)
    )
