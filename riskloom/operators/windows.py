"""Exact trailing windows and running totals that never put a busy key into one task.

A plain ``Window.partitionBy(key).rangeBetween(...)`` sends all rows of a key to one task and adds
up the frame afresh for each of them, which a pooled account or a large merchant does not survive.
These operators count the keys first, which runs a job when they are called. Ordinary keys then
take a single shuffle. A busy key is reduced to one row per instant and its timeline is cut into
blocks, of which only one summary row each meets the rest of the key. Either way every frame only
grows, so the work is that of a sort.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.mergeable import MergeableAggregate
from riskloom.functions.numbers import floor_div
from riskloom.functions.times import DAY, MICROSECOND, SECOND
from riskloom.operators.keyed import BusyKeys, repartition_by_size
from riskloom.session import materialize

_SECONDS_PER_DAY = DAY // SECOND
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

Measures = Mapping[str, MergeableAggregate]


def rolling_window(
    rows: DataFrame,
    key: str,
    days: int,
    measures: Measures,
    time: str = "event_at",
    busy: BusyKeys | None = None,
) -> DataFrame:
    """Add each measure over the rows of the same key from ``days`` days before up to now.

    Time counts in whole seconds and must not be null. Both ends of the frame are included, and
    null keys form one group. The counts in ``busy`` decide how many tasks sort the rows.
    """
    if days < 1:
        raise ValueError("a rolling window spans at least one day")
    span = days * _SECONDS_PER_DAY

    def of_ordinary(timed: DataFrame) -> DataFrame:
        pieces = repartition_by_size(timed, busy.ordinary_rows, key).withColumns(
            _row_states(measures)
        )
        if all(measure.is_exact_sum for measure in measures.values()):
            return _prefix_sum_differences(pieces, key, span, list(measures)).drop(
                "_at"
            )
        return _aggregate_frames(
            _with_shifted_copies(pieces, span, block=span), key, measures
        ).drop("_at")

    def of_busy(timed: DataFrame) -> DataFrame:
        seconds = _merge_states(
            timed.withColumns(_row_states(measures)), [key, "_at"], measures
        )
        pieces = _with_shifted_copies(seconds, span, block=_SECONDS_PER_DAY)
        if days > 1:
            between = _aggregate_preceding_days(seconds, key, days - 1, measures)
            pieces = pieces.unionByName(between, allowMissingColumns=True)
        pieces = repartition_by_size(pieces, busy.busy_rows, key, "_block")
        return _join_on_key_and_time(
            timed, _aggregate_frames(pieces, key, measures), key
        )

    busy = busy or BusyKeys.count(rows, key)
    return busy.apply(
        rows.withColumn("_at", F.unix_seconds(time)), of_ordinary, of_busy
    )


def _row_states(measures: Measures) -> dict[str, Column]:
    return {name: measure.state for name, measure in measures.items()}


def _merge_states(
    pieces: DataFrame, by: Sequence[Column | str], measures: Measures
) -> DataFrame:
    return pieces.groupBy(*by).agg(
        *(measure.merged(F.col(name)).alias(name) for name, measure in measures.items())
    )


def _prefix_sum_differences(
    pieces: DataFrame, key: str, span: int, sums: Sequence[str]
) -> DataFrame:
    """Exact sums take a single sort: the sum so far, less the sum before the frame."""
    so_far = Window.partitionBy(key).orderBy("_at")
    before = so_far.rangeBetween(Window.unboundedPreceding, -span - 1)
    return pieces.withColumns(
        {
            name: F.sum(name).over(so_far)
            - F.coalesce(F.sum(name).over(before), F.lit(0))
            for name in sums
        }
    )


def _with_shifted_copies(pieces: DataFrame, span: int, block: int) -> DataFrame:
    """Repeat each piece one frame length later, where the last frame that holds it ends."""
    at = F.col("_at") + F.when(F.col("_is_echo"), span).otherwise(0)
    echoed = pieces.withColumn("_is_echo", F.explode(F.lit([False, True])))
    return echoed.withColumns({"_at": at, "_block": floor_div(at, block)})


def _aggregate_preceding_days(
    seconds: DataFrame, key: str, days: int, measures: Measures
) -> DataFrame:
    """Per key and day, one piece for the ``days`` days before. With no time, it sorts first."""
    day = floor_div(F.col("_at"), _SECONDS_PER_DAY).alias("_block")
    daily = _merge_states(seconds, [key, day], measures)
    before = Window.partitionBy(key).orderBy("_block").rangeBetween(-days, -1)
    states = {
        name: measure.merged(F.col(name), before) for name, measure in measures.items()
    }
    return daily.withColumns({**states, "_is_echo": F.lit(False)})


def _aggregate_frames(pieces: DataFrame, key: str, measures: Measures) -> DataFrame:
    """A piece's frame is the echoes from it to the end of its block, and the others up to it."""
    is_echo = F.col("_is_echo")
    block = Window.partitionBy(key, "_block")
    backwards = block.orderBy(F.desc("_at"))
    forwards = block.orderBy("_at")
    older, newer, results = {}, {}, {}
    for name, measure in measures.items():
        older[f"_older_{name}"] = measure.merged(
            F.when(is_echo, F.col(name)), backwards
        )
        newer[name] = measure.merged(F.col(name), forwards)
        results[name] = measure.result(F.col(f"_older_{name}"), F.col(name))
    merged = pieces.withColumns(older).filter(~is_echo).withColumns(newer)
    return merged.withColumns(results).drop("_is_echo", "_block", *older)


def rolling_distinct(
    rows: DataFrame,
    key: str,
    days: int,
    counted: Mapping[str, str],
    time: str = "event_at",
    busy: BusyKeys | None = None,
) -> DataFrame:
    """Add exact distinct counts over the frames of :func:`rolling_window`.

    ``counted`` maps each new column to the column whose non-null values it counts. No set is ever
    built: a value adds one when it comes into view and takes one away when it has been absent for
    a whole frame, and the count is the running total of these steps.
    """
    span = days * _SECONDS_PER_DAY
    first, last = F.col("first"), F.col("last")
    values = [
        F.struct(
            F.lit(index).alias("counter"), F.col(source).cast("string").alias("value")
        )
        for index, source in enumerate(counted.values())
    ]
    # Sightings within one frame length cannot leave a gap, so only the outer two matter.
    stretches = (
        rows.select(
            key, F.unix_seconds(time).alias("second"), F.inline(F.array(*values))
        )
        .filter(F.col("value").isNotNull())
        .groupBy(key, "counter", "value", floor_div(F.col("second"), span))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    in_order = Window.partitionBy(key, "counter", "value").orderBy(first)
    appears = F.coalesce(first - F.lag(last).over(in_order) > span, F.lit(True))
    vanishes = F.coalesce(F.lead(first).over(in_order) - last > span, F.lit(True))
    both_steps = F.array(_step(appears, first, 1), _step(vanishes, last + span + 1, -1))
    by_counter = [
        F.when(F.col("counter") == index, F.col("step")).alias(name)
        for index, name in enumerate(counted)
    ]
    steps = (
        stretches.withColumn("steps", both_steps)
        .select(key, "counter", F.inline("steps"))
        .filter(F.col("step").isNotNull())
        .select(key, F.timestamp_seconds("second").alias(time), *by_counter)
    )
    return running_totals(
        rows, steps, busy or BusyKeys.count(rows, key), time, list(counted), DAY
    )


def _step(happens: Column, second: Column, size: int) -> Column:
    return F.struct(second.alias("second"), F.when(happens, size).alias("step"))


def running_totals(
    rows: DataFrame,
    steps: DataFrame,
    busy: BusyKeys,
    time: str,
    totals: Sequence[str],
    block: timedelta,
) -> DataFrame:
    """Add to each row the sums of its key's ``steps`` up to and including the row's ``time``.

    ``steps`` has the key of ``busy``, the time and the ``totals`` columns. A sum of no steps is 0.
    A task holds a busy key's instants of one ``block``, so finer times need shorter blocks.
    """
    key, at = busy.key, F.col("_at")
    steps = steps.select(key, F.unix_micros(time).alias("_at"), *totals).filter(
        at.isNotNull()
    )
    if busy.values:
        # Both paths read the steps, which may have taken several shuffles to make.
        steps = materialize(steps, "steps")

    def with_steps(asking: DataFrame, own_steps: DataFrame) -> DataFrame:
        asked = asking.withColumn("_asked", F.lit(True))
        return asked.unionByName(own_steps, allowMissingColumns=True)

    def answered(timeline: DataFrame, so_far: WindowSpec) -> DataFrame:
        sums = {
            name: F.coalesce(F.sum(name).over(so_far.orderBy(at)), F.lit(0))
            for name in totals
        }
        return timeline.withColumns(sums).filter("_asked").drop("_asked", "_block")

    def of_ordinary(timed: DataFrame) -> DataFrame:
        timeline = with_steps(timed, steps.filter(~busy.is_busy()))
        return answered(timeline, Window.partitionBy(key)).drop("_at")

    def of_busy(timed: DataFrame) -> DataFrame:
        merged = [
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in totals),
        ]
        instants = (
            with_steps(
                timed.select(key, at).filter(at.isNotNull()),
                steps.filter(busy.is_busy()),
            )
            .groupBy(key, at)
            .agg(*merged)
            .withColumn("_block", floor_div(at, block // MICROSECOND))
        )
        # With no time, the total of all earlier blocks sorts first in its block.
        earlier = (
            Window.partitionBy(key).orderBy("_block").rowsBetween(*_PRECEDING_FRAME)
        )
        carried = (
            instants.groupBy(key, "_block")
            .agg(*merged)
            .withColumns({name: F.sum(name).over(earlier) for name in totals})
            .filter("_asked")
            .drop("_asked")
        )
        timeline = instants.unionByName(carried, allowMissingColumns=True)
        return _join_on_key_and_time(
            timed, answered(timeline, Window.partitionBy(key, "_block")), key
        )

    return busy.apply(rows.withColumn("_at", F.unix_micros(time)), of_ordinary, of_busy)


def _join_on_key_and_time(rows: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Hand the result for each key and instant back to its rows. Adaptive execution splits ties."""
    results = results.withColumnsRenamed({key: "_result_key", "_at": "_result_at"})
    same = F.col(key).eqNullSafe(F.col("_result_key")) & (
        F.col("_at") == F.col("_result_at")
    )
    return rows.join(results, same, "left").drop("_at", "_result_key", "_result_at")
