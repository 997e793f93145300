from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from riskloom.functions import money, text, times
from riskloom.functions.numbers import deterministic_uniform
from tests.builders import collect_column, create_df
from tests.comparing import records


def test_to_amount_rounds_shortest_decimal_repr_half_up(spark):
    rng = Random(1)
    values = [
        0.004,
        0.005,
        1.005,
        2.675,
        999999999999.99,
        1e12,
        9999999999999998.0,
        5e-324,
    ]
    values += [
        rng.randrange(10 ** rng.randrange(1, 16)) / 10 ** rng.randrange(5)
        for _ in range(5000)
    ]
    df = create_df(spark, "value double", [(value,) for value in values])
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert (
        collect_column(df.withColumn("amount", money.to_amount("value")), "amount")
        == expected
    )


def test_mean_amount_avoids_double_rounding(spark):
    cases = [
        ("0.03", 2),
        ("100.00", 20_001),
        ("100.00", 20_000),
        ("9e30", 10**15),
        ("0.00", 0),
    ]
    df = create_df(
        spark,
        "total decimal(38,2), n long",
        [(Decimal(total), n) for total, n in cases],
    )
    means = df.withColumn("mean", money.mean_amount(F.col("total"), F.col("n")))
    assert collect_column(means, "mean") == [
        *map(Decimal, ["0.02", "0.00", "0.01", "9e15"]),
        None,
    ]


def test_strip_trims_whitespace_except_non_breaking_spaces(spark):
    df = create_df(
        spark,
        "name string",
        [("\t\u3000 a b\r\n",), ("\xa0a\u202f",), (" \n",), (None,)],
    )
    stripped = df.withColumn("name", text.strip("name"))
    assert collect_column(stripped, "name") == ["a b", "\xa0a\u202f", "", None]


def test_case_conversion_is_locale_independent(spark):
    df = create_df(spark, "name string", [("Épicerie MINI",)])
    converted = df.select(text.upper("name"), text.lower("name"))
    assert converted.first() == ("ÉPICERIE MINI", "épicerie mini")
    assert [dtype for _, dtype in converted.dtypes] == ["string", "string"]


def test_periods_use_utc_including_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
    ]
    df = create_df(
        spark, "at timestamp", [(ts.replace(tzinfo=UTC),) for ts in timestamps]
    )
    periods = df.select(
        times.period_start("at", times.HOUR).alias("hour"),
        times.utc_date("at").alias("date"),
    )
    assert records(periods) == [
        {"hour": datetime(2024, 1, 31, 23), "date": date(2024, 1, 31)},
        {"hour": datetime(1969, 12, 31, 23), "date": date(1969, 12, 31)},
    ]


def test_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    key = F.col("id").cast("string")
    samples = spark.range(20_000).select(
        deterministic_uniform(key, 1).alias("a"),
        deterministic_uniform(key, 2).alias("b"),
    )
    bin_counts = dict(samples.groupBy(F.floor(F.col("a") * 10)).count().collect())
    assert sorted(bin_counts) == list(range(10))
    assert all(1_800 < count < 2_200 for count in bin_counts.values())
    assert abs(samples.stat.corr("a", "b")) < 0.03
