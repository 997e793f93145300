"""Online feature store, modelled as a table of cache keys, JSON values and expiry times."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import truncating_div
from riskloom.functions.strict_json import parse_lenient_number, with_json_object
from riskloom.functions.times import instant, micros_between
from riskloom.operators.ranking import rank_top_n
from riskloom.operators.velocity import FEATURES

KEY_PREFIX = "user_features:"
TIME_TO_LIVE = timedelta(seconds=86_400)

# Defaults for scoring an unknown user: no history, one device, one country.
FALLBACK_FEATURES = dict.fromkeys(FEATURES, 0.0) | {
    "unique_devices_30d": 1.0,
    "unique_countries_30d": 1.0,
}


def cache_key(user_id: Column | str = "user_id") -> Column:
    return F.concat(F.lit(KEY_PREFIX), user_id)


def is_unexpired(as_of: Column) -> Column:
    """Return whether an entry is unexpired at ``as_of``. A null expiry means it never expires."""
    return F.col("expires_at").isNull() | (F.col("expires_at") > as_of)


def to_store_entries(
    features: DataFrame, as_of: datetime, time_to_live: timedelta = TIME_TO_LIVE
) -> DataFrame:
    """Build one entry per user with the eight features as JSON numbers, replacing null with 0."""
    values = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
        for name in FEATURES
    ]
    return features.select(
        cache_key().alias("cache_key"),
        F.to_json(F.struct(*values)).alias("cache_value"),
        instant(as_of + time_to_live).alias("expires_at"),
        instant(as_of).alias("written_at"),
    )


def with_parsed_features(df: DataFrame, value: Column) -> DataFrame:
    """Add the eight features parsed from ``value``, and ``readable``, true for a JSON object.

    Other applications also write to the store, so quoted numbers are accepted and other
    non-numeric values default to 0. All features are null if ``value`` is unreadable.
    """
    is_readable = F.isnotnull("_entry")
    zero = F.lit(0.0)
    features = {
        name: F.when(
            is_readable, F.coalesce(parse_lenient_number(f"_entry.{name}"), zero)
        )
        for name in FEATURES
    }
    parsed = with_json_object(df, "_entry", value, FEATURES)
    return parsed.withColumns({"readable": is_readable, **features}).drop("_entry")


def parse_stored_features(store: DataFrame) -> DataFrame:
    """Parse all user entries into feature columns, including expired entries."""
    entries = with_parsed_features(_filter_user_entries(store), F.col("cache_value"))
    user_id = F.substr("cache_key", F.lit(len(KEY_PREFIX) + 1))
    return entries.select(user_id.alias("user_id"), "expires_at", "readable", *FEATURES)


def list_unexpired_keys(
    store: DataFrame, as_of: datetime, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` unexpired user keys in key order, with TTL in whole seconds."""
    now = instant(as_of)
    unexpired = (
        _filter_user_entries(store)
        .filter(is_unexpired(now))
        .select("cache_key", "expires_at")
    )
    ttl_seconds = truncating_div(micros_between(now, "expires_at"), 1_000_000)
    return rank_top_n(unexpired, limit, ["cache_key"], "key_rank").select(
        "cache_key", "key_rank", ttl_seconds.alias("ttl_seconds")
    )


def get_requested_entries(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the entries for the users in ``requests``, rebalanced across partitions."""
    requested_keys = requests.select(cache_key().alias("cache_key")).distinct()
    entries = store.select("cache_key", "cache_value", "expires_at")
    return entries.join(requested_keys, "cache_key", "left_semi").hint("rebalance")


def lookup_features(
    requests: DataFrame,
    store: DataFrame | None,
    transform: Callable[[DataFrame], DataFrame] = lambda features: features,
) -> DataFrame:
    """Add ``feature_source`` and the user's features as of each request's ``received_at``.

    Fallback features are used if there is no store or the entry is missing, expired or unreadable.
    Each entry is parsed once, regardless of the number of requests. ``transform`` may add columns
    to the parsed entries; these are null for requests that use the fallback.
    """
    if store is None:
        fallback = {name: F.lit(value) for name, value in FALLBACK_FEATURES.items()}
        return requests.withColumns({"feature_source": F.lit("fallback"), **fallback})
    entries = transform(parse_stored_features(store).filter("readable"))
    is_hit = F.col("readable") & is_unexpired(F.col("received_at"))
    feature_cols = entries.drop("user_id", "expires_at", "readable").columns
    return (
        requests.join(entries, "user_id", "left")
        .select(
            *requests.columns,
            F.when(is_hit, "cache").otherwise("fallback").alias("feature_source"),
            *(F.when(is_hit, F.col(name)).alias(name) for name in feature_cols),
        )
        .fillna(FALLBACK_FEATURES)
    )


def _filter_user_entries(store: DataFrame) -> DataFrame:
    return store.filter(F.col("cache_key").startswith(KEY_PREFIX))
