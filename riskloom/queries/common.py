"""Shared query inputs, as DataFrames and SQL fragments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.times import DAY
from riskloom.operators.quality import as_bronze
from riskloom.operators.silver import stage
from riskloom.operators.velocity import user_velocity
from riskloom.plans.lakehouse import Lakehouse
from riskloom.schemas import PAYMENT
from riskloom.sources.files import read_table
from riskloom.streaming.runner import Progress

# Snapshot time of the input tables. Queries use it where jobs use the current time.
NOW = datetime(2024, 2, 1, tzinfo=UTC)


def bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_bronze(read_table(spark, data_dir, "raw_transactions"))


def staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(bronze_payments(spark, data_dir))


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_velocity(bronze_payments(spark, data_dir), NOW)


def last_midnights(count: int) -> list[datetime]:
    """Return ``count`` daily refresh timestamps in ascending order, ending at ``NOW``."""
    return [NOW - days * DAY for days in reversed(range(count))]


def drain_progress(lake: Lakehouse, stream_name: str) -> Progress:
    return Progress(lake.progress_folder(stream_name), interval=None)


NOW_SQL = "TIMESTAMP '2024-02-01 00:00:00'"

IS_VALID_SQL = """coalesce(
    transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0 AND amount < 1e16
    AND event_time > 0 AND event_time < 253402300800000, false)"""

IS_SERVED_SQL = (
    "coalesce(http_status = 200 AND fraud_probability BETWEEN 0 AND 1, false)"
)

IS_FRAUD_SQL = (
    "(transaction_id IN (SELECT transaction_id FROM fraud_labels WHERE is_fraud))"
)

AMOUNT_SQL = "amount::VARCHAR::DECIMAL(18, 2)"

EVENT_DATE_SQL = "make_timestamp(event_time * 1000)::DATE"

PROBABILITY_TIER_SQL = """CASE
    WHEN fraud_probability > 0.7 THEN 'high' WHEN fraud_probability > 0.4 THEN 'medium'
    ELSE 'low' END"""


def utc_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def mean_amount_sql(total: str = "sum(amount)", count: str = "count(*)") -> str:
    cents = f"(({total} * 200)::HUGEINT + {count}) // nullif(2 * {count}, 0)"
    return f"(({cents})::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"


def rule_tier_sql(intl_share: str = "intl_tx_count_30d // tx_count_30d") -> str:
    return f"""CASE
        WHEN unique_countries_30d > 3 OR unique_devices_30d > 5 OR {intl_share} > 0.5
            OR high_amount_count_30d > 5 THEN 'high'
        WHEN unique_devices_30d > 2 OR {intl_share} > 0.2 OR high_amount_count_30d > 2 THEN 'medium'
        ELSE 'low' END"""


def velocity_sql(as_of: str = NOW_SQL, only_landed: bool = False) -> str:
    return f"""
    SELECT user_id,
        count(*) AS tx_count_30d,
        {mean_amount_sql()} AS avg_amount_30d,
        stddev_samp(amount) AS stddev_amount_30d,
        max(amount) AS max_amount_30d,
        count(DISTINCT device_id) AS unique_devices_30d,
        count(DISTINCT country) AS unique_countries_30d,
        count(*) FILTER (is_international) AS intl_tx_count_30d,
        count(*) FILTER (amount > 2000) AS high_amount_count_30d,
        max(event_at) AS last_tx_at,
        {as_of} AS feature_updated_at
    FROM staged
    WHERE event_at >= {as_of} - INTERVAL 30 DAYS {f"AND loaded_at <= {as_of}" if only_landed else ""}
    GROUP BY user_id"""


def past_velocity_sql(time: datetime) -> str:
    return velocity_sql(f"TIMESTAMP '{time:%Y-%m-%d %H:%M:%S}'", only_landed=True)


def json_object_sql(json_expr: str) -> str:
    """Build SQL that returns ``json_expr`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({json_expr})) = 'OBJECT' THEN {json_expr} END"


def json_fields_sql(schema: StructType = PAYMENT) -> str:
    """Build SQL that extracts each field from JSON object ``doc``, or null on a type mismatch."""
    templates_by_type = {
        "string": "CASE WHEN {kind} = 'VARCHAR' THEN {text} END",
        "boolean": "CASE WHEN {kind} = 'BOOLEAN' THEN {text}::BOOLEAN END",
        "long": "CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS BIGINT) END",
        "double": "CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {text}::DOUBLE END",
        "map": """CASE WHEN {kind} = 'OBJECT'
            AND list_has_all(['VARCHAR'], json_type(doc, '$.{name}.*'))
            THEN (doc -> '$.{name}')::MAP(VARCHAR, VARCHAR) END""",
    }
    return ", ".join(
        (templates_by_type[field.dataType.typeName()] + " AS {name}").format(
            name=field.name,
            kind=f"json_type(doc, '$.{field.name}')",
            text=f"(doc ->> '$.{field.name}')",
        )
        for field in schema
    )


_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+"

PAYMENTS_SQL = f"""
payments AS (
    SELECT * REPLACE ({utc_sql("kafka_ts")} AS kafka_ts, {utc_sql("loaded_at")} AS loaded_at),
        {EVENT_DATE_SQL} AS event_date
    FROM raw_transactions WHERE {IS_VALID_SQL}
)"""

STAGED_SQL = f"""{PAYMENTS_SQL},
staged AS (
    SELECT transaction_id, user_id, {AMOUNT_SQL} AS amount, upper(currency) AS currency,
        merchant_id,
        lower(regexp_replace(merchant_name, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')) AS merchant_name,
        upper(country) AS country, city, device_id, device_type,
        make_timestamp(event_time // 1000 * 1000000) AS event_at,
        is_international, event_date, loaded_at
    FROM payments
)"""

FEATURES_SQL = f"""{STAGED_SQL},
features AS ({velocity_sql()})"""

PROFILES_SQL = f"""{FEATURES_SQL},
profiles AS (SELECT * EXCLUDE (stddev_amount_30d), {rule_tier_sql()} AS risk_tier FROM features)"""

CALLS_SQL = f"""
calls AS (SELECT * REPLACE ({utc_sql("predicted_at")} AS predicted_at) FROM serving_log),
served AS (SELECT *, {PROBABILITY_TIER_SQL} AS risk_tier FROM calls WHERE {IS_SERVED_SQL})"""

PREDICTION_LOG_SQL = f"""{CALLS_SQL},
prediction_log AS (
    SELECT * FROM served
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND model_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY predicted_at, call_id) = 1
)"""
