"""Schemas and accepted values for the payment data.

Every field is nullable, so that an invalid record reaches the quality gate instead of failing
the read.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Accepted values. Device types are listed in Avro enum order.
DEVICE_TYPES = ("mobile", "web", "atm", "pos")
CURRENCIES = ("USD", "NGN", "GBP", "EUR")


def _record(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


PAYMENT = _record(
    transaction_id=StringType(),
    user_id=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    merchant_id=StringType(),
    merchant_name=StringType(),
    country=StringType(),
    city=StringType(),
    device_id=StringType(),
    device_type=StringType(),
    event_time=LongType(),
    is_international=BooleanType(),
    metadata=MapType(StringType(), StringType()),
)

PAYMENT_WITH_CHANNEL = _record(*PAYMENT, channel=StringType())

RAW_PAYMENT = _record(*PAYMENT, kafka_ts=TimestampType(), loaded_at=TimestampType())

# Topic, partition and offset are null for payments loaded from files.
BRONZE = _record(
    *RAW_PAYMENT,
    topic=StringType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    event_date=DateType(),
)

KEYED_ENRICHED_PAYMENT = _record(
    transaction_id=StringType(),
    user_id=StringType(),
    amount=DecimalType(18, 2),
    currency=StringType(),
    merchant_id=StringType(),
    merchant_name=StringType(),
    country=StringType(),
    city=StringType(),
    device_id=StringType(),
    device_type=StringType(),
    event_at=TimestampType(),
    is_international=BooleanType(),
    event_date=DateType(),
    loaded_at=TimestampType(),
    merchant_category=StringType(),
    merchant_risk_tier=StringType(),
    amount_risk_tier=StringType(),
    is_high_risk_international=BooleanType(),
    msg_key=StringType(),
)

RISK_PROFILE = _record(
    user_id=StringType(),
    tx_count_30d=LongType(),
    avg_amount_30d=DecimalType(18, 2),
    max_amount_30d=DecimalType(18, 2),
    unique_devices_30d=LongType(),
    unique_countries_30d=LongType(),
    intl_tx_count_30d=LongType(),
    high_amount_count_30d=LongType(),
    last_tx_at=TimestampType(),
    feature_updated_at=TimestampType(),
    risk_tier=StringType(),
)

HOURLY_TOTALS = _record(
    hour_bucket=TimestampType(),
    tx_count=LongType(),
    total_amount=DecimalType(38, 2),
    unique_users=LongType(),
    unique_merchants=LongType(),
    intl_count=LongType(),
    high_risk_count=LongType(),
)

USER_TOTALS = _record(
    user_id=StringType(),
    tx_count_30d=LongType(),
    unique_devices_30d=LongType(),
    unique_countries_30d=LongType(),
    intl_tx_count_30d=LongType(),
    high_amount_count_30d=LongType(),
    last_tx_at=TimestampType(),
)

FEED_LINE = _record(
    line_id=LongType(), json_text=StringType(), received_at=TimestampType()
)

MESSAGE_SCHEMA = _record(
    topic=StringType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    kafka_ts=TimestampType(),
)

DEAD_LETTER_SCHEMA = _record(
    partition_id=LongType(),
    msg_offset=LongType(),
    msg_key=StringType(),
    msg_value=StringType(),
    kafka_ts=TimestampType(),
)

# The quality gate adds the topic, the rejection reason and, if decoding failed, the raw bytes.
DEAD_LETTER_WITH_REASON_SCHEMA = _record(
    *DEAD_LETTER_SCHEMA, topic=StringType(), reason=StringType(), raw_value=BinaryType()
)

UNRECOVERED_DEAD_LETTER_SCHEMA = _record(
    *DEAD_LETTER_WITH_REASON_SCHEMA,
    letter_id=StringType(),
    outcome=StringType(),
    failed_rules=StringType(),
)

MERCHANT_SCHEMA = _record(
    merchant_id=StringType(),
    merchant_name=StringType(),
    category=StringType(),
    risk_tier=StringType(),
)

FRAUD_LABEL_SCHEMA = _record(
    transaction_id=StringType(),
    is_fraud=BooleanType(),
    label_source=StringType(),
    labelled_at=TimestampType(),
)

FEATURE_ENTRY_SCHEMA = _record(
    cache_key=StringType(), cache_value=StringType(), expires_at=TimestampType()
)

SCORE_REQUEST_SCHEMA = _record(
    request_id=LongType(),
    transaction_id=StringType(),
    user_id=StringType(),
    amount=DoubleType(),
    merchant_id=StringType(),
    is_international=BooleanType(),
    received_at=TimestampType(),
)

PREDICTION_SCHEMA = _record(
    transaction_id=StringType(),
    request_id=LongType(),
    user_id=StringType(),
    fraud_probability=DoubleType(),
    risk_tier=StringType(),
    model_version=StringType(),
    feature_source=StringType(),
    latency_ms=DoubleType(),
    predicted_at=TimestampType(),
)

SERVING_CALL_SCHEMA = _record(
    call_id=LongType(),
    transaction_id=StringType(),
    user_id=StringType(),
    fraud_probability=DoubleType(),
    model_version=StringType(),
    latency_ms=DoubleType(),
    feature_source=StringType(),
    http_status=IntegerType(),
    predicted_at=TimestampType(),
)

# Batch and streaming scoring also record feature store read failures and the features used.
SCORED_CALL_SCHEMA = _record(
    *SERVING_CALL_SCHEMA,
    store_failed=BooleanType(),
    tx_count_30d=DoubleType(),
    avg_amount_30d=DoubleType(),
    stddev_amount_30d=DoubleType(),
    max_amount_30d=DoubleType(),
    unique_devices_30d=DoubleType(),
    unique_countries_30d=DoubleType(),
    intl_tx_count_30d=DoubleType(),
    high_amount_count_30d=DoubleType(),
)

MODEL_VERSION_SCHEMA = _record(
    run_id=StringType(),
    model_name=StringType(),
    version_no=LongType(),
    model_stage=StringType(),
    auc_roc=DoubleType(),
    precision_score=DoubleType(),
    recall_score=DoubleType(),
    train_size=LongType(),
    test_size=LongType(),
    created_at=TimestampType(),
)

REGISTERED_RUN_SCHEMA = _record(
    *MODEL_VERSION_SCHEMA, params=StringType(), run_folder=StringType()
)

OFFSET_SAMPLE_SCHEMA = _record(
    sampled_at=TimestampType(),
    topic=StringType(),
    partition_id=LongType(),
    current_offset=LongType(),
)

LAG_SAMPLE_SCHEMA = _record(
    sampled_at=TimestampType(),
    consumer_group=StringType(),
    topic=StringType(),
    partition_id=LongType(),
    lag_messages=LongType(),
)
