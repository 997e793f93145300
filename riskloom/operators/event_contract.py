"""Event contract: the schema a payment record must match before it is published.

Only the schema is validated. A negative amount conforms, and is rejected by the quality gate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.strict_json import is_missing, strict_cast, with_json_object
from riskloom.operators.messages import (
    DEAD_LETTER_TOPIC,
    RAW_TOPIC,
    PayloadFormat,
    encode_payment,
)
from riskloom.schemas import DEVICE_TYPES, PAYMENT

RAW_PARTITIONS = 10
DEAD_LETTER_PARTITIONS = 3


def validate(feed: DataFrame) -> DataFrame:
    """Parse each line's ``json_text`` and add the payment fields, ``conforms`` and ``violations``.

    Each violation is a struct of ``field_name`` and ``problem``.
    """
    parsed = with_json_object(
        feed, "_record", F.col("json_text"), PAYMENT.names
    ).withColumns(
        {
            field.name: strict_cast(f"_record.{field.name}", field.dataType)
            for field in PAYMENT
        }
    )
    errors = {field.name: _check_field(field) for field in PAYMENT}
    field_results = F.array(
        *(_violation_struct(name, error) for name, error in errors.items())
    )
    violations = (
        F.when(F.col("conforms"), F.array())
        .when(
            F.isnull("_record"),
            F.array(_violation_struct("record", F.lit("malformed"))),
        )
        .otherwise(F.filter(field_results, lambda result: result.problem.isNotNull()))
    )
    metadata = F.coalesce("metadata", F.create_map().cast(PAYMENT["metadata"].dataType))
    return (
        parsed.withColumn("conforms", F.coalesce(*errors.values()).isNull())
        .withColumns({"violations": violations, "metadata": metadata})
        .drop("_record")
    )


def violation_counts(feed: DataFrame) -> DataFrame:
    """Return the line count and first line id for each field and violation type."""
    return (
        validate(feed)
        .select("line_id", F.inline_outer("violations"))
        .filter(F.col("problem").isNotNull())
        .groupBy("field_name", "problem")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def to_messages(
    feed: DataFrame,
    payload_format: PayloadFormat = "avro",
    avro_schema: str | None = None,
) -> DataFrame:
    """Build one message per line, keyed by user: the encoded record, or the raw line if rejected.

    Messages are partitioned by user to preserve per-user ordering for consumers. The line id is
    used in place of a broker-assigned offset.
    """
    conforms = F.col("conforms")
    encoded = encode_payment(
        F.when(conforms, F.struct(*PAYMENT.names)), payload_format, avro_schema
    )
    num_partitions = F.when(conforms, RAW_PARTITIONS).otherwise(DEAD_LETTER_PARTITIONS)
    partition_key = F.when(F.col("user_id").isNull(), F.col("line_id")).otherwise(
        F.xxhash64("user_id")
    )
    return validate(feed).select(
        F.when(conforms, RAW_TOPIC).otherwise(DEAD_LETTER_TOPIC).alias("topic"),
        F.pmod(partition_key, num_partitions).alias("partition_id"),
        F.col("line_id").alias("msg_offset"),
        F.col("user_id").cast("binary").alias("msg_key"),
        F.when(conforms, encoded)
        .otherwise(F.col("json_text").cast("binary"))
        .alias("msg_value"),
        F.col("received_at").alias("kafka_ts"),
    )


def _violation_struct(field_name: str, error: Column) -> Column:
    return F.struct(F.lit(field_name).alias("field_name"), error.alias("problem"))


def _check_field(field: StructField) -> Column:
    """Return the field's violation type, or null if it is valid."""
    raw_col = f"_record.{field.name}"
    value = F.col(field.name)
    error = F.when(is_missing(raw_col), "missing").when(value.isNull(), "wrong_type")
    if field.name == "device_type":
        return error.when(~value.isin(*DEVICE_TYPES), "bad_value")
    if field.name == "metadata":
        # This field has a default, so it may be omitted, but an explicit null is invalid.
        return F.when(F.isnotnull(raw_col), error)
    return error
