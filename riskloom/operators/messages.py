"""Broker wire format: a zero magic byte, a 4-byte big-endian schema ID, then one payment record."""

import json
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.types import StructType

from riskloom.functions.avro import payment_from_avro, payment_to_avro
from riskloom.functions.strict_json import strict_cast, with_json_object
from riskloom.schemas import DEVICE_TYPES, PAYMENT

PayloadFormat = Literal["avro", "json"]

RAW_TOPIC = "transactions.raw"
JSON_TOPIC = "transactions.json"
DEAD_LETTER_TOPIC = "transactions.dlq"

# Registered payment schema ID for each payload format.
SCHEMA_IDS = {"avro": 7, "json": 301}

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
DECODING_COLUMNS = ("decoded", "raw_value")

_HEADER_BYTES = 5


def encode_payment(
    payment: Column, payload_format: PayloadFormat, avro_schema: str | None = None
) -> Column:
    """Serialize a payment struct to a message value. For ``avro_schema``, see :func:`decode`."""
    header = b"\x00" + SCHEMA_IDS[payload_format].to_bytes(4, "big")
    if payload_format == "json":
        payload = F.to_json(payment).cast("binary")
    elif _needs_avro_connector(avro_schema):
        payload = to_avro(payment, _with_epoch_millis(avro_schema))
    else:
        payload = payment_to_avro(payment)
    return F.concat(F.lit(header), payload)


def schema_id(value: Column | str) -> Column:
    """Return the schema ID from a message header, or null if the value is too short."""
    hex_id = F.hex(F.substring(value, 2, 4))
    return F.when(F.length(value) >= _HEADER_BYTES, F.conv(hex_id, 16, 10).cast("long"))


def decode(
    messages: DataFrame,
    payload_format: PayloadFormat,
    schema: StructType = PAYMENT,
    avro_schema: str | None = None,
) -> DataFrame:
    """Add a ``decoded`` flag and the payment fields. Malformed payloads produce null fields.

    For JSON payloads, ``schema`` may be an evolved schema that extends the 13 payment fields. For
    Avro payloads, ``avro_schema`` optionally gives the schema as a JSON string. Non-standard Avro
    schemas use Spark's own reader, which requires the ``spark-avro`` package.
    """
    payload = F.substr("msg_value", F.lit(_HEADER_BYTES + 1))
    if payload_format == "json":
        return parse_json_records(
            messages, F.try_validate_utf8(payload.cast("string")), schema
        )
    if payload_format != "avro" or schema != PAYMENT:
        raise ValueError(
            f"cannot read {schema.simpleString()} from {payload_format!r} payloads"
        )
    if _needs_avro_connector(avro_schema):
        parsed = from_avro(
            payload, _with_epoch_millis(avro_schema), {"mode": "PERMISSIVE"}
        )
        # In PERMISSIVE mode, from_avro returns an all-null record for a malformed payload.
        record = F.when(F.to_json(parsed, {"ignoreNullFields": "true"}) != "{}", parsed)
    else:
        record = payment_from_avro(payload)
    return (
        messages.withColumn("_record", record)
        .select("*", F.col("_record").isNotNull().alias("decoded"), "_record.*")
        .drop("_record")
    )


def decode_payments(
    messages: DataFrame,
    payload_format: PayloadFormat,
    schema: StructType = PAYMENT,
    avro_schema: str | None = None,
) -> DataFrame:
    """Decode messages for validation, keeping the raw bytes only when decoding fails."""
    decoded = decode(messages, payload_format, schema, avro_schema)
    fields = decoded.drop(*messages.columns, "decoded").columns
    raw_value = F.when(~F.col("decoded"), F.col("msg_value")).alias("raw_value")
    return decoded.select(*fields, "kafka_ts", *POSITION_COLUMNS, "decoded", raw_value)


def parse_json_records(
    rows: DataFrame, text: Column, schema: StructType = PAYMENT
) -> DataFrame:
    """Parse ``text`` into the columns of ``schema`` and add ``decoded``, true for JSON objects.

    Fields that are missing or have the wrong JSON type are null.
    """
    fields = [
        strict_cast(f"_record.{field.name}", field.dataType).alias(field.name)
        for field in schema
    ]
    return (
        with_json_object(rows, "_record", text, schema.names)
        .select("*", F.col("_record").isNotNull().alias("decoded"), *fields)
        .drop("_record")
    )


def _with_epoch_millis(avro_schema: str) -> str:
    """Strip ``timestamp-millis`` logical types so times stay epoch milliseconds, as in bronze."""

    def strip_timestamp_type(node: dict) -> dict:
        is_timestamp = node.get("logicalType") == "timestamp-millis"
        return {
            key: value
            for key, value in node.items()
            if key != "logicalType" or not is_timestamp
        }

    return json.dumps(json.loads(avro_schema, object_hook=strip_timestamp_type))


def _needs_avro_connector(avro_schema: str | None) -> bool:
    """Return whether a schema differs from the standard one in field names or binary encoding."""

    def normalize_type(avro_type: dict | list | str) -> object:
        match avro_type:
            case {"type": "enum", "symbols": symbols}:
                return symbols
            case {"type": "map", "values": values}:
                return {"map": values}
            case {"type": primitive}:
                return primitive
        return avro_type

    if avro_schema is None:
        return False
    standard_types = {field.name: field.dataType.typeName() for field in PAYMENT}
    standard_types |= {"device_type": list(DEVICE_TYPES), "metadata": {"map": "string"}}
    fields = json.loads(avro_schema)["fields"]
    return [(field["name"], normalize_type(field["type"])) for field in fields] != list(
        standard_types.items()
    )
