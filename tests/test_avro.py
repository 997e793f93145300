"""Test the Avro reader and writer against a per-value encoder. Corrupt payloads are synthetic."""

import json
import math
import time

import pyarrow as pa
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import messages
from riskloom.queries.bronze import bronze_ingest_avro
from riskloom.sources.files import read_table
from tests.builders import encode_avro_payment, create_df, make_message, payment
from tests.comparing import assert_same_records, records

_TEXT_STRATEGY = st.text(max_size=200)
_PAYMENT_STRATEGY = st.fixed_dictionaries(
    dict.fromkeys(schemas.PAYMENT.names, _TEXT_STRATEGY)
    | {
        "amount": st.floats(allow_nan=False),
        "device_type": st.sampled_from(schemas.DEVICE_TYPES),
        "event_time": st.integers(-(2**63), 2**63 - 1),
        "is_international": st.booleans(),
        "metadata": st.dictionaries(_TEXT_STRATEGY, _TEXT_STRATEGY, max_size=4),
    }
)


def test_ingest_matches_avro_library(spark, data_dir):
    decode = _create_reference_decoder(spark)
    expected = []
    messages_df = read_table(spark, data_dir, "raw_messages").filter(
        "topic = 'transactions.raw'"
    )
    for row in messages_df.collect():
        record = decode(row.msg_value or b"")
        expected.append(
            {"partition_id": row.partition_id, "msg_offset": row.msg_offset}
            | {name: (record or {}).get(name) for name in _COMPARED_COLUMNS}
            | {"outcome": _expected_outcome(record)}
        )
    ingested = records(bronze_ingest_avro(spark, data_dir))
    for row in ingested:
        event_date = row.pop("event_date")
        epoch_days = (
            row["event_time"] // 86_400_000 if row["outcome"] == "bronze" else None
        )
        assert (event_date and event_date.toordinal() - 719_163) == epoch_days
    assert_same_records(ingested, expected)
    assert {row["outcome"] for row in expected} == {"bronze", "rejected", "undecodable"}


_COMPARED_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "merchant_name",
    "device_type",
    "event_time",
    "is_international",
    "metadata_size",
)


def _expected_outcome(record: dict | None) -> str:
    if record is None:
        return "undecodable"
    is_valid = (
        0 < record["amount"] < 1e16 and 0 < record["event_time"] < 253402300800000
    )
    return "bronze" if is_valid else "rejected"


def _create_reference_decoder(spark):
    """Return a function that decodes a framed payment using Spark's bundled Apache Avro library."""
    decoder_factory = spark._jvm.org.apache.avro.io.DecoderFactory.get()

    def read_map_size(decoder) -> int:
        entries, count = {}, decoder.readMapStart()
        while count:
            entries |= {
                decoder.readString(): decoder.readString() for _ in range(count)
            }
            count = decoder.mapNext()
        return len(entries)

    def decode(value: bytes) -> dict | None:
        decoder = decoder_factory.binaryDecoder(bytes(value[5:]), None)
        readers = {
            "amount": decoder.readDouble,
            "device_type": lambda: dict(enumerate(schemas.DEVICE_TYPES))[
                decoder.readEnum()
            ],
            "event_time": decoder.readLong,
            "is_international": decoder.readBoolean,
            "metadata": lambda: read_map_size(decoder),
        }
        try:
            fields = {
                name: readers.get(name, decoder.readString)()
                for name in schemas.PAYMENT.names
            }
        except (Py4JJavaError, PySparkException, KeyError):
            return None
        return fields | {"metadata_size": fields["metadata"]}

    return decode


def test_falls_back_to_connector_only_when_schema_changes(spark, monkeypatch):
    field_types = {
        field.name: field.dataType.typeName() for field in schemas.PAYMENT
    } | {
        "device_type": {
            "type": "enum",
            "name": "Device",
            "symbols": schemas.DEVICE_TYPES,
        },
        "event_time": {"type": "long", "logicalType": "timestamp-millis"},
        "metadata": {"type": "map", "values": "string"},
    }
    messages_df = create_df(
        spark, schemas.MESSAGE_SCHEMA, [make_message(1, encode_avro_payment(payment()))]
    )

    def decode(field_types):
        fields = [
            {"name": name, "type": avro_type} for name, avro_type in field_types.items()
        ]
        schema = json.dumps({"type": "record", "name": "Payment", "fields": fields})
        return messages.decode_payments(messages_df, "avro", avro_schema=schema).first()

    def fake_from_avro(payload, schema, options):
        return F.struct(F.lit(schema).alias("handed"))

    monkeypatch.setattr(messages, "from_avro", fake_from_avro)
    assert decode(field_types).user_id == "ada"
    connector_schema = decode(field_types | {"channel": "string"}).handed
    assert "channel" in connector_schema and "timestamp-millis" not in connector_schema
