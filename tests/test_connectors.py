"""Test Kafka and Delta options and record conversion without the connectors. Hosts are fake."""

import json

import pytest

from riskloom import schemas
from riskloom.sources.delta import DeltaTable, build_write_options
from riskloom.sources.kafka import Topic, from_kafka_records, to_kafka_records
from riskloom.streaming.runner import MicroBatch
from tests.builders import NOW, create_df, make_message, make_score_request
from tests.comparing import assert_same_rows

_KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_parses_kafka_and_delta_urls():
    assert Topic.from_url("s3a://bucket/folder") is None
    assert Topic.from_url("kafka://a:9092,b:9092/payments") == Topic(
        "a:9092,b:9092", "payments"
    )
    assert Topic.from_url("kafka://a:9092") == Topic("a:9092")
    assert DeltaTable.from_url("/tables/bronze") is None
    assert DeltaTable.from_url("delta:/bronze", "event_date") == DeltaTable(
        "/bronze", ("event_date",)
    )


def test_kafka_source_is_rate_limited_and_requires_topic():
    assert (
        Topic("a:9092", "payments").source_options()["maxOffsetsPerTrigger"] == "10000"
    )
    with pytest.raises(ValueError):
        Topic("a:9092").source_options()


def test_kafka_source_guards_against_data_loss_unless_overridden():
    def get_options(topic):
        return [
            topic.source_options()[name]
            for name in ("startingOffsets", "failOnDataLoss")
        ]

    assert get_options(Topic("a:9092", "payments")) == ["earliest", "true"]
    assert get_options(Topic("a:9092", "payments", "latest", False)) == [
        "latest",
        "false",
    ]


def test_converts_kafka_records_to_messages(spark):
    messages_df = from_kafka_records(
        create_df(spark, _KAFKA_RECORD_SCHEMA, [(b"k", b"v", "t", 3, 9, NOW)])
    )
    assert_same_rows(
        messages_df,
        create_df(spark, schemas.MESSAGE_SCHEMA, [("t", 3, 9, b"k", b"v", NOW)]),
    )


def test_kafka_records_preserve_message_topic_and_partition(spark):
    record = to_kafka_records(
        create_df(spark, schemas.MESSAGE_SCHEMA, [make_message(1, b"x")]), "load-1"
    ).first()
    assert (record.topic, record.partition, record.value[5:]) == (
        "transactions.json",
        0,
        b"x",
    )
    assert record.headers == [("load_id", b"load-1")]


def test_undecodable_dead_letter_is_sent_as_raw_bytes(spark):
    dead_letters_df = create_df(
        spark,
        schemas.DEAD_LETTER_WITH_REASON_SCHEMA,
        [{"raw_value": b"\xff"}, {"msg_value": "{}"}],
    )
    assert [
        row.value for row in to_kafka_records(dead_letters_df, "load", "dlq").collect()
    ] == [b"\xff", b"{}"]


def test_plain_rows_round_trip_as_json(spark):
    requests_df = create_df(
        spark,
        schemas.SCORE_REQUEST_SCHEMA,
        [make_score_request(1), make_score_request(2, amount=None)],
    )
    records_df = to_kafka_records(
        requests_df.withColumn("msg_key", requests_df.user_id), "load", "requests"
    )
    assert "msg_key" not in json.loads(records_df.first().value)
    assert_same_rows(
        from_kafka_records(records_df, schemas.SCORE_REQUEST_SCHEMA), requests_df
    )


def test_delta_txn_app_id_and_version_are_derived_from_load_id(spark):
    batch_options = build_write_options(
        MicroBatch(spark.range(0), "stream-a-b", 12).load_id
    )
    assert (batch_options["txnAppId"], batch_options["txnVersion"]) == (
        "stream-a-b",
        "12",
    )
    backfill_options = build_write_options("history-2024")
    assert (backfill_options["txnAppId"], backfill_options["txnVersion"]) == (
        "history-2024",
        "0",
    )
