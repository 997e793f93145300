"""Tests for the event contract, decoding, validation and dead letters. Bad records are synthetic."""

import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import dead_letters, event_contract, messages, quality
from riskloom.plans import compaction
from riskloom.plans.ingest import ingest_payments, publish, replay_dead_letters
from tests.builders import (
    NOW,
    make_ingested_payment,
    at,
    collect_column,
    create_df,
    make_message,
    epoch_millis,
    payment,
)
from tests.comparing import assert_same_rows


def _create_feed_df(spark, payloads):
    return create_df(
        spark,
        schemas.FEED_LINE,
        [(line_id, payload, NOW) for line_id, payload in enumerate(payloads)],
    )


def _create_dead_letters_df(spark, payloads):
    rows = [(0, offset, None, payload, NOW) for offset, payload in enumerate(payloads)]
    return create_df(spark, schemas.DEAD_LETTER_SCHEMA, rows)


def _make_payment_json(*omitted_fields, **overrides):
    return json.dumps(
        {
            name: value
            for name, value in payment(**overrides).items()
            if name not in omitted_fields
        }
    )


def test_contract_validation_reports_each_violation_type(spark):
    malformed = [("record", "malformed")]
    cases = {
        _make_payment_json(amount=-3, extra={"lane": 1}): [],
        _make_payment_json("metadata"): [],
        _make_payment_json(metadata=None): [("metadata", "missing")],
        _make_payment_json(metadata={"tries": 3}): [("metadata", "wrong_type")],
        _make_payment_json("city", user_id=417): [
            ("user_id", "wrong_type"),
            ("city", "missing"),
        ],
        _make_payment_json(amount="12.5"): [("amount", "wrong_type")],
        _make_payment_json(event_time=1.0): [("event_time", "wrong_type")],
        _make_payment_json(event_time=2**63): [("event_time", "wrong_type")],
        _make_payment_json(is_international="true"): [
            ("is_international", "wrong_type")
        ],
        _make_payment_json(device_type="Web"): [("device_type", "bad_value")],
        _make_payment_json(amount=math.nan): malformed,
        _make_payment_json() + " trailing": malformed,
        f"{_make_payment_json()},{_make_payment_json()}": malformed,
        f"[{_make_payment_json()}]": malformed,
        None: malformed,
    }
    actual = event_contract.validate(_create_feed_df(spark, cases)).collect()
    assert {
        row.json_text: [tuple(violation) for violation in row.violations]
        for row in actual
    } == cases


@pytest.mark.parametrize("payload_format", ["avro", "json"])
def test_publish_and_decode_round_trip(spark, lake, payload_format):
    record = payment(merchant_name='Café "É"\n', metadata={"note": "x"})
    feed = _create_feed_df(
        spark,
        [
            json.dumps(record),
            _make_payment_json("metadata"),
            _make_payment_json(amount="1"),
            "not json",
            None,
        ],
    )
    publish(feed, lake.messages, "feed", payload_format)
    publish(feed, lake.messages, "feed", payload_format)

    published = lake.messages.read().withColumn(
        "schema_id", messages.schema_id("msg_value")
    )
    raw = messages.decode(
        published.filter("topic = 'transactions.raw'"), payload_format
    )
    assert set(collect_column(raw, "schema_id")) == {
        messages.SCHEMA_IDS[payload_format]
    }
    decoded = raw.orderBy("msg_offset").select(*schemas.PAYMENT.names).collect()
    assert [row.asDict() for row in decoded] == [record, payment()]

    dlq_rows = (
        published.filter("topic = 'transactions.dlq'").orderBy("msg_offset").collect()
    )
    assert [(row.msg_key, row.msg_value) for row in dlq_rows] == [
        (b"ada", _make_payment_json(amount="1").encode()),
        (None, b"not json"),
        (None, None),
    ]


def test_decode_keeps_last_value_for_duplicate_json_keys(spark):
    payload = '{"amount": 1, "amount": 2, "metadata": {"app": "old", "app": "new"}, "city": "Ulm"}'
    row = messages.decode(
        create_df(spark, schemas.MESSAGE_SCHEMA, [make_message(0, payload.encode())]),
        "json",
    ).first()
    assert (row.amount, row.metadata, row.city) == (2, {"app": "new"}, "Ulm")


def test_validation_classifies_every_row_as_either_valid_or_invalid(spark):
    cases = [
        ({}, ""),
        ({"transaction_id": "", "user_id": "", "amount": 0.001, "event_time": 1}, ""),
        *(
            ({"amount": value}, "amount_positive")
            for value in (None, 0, -5, math.nan, math.inf, 1e16)
        ),
        *(
            ({"event_time": value}, "valid_event_time")
            for value in (None, 0, 253402300800000)
        ),
        ({"user_id": None}, "user_id_not_null"),
        ({"transaction_id": None, "amount": 0}, "amount_positive,tx_id_not_null"),
        ({"currency": None}, "has_currency"),
    ]
    rows = [
        make_ingested_payment(city=str(case_id), **overrides)
        for case_id, (overrides, _) in enumerate(cases)
    ]
    valid, invalid = quality.validate_payments(
        create_df(spark, schemas.RAW_PAYMENT, rows),
        {"has_currency": F.length("currency") == 3},
    )
    assert valid.columns == schemas.RAW_PAYMENT.names
    assert invalid.columns == [*valid.columns, "failed_rules"]
    actual = [(int(row.city), "") for row in valid.collect()]
    actual += [(int(row.city), row.failed_rules) for row in invalid.collect()]
    assert sorted(actual) == [
        (case_id, failed_rules) for case_id, (_, failed_rules) in enumerate(cases)
    ]


def test_dead_letter_preserves_full_record(spark):
    rows = [
        make_ingested_payment(
            amount=amount,
            merchant_name=" \t商店\n",
            city=None,
            kafka_ts=at(microseconds=1),
        )
        for amount in (math.nan, -math.inf, -0.1, None)
    ]
    payments = create_df(spark, schemas.RAW_PAYMENT, rows)
    dlq_df = dead_letters.to_dead_letters(quality.validate_payments(payments).invalid)
    assert_same_rows(
        dead_letters.restore_payments(dlq_df), payments.select(*schemas.PAYMENT.names)
    )
    dlq_row = dlq_df.first()
    assert (dlq_row.msg_key, dlq_row.reason) == ("t1", "amount_positive")
    assert json.loads(dlq_row.msg_value)["kafka_ts"] == "2024-02-01T00:00:00.000001Z"


def test_undecodable_message_is_dead_lettered_with_raw_bytes(spark, lake):
    input_messages = [
        make_message(0, _make_payment_json().encode()),
        make_message(1, b"\xff\x00"),
        make_message(2, None),
    ]
    payments = messages.decode_payments(
        create_df(spark, schemas.MESSAGE_SCHEMA, input_messages), "json"
    )
    ingest_payments(payments, lake.bronze, lake.dead_letters, "load", NOW)
    assert collect_column(lake.bronze.read(), "msg_offset") == [0]
    dlq_rows = lake.dead_letters.read().orderBy("msg_offset").collect()
    assert [(row.reason, row.raw_value) for row in dlq_rows] == [
        ("undecodable", input_messages[1]["msg_value"]),
        ("undecodable", None),
    ]


def test_overlapping_replays_recover_each_dead_letter_once(spark, lake):
    payloads = [
        _make_payment_json(),
        _make_payment_json(),
        _make_payment_json(amount=-7),
        "cut {",
        None,
    ]

    def replay(dlq_payloads, repair=None):
        replay_dead_letters(
            _create_dead_letters_df(spark, dlq_payloads),
            lake.bronze,
            lake.unrecovered_letters,
            NOW,
            repair,
        )

    replay(payloads[:1])
    replay(payloads)
    compaction.compact(lake.bronze)
    replay(payloads)
    assert sorted(collect_column(lake.bronze.read(), "msg_offset")) == [0, 1]
    unrecovered = lake.unrecovered_letters.read().orderBy("msg_offset").collect()
    assert [(row.msg_value, row.outcome) for row in unrecovered] == [
        (payloads[2], "rejected"),
        ("cut {", "unreadable"),
        (None, "unreadable"),
    ]

    def repair(df):
        overrides = {
            "amount": 7.0,
            "user_id": "ada",
            "transaction_id": "t1",
            "event_time": epoch_millis(),
        }
        return df.withColumns({name: F.lit(value) for name, value in overrides.items()})

    replay(payloads, repair)
    assert collect_column(lake.bronze.read().orderBy("msg_offset"), "amount") == [
        25,
        25,
        7,
    ]


def test_payload_with_forged_end_marker_is_malformed(spark):
    markers = ["true", f'"{hashlib.md5(_make_payment_json().encode()).hexdigest()}"']
    # Crafted to look like a single JSON object by closing the parser's wrapper array early.
    forged_payloads = [
        f'{_make_payment_json()},{{"__end_of_text__":{marker}}}] junk'
        for marker in markers
    ]
    counts = event_contract.violation_counts(
        _create_feed_df(spark, [_make_payment_json(), *forged_payloads])
    )
    assert counts.collect() == [("record", "malformed", 2, 1)]


def test_repair_recovers_undecodable_dead_letters_from_raw_bytes(spark, lake):
    # The same offset in two topics, both deliberately in the wrong encoding.
    payload = json.dumps(payment(city="Köln"), ensure_ascii=False).encode("latin-1")
    messages_df = create_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [make_message(1, payload, topic) for topic in ("east", "west")],
    )
    ingest_payments(
        messages.decode_payments(messages_df, "json"),
        lake.bronze,
        lake.dead_letters,
        "load",
        NOW,
    )

    def reparse_as_latin1(df):
        json_text = F.decode(F.substr("raw_value", F.lit(6)), "ISO-8859-1")
        return messages.parse_json_records(
            df.drop("decoded", *schemas.PAYMENT.names), json_text
        )

    dlq_df = lake.dead_letters.read()
    replay_dead_letters(dlq_df, lake.bronze, lake.unrecovered_letters, NOW)
    assert_same_rows(lake.unrecovered_letters.read(), dlq_df)
    replay_dead_letters(
        dlq_df, lake.bronze, lake.unrecovered_letters, NOW, reparse_as_latin1
    )
    recovered = lake.bronze.read().select("topic", "city").collect()
    assert sorted(recovered) == [("east", "Köln"), ("west", "Köln")]
