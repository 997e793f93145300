"""Small input tables covering edge cases: ties, boundary values, nulls and malformed records.

All data is synthetic, including the corrupted messages and JSON payloads.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from riskloom.operators.velocity import FEATURES
from riskloom.schemas import DEVICE_TYPES, PAYMENT
from riskloom.sources.files import INPUT_TABLES
from tests.builders import at, encode_avro_payment, epoch_millis, payment, write_parquet

_USER_IDS = (
    ["pool"] * 12
    + ["", " ada", "ADA", "é", "😀", "\uffff"]
    + [f"u{n}" for n in range(60)]
)
_MERCHANT_IDS = [None, "", "m1", "m1", "M1", "m2", "m3", "unlisted"]
_AMOUNTS = [
    0.004,
    0.005,
    1.005,
    2.675,
    500,
    500.004,
    500.005,
    2000,
    2000.004,
    2000.005,
    3100.5,
]
_EDGE_CASE_AMOUNTS = [
    None,
    0,
    -1,
    math.nan,
    math.inf,
    -math.inf,
    1e16,
    9999999999999998.0,
    1e-300,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    1,
    1706000000,
    253402300799999,
    253402300800000,
    2**63 - 1,
    -(2**63),
]
_NAMES = [
    None,
    "",
    " \t",
    "\tCafé ÖL\r\n",
    "\u3000ЛАВКА ",
    "Shop\xa0",
    'A "B", C\\',
    "a\nb",
]
_PROBABILITIES = [
    0,
    0.1,
    0.3,
    0.4,
    0.5,
    0.7,
    0.70004,
    0.00005,
    0.12345,
    0.12355,
    1e-9,
    1,
]
_LATENCIES = [
    None,
    math.nan,
    math.inf,
    -1,
    0,
    2.675,
    0.125,
    5,
    10,
    99.9,
    100,
    500,
    1000,
    4000,
]
_MALFORMED_JSON = [
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    "{} x",
    "{}{}",
    "{'user_id': 'a'}",
]
_INVALID_VALUES = [
    None,
    7,
    1.5,
    2**63,
    "12",
    "NaN",
    True,
    [],
    {},
    {"a": 1},
    {"a": None},
    "Web",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    generator = _EdgeCaseGenerator(seed)
    for name, schema in INPUT_TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet", schema, getattr(generator, name)()
        )


class _EdgeCaseGenerator(Random):
    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def near_a_limit(self) -> dict:
        """Return a random offset from ``NOW`` that falls on or near a window boundary."""
        return {
            "days": -self.choice(
                [0, 0, 1, 1, 2, 3, 6, 7, 8, 14, 22, 23, 30, 31, 33, 37, 52]
            ),
            "minutes": self.choice([0, 0, 0, -5, -60, 60, 750]),
            "milliseconds": self.choice([0, 0, 1, -1, 999, 1000, -1000]),
        }

    def moment(self) -> datetime:
        return at(**self.near_a_limit(), microseconds=self.mostly(0, [1, -1]))

    def transaction_id(self) -> str:
        return self.mostly(f"t{self.randrange(450)}", ["", "T1", " t1", "again"])

    def payment(self) -> dict:
        return payment(
            transaction_id=self.mostly(self.transaction_id(), [None, "again"]),
            user_id=self.mostly(
                self.choice(_USER_IDS), [None, "pool", f"once{self.random()}"]
            ),
            amount=self.mostly(
                self.choice([*_AMOUNTS, self.randrange(9999) / 100]), _EDGE_CASE_AMOUNTS
            ),
            currency=self.mostly(
                "USD", [None, "", "eur", "EUR ", "chf", "CHF", "US\u200bD"]
            ),
            merchant_id=self.choice(_MERCHANT_IDS),
            merchant_name=self.choice(_NAMES),
            country=self.mostly(
                "DE", [None, "", "de", " DE", "US", "ng", "å", "a\u030a"]
            ),
            device_id=self.mostly(
                f"d{self.randrange(2)}", [None, "", "D1", f"d{self.random()}"]
            ),
            device_type=self.mostly(
                self.choice(DEVICE_TYPES), [None, "", "Web", "kiosk"]
            ),
            event_time=self.mostly(
                epoch_millis(**self.near_a_limit()), _EDGE_CASE_TIMESTAMPS
            ),
            is_international=self.choice([True, False, False, None]),
            metadata=self.choice([None, {}, {"b": "1", "a": "x=;", "B": "é", "": ""}]),
        )

    def json_text(self) -> str | None:
        record = self.payment() | {"channel": self.choice(["app", "App", "", None, 3])}
        if record["amount"] is not None and not math.isfinite(record["amount"]):
            record["amount"] = str(record["amount"])
        field = self.choice(PAYMENT.names)
        match self.randrange(6):
            case 0:
                record[field] = self.choice(_INVALID_VALUES)
            case 1:
                record[field.upper()] = record.pop(field)
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        return self.mostly(
            text, [None, text[:-1], f" {text}\n", f"{text}]", *_MALFORMED_JSON]
        )

    def raw_transactions(self) -> list[dict]:
        rows = [
            self.payment() | {"kafka_ts": self.moment(), "loaded_at": self.moment()}
            for _ in range(600)
        ]
        outlier = payment(user_id="whale", amount=9999999999999998.0, merchant_id="m2")
        return (
            rows
            + rows[:30]
            + [outlier | {"kafka_ts": at(), "loaded_at": at(days=-1)}] * 20
        )

    def merchants(self) -> list[dict]:
        return [
            {
                "merchant_id": merchant_id,
                "merchant_name": name,
                "category": self.choice([None, "", "fuel", " Fuel", "#1"]),
                "risk_tier": self.choice([None, "low", "High"]),
            }
            for merchant_id, name in zip(
                [None, None, "", "m1", "m1", "m2", "m3", "#", " "], _NAMES
            )
        ] + [{}]

    def payment_feed(self) -> list[dict]:
        return [
            {
                "line_id": line - 5,
                "json_text": self.json_text(),
                "received_at": self.moment(),
            }
            for line in range(400)
        ]

    def raw_messages(self) -> list[dict]:
        def make_message_value(topic: str) -> bytes | None:
            if topic == "transactions.json":
                body = (self.json_text() or "").encode()
            else:
                overrides = {
                    name: value
                    for name, value in self.payment().items()
                    if value is not None
                }
                body = encode_avro_payment(
                    payment(**overrides) | {"device_type": self.choice(DEVICE_TYPES)}
                )
            framed = self.mostly(b"\x00\x00\x00\x01\x2d", [b"\xff" * 5]) + body
            return self.mostly(
                framed, [None, b"", framed[:4], framed[:-1], body, framed + b"\xff"]
            )

        topics = self.choices(
            ["transactions.json", "transactions.raw", "other"], [6, 3, 1], k=500
        )
        return [
            {
                "topic": topic,
                "partition_id": offset % 3,
                "msg_offset": offset // 3,
                "msg_value": make_message_value(topic),
                "kafka_ts": self.moment(),
            }
            for offset, topic in enumerate(topics)
        ]

    def dead_letters(self) -> list[dict]:
        payloads = [self.json_text() for _ in range(150)]
        return [
            {
                "partition_id": n % 3,
                "msg_offset": n,
                "msg_value": text,
                "kafka_ts": self.moment(),
            }
            for n, text in enumerate(payloads + payloads[:10])
        ]

    def fraud_labels(self) -> list[dict]:
        return [
            {
                "transaction_id": self.transaction_id(),
                "is_fraud": self.choice([True, False, None]),
                "labelled_at": self.moment(),
            }
            for _ in range(200)
        ]

    def feature_cache(self) -> list[dict]:
        edge_cases = [
            None,
            "12.5",
            "-1e2",
            " 3",
            "3\n",
            "+3",
            "03",
            "NaN",
            "",
            True,
            [1],
            {},
            7,
        ]

        def make_cache_value() -> str:
            features = {
                name: self.mostly(float(self.randrange(9)), edge_cases)
                for name in FEATURES
            }
            return self.mostly(
                json.dumps(features), ["{}", '{"TX_COUNT_30D": 1}', *_MALFORMED_JSON]
            )

        prefixes = ["user_features:"] * 9 + ["userXfeatures:", "User_features:"]
        return [
            {
                "cache_key": self.choice(prefixes) + user_id,
                "cache_value": make_cache_value(),
                "expires_at": self.choice(
                    [None, at(), at(microseconds=1), at(hours=1), at(days=-1)]
                ),
            }
            for user_id in dict.fromkeys(_USER_IDS)
        ]

    def score_requests(self) -> list[dict]:
        return [
            {
                "request_id": request_id,
                "transaction_id": self.mostly(f"r{self.randrange(150)}", [None, ""]),
                "user_id": self.mostly(self.choice(_USER_IDS), [None, "stranger"]),
                "amount": self.mostly(10.0, [None, -1, math.nan]),
                "merchant_id": self.mostly("m1", [None, ""]),
                "is_international": self.mostly(False, [None, True]),
                "received_at": self.choice(
                    [at(), at(hours=1), at(minutes=59), at(days=1)]
                ),
            }
            for request_id in self.sample(range(300), 300)
        ]

    def serving_log(self) -> list[dict]:
        return [
            {
                "call_id": call_id,
                "transaction_id": self.mostly(self.transaction_id(), [None]),
                "user_id": self.mostly(
                    self.choice(_USER_IDS), [None, "whale", "stranger"]
                ),
                "fraud_probability": self.mostly(
                    self.choice([*_PROBABILITIES, self.random()]),
                    [None, math.nan, -0.1, 1.1, -0.0],
                ),
                "model_version": self.mostly(
                    "9", [None, "unknown", " 10 ", "-1.5", "1e3", "7\n", ""]
                ),
                "latency_ms": self.choice(_LATENCIES),
                "feature_source": self.mostly(
                    "cache", [None, "fallback", "fallback", "Cache"]
                ),
                "http_status": self.mostly(200, [422, 499, 500, 503]),
                "predicted_at": self.moment(),
            }
            for call_id in range(700)
        ]

    def model_versions(self) -> list[dict]:
        return [
            {
                "run_id": f"run{version}",
                "model_name": self.choice(["a", "a", "A", "", f"m{version % 9}"]),
                "version_no": version,
                "model_stage": self.choice(
                    ["None", "Staging", "Production", "Archived", "staging"]
                ),
                "auc_roc": self.choice([None, math.nan, 0.9, 0.8999999999999999, 0.95]),
                "created_at": self.moment(),
            }
            for version in range(60)
        ]

    def samples(self, metric_col: str, values: list, **labels: list) -> list[dict]:
        rows = {}
        for _ in range(400):
            sampled_at = at(hours=self.choice([-30, -2, -1])) + timedelta(
                seconds=15
            ) * (self.randrange(-6, 6))
            sample_key = {
                name: self.choice(options) for name, options in labels.items()
            }
            sample_key |= {"sampled_at": sampled_at, "partition_id": self.randrange(3)}
            rows[tuple(sample_key.values())] = sample_key | {
                metric_col: self.choice(values)
            }
        return [*rows.values(), *self.choices(list(rows.values()), k=120)]

    def offset_samples(self) -> list[dict]:
        topics = ["transactions.raw", "transactions.dlq", "Transactions.dlq"]
        return self.samples(
            "current_offset", [None, 0, 0, 1, 50, 51, 2**40], topic=topics
        )

    def lag_samples(self) -> list[dict]:
        lags = [None, -1, 0, 1, 999, 1000, 9999, 10000]
        return self.samples(
            "lag_messages", lags, topic=["a", "A"], consumer_group=["g", ""]
        )
