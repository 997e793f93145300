"""Test data builders. All payments, people and merchants are synthetic."""

import json
import os
import struct
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.operators.quality import as_bronze
from riskloom.operators.silver import stage
from riskloom.operators.velocity import FEATURES

NOW = datetime(2024, 2, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a UTC timestamp relative to ``NOW``."""
    return NOW + timedelta(**offset)


def naive_timestamp(**offset: float) -> datetime:
    """Return a naive UTC timestamp relative to ``NOW``, as used in record comparisons."""
    return at(**offset).replace(tzinfo=None)


def epoch_millis(**offset: float) -> int:
    return int(NOW.timestamp()) * 1000 + timedelta(**offset) // timedelta(
        milliseconds=1
    )


def payment(**overrides) -> dict:
    return {
        "transaction_id": "t1",
        "user_id": "ada",
        "amount": 25.0,
        "currency": "EUR",
        "merchant_id": "m1",
        "merchant_name": "Corner Shop",
        "country": "DE",
        "city": "Ulm",
        "device_id": "d1",
        "device_type": "web",
        "event_time": epoch_millis(hours=-1),
        "is_international": False,
        "metadata": {},
    } | overrides


def make_ingested_payment(**overrides) -> dict:
    return payment(
        **({"kafka_ts": at(minutes=-2), "loaded_at": at(minutes=-1)} | overrides)
    )


def make_serving_call(**overrides) -> dict:
    return {
        "call_id": 1,
        "transaction_id": "t1",
        "user_id": "ada",
        "fraud_probability": 0.2,
        "model_version": "3",
        "latency_ms": 4.0,
        "feature_source": "cache",
        "http_status": 200,
        "predicted_at": at(hours=-1),
    } | overrides


def make_score_request(request_id: int, **overrides) -> dict:
    return {
        "request_id": request_id,
        "transaction_id": f"t{request_id}",
        "user_id": "ada",
        "amount": 10.0,
        "merchant_id": "m1",
        "is_international": False,
        "received_at": at(minutes=request_id),
    } | overrides


def make_feature_entry(
    user_id: str, expires_at: datetime | None = None, **features
) -> dict:
    value = json.dumps(dict.fromkeys(FEATURES, 1.0) | features)
    return {
        "cache_key": f"user_features:{user_id}",
        "cache_value": value,
        "expires_at": expires_at,
    }


def make_message(
    offset: int, payload: bytes | None, topic: str = "transactions.json"
) -> dict:
    return {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": offset,
        "msg_value": None if payload is None else b"\x00\x00\x00\x01\x2d" + payload,
        "kafka_ts": at(minutes=-2),
    }


def encode_avro_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode_avro_string(value: str) -> bytes:
    return encode_avro_long(len(value.encode())) + value.encode()


def encode_avro_payment(record: dict, **raw_fields: bytes) -> bytes:
    """Encode a payment as Avro binary, overriding individual fields' bytes with ``raw_fields``."""
    pairs = b"".join(
        encode_avro_string(key) + encode_avro_string(value)
        for key, value in record["metadata"].items()
    )
    encoded_fields = {
        "amount": struct.pack("<d", record["amount"]),
        "device_type": encode_avro_long(
            schemas.DEVICE_TYPES.index(record["device_type"])
        ),
        "event_time": encode_avro_long(record["event_time"]),
        "is_international": bytes([record["is_international"]]),
        "metadata": (
            encode_avro_long(len(record["metadata"])) + pairs if pairs else b""
        )
        + b"\x00",
    } | raw_fields
    return b"".join(
        encoded_fields.get(name) or encode_avro_string(record[name])
        for name in schemas.PAYMENT.names
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def bronze(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a bronze DataFrame with one row per dict of overrides to the default payment."""
    return as_bronze(
        create_df(
            spark,
            schemas.RAW_PAYMENT,
            [make_ingested_payment(**fields) for fields in overrides],
        )
    )


def staged(spark: SparkSession, *overrides: dict) -> DataFrame:
    return stage(bronze(spark, *overrides))


def features(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one user (u0, u1, ...) per dict of overrides to the low-risk default features."""
    defaults = dict(zip(FEATURES, (10, 50, 5, 80, 1, 1, 0, 0)))
    schema = "user_id string, " + ", ".join(f"{name} double" for name in FEATURES)
    rows = [
        {"user_id": f"u{i}", **defaults, **fields} for i, fields in enumerate(overrides)
    ]
    return create_df(spark, schema, rows)


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.select(column).collect()]


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> None:
    pq.write_table(_to_arrow_table(schema, rows), path)


def append_input_file(input_dir: Path, schema: StructType, rows: list[dict]) -> None:
    """Add a Parquet file that a stream over ``input_dir`` will read after the existing files."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    path = input_dir / f"{file_index}.parquet"
    write_parquet(path, schema, rows)
    os.utime(path, (time.time() + file_index,) * 2)


def simulate_interrupted_write(directory: str) -> None:
    """Remove the latest write's ``_SUCCESS`` marker, leaving its data files in place."""
    marker = max(
        Path(directory).rglob("_SUCCESS"), key=lambda marker: marker.stat().st_mtime_ns
    )
    (marker.rmdir if marker.is_dir() else marker.unlink)()


def corrupt_files(directory: str, pattern: str = "part-*") -> None:
    """Corrupt data files to verify that a job either skips or tolerates them."""
    paths = list(Path(directory).rglob(pattern))
    assert paths
    for path in paths:
        path.write_text("deliberately unreadable")


def _to_arrow_table(schema: StructType, rows: list[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
