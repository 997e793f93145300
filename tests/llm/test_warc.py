import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.llm import archive, warc
from riskloom.llm.queries import archived_pages
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic records with the irregular header spacing and casing that third-party writers use.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type:warcinfo\r\ncontent-length:  4\r\n\r\n\xff\r\n\0\r\n\r\n"
    b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\n\xff\r\n\0\r\n\r\n"
)


def expected_record_metadata(page_id, html, refers_to=None) -> tuple:
    data = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
    return (
        page_id,
        len(data),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_edge_case_pages_round_trip_through_archive_and_warc_files(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nPage-ID: 5\r\n\r\n"
    long_text = generate_text("long", 700_000)
    rows = [
        (1, "http://a.example/\r\nPage-ID: 9", warc_like_text),
        (2, None, warc_like_text),
        (-3, "", warc_like_text),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (5, "u", ""),
        (6, "u", long_text),
        (None, "u", warc_like_text),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        expected_record_metadata(i, html, {1: 2, -3: 2, 4: 5}.get(i))
        for i, _, html in rows
    ]
    actual = map(tuple, archived_pages(spark, str(tmp_path)).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_small_payloads_do_not_produce_revisit_records(spark):
    pages_df = spark.createDataFrame(
        [(i, "u", "ab"[: 1 + i // 2]) for i in range(4)], PAGE_SCHEMA
    )
    metadata_df = warc.describe_pages(
        warc.build_page_records(pages_df, min_revisit_bytes=2)
    )
    assert [row.refers_to for row in sorted(metadata_df.collect())] == [
        None,
        None,
        3,
        None,
    ]


def test_third_party_records_round_trip_exactly_with_deduplicated_payload(
    spark, tmp_path
):
    (tmp_path / "in.warc").write_bytes(THIRD_PARTY_WARC)
    files_df = spark.createDataFrame([(f"{tmp_path}/in.warc",)], "path string")
    archive_dir = str(tmp_path)
    archive.store_records(warc.read_warc(files_df), archive_dir)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 1

    index = warc.write_warc(
        archive.restore_records(spark, archive_dir), f"{archive_dir}/out"
    ).collect()
    gzip_members = (
        Path(row.path).read_bytes()[row.offset : row.offset + row.length]
        for row in index
    )
    assert (
        b"".join(sorted(map(gzip.decompress, gzip_members), reverse=True))
        == THIRD_PARTY_WARC
    )


def test_detects_corrupt_payload_and_digest_collision(spark, tmp_path, monkeypatch):
    records_df = warc.build_page_records(
        spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], PAGE_SCHEMA)
    )
    archive.store_records(records_df, f"{tmp_path}/good")
    headers_df, payloads_df = (
        spark.read.parquet(f"{tmp_path}/good/{n}") for n in ("heads", "payloads")
    )
    headers_df.write.parquet(f"{tmp_path}/bad/heads")
    payloads_df.withColumn("payload", F.lit(b"a")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.restore_records(spark, f"{tmp_path}/bad").collect()

    monkeypatch.setattr(archive, "_address", lambda payload: F.lit(b"same"))
    with pytest.raises(ValueError, match="same SHA-256"):
        archive.store_records(records_df, f"{tmp_path}/colliding")


@pytest.mark.parametrize("length", [3, 30, 50, len(THIRD_PARTY_WARC) - 1])
def test_truncated_file_raises(length):
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(THIRD_PARTY_WARC[:length])))
