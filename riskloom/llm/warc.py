"""Build, read and write WARC 1.1 records and files.

A record is a row of ``record_id``, ``head`` and ``payload``. ``head`` holds every byte before the
payload: the WARC header and, for an HTTP message, the HTTP header. Concatenating ``head``,
``payload`` and two CRLFs reproduces the serialized record exactly.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.staging import shuffle_partitions, stored, write_table
from riskloom.llm.task_files import resolve_filesystem

_RECORD_END = b"\r\n\r\n"
_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("head", pa.binary()), ("payload", pa.binary())]
)


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``, with the id in ``Page-ID``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response record, and the others become revisit records that reference it and have no payload.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. CR and LF in URLs are
    percent-encoded. Duplicate rows produce duplicate records, rows with a null id are always
    responses, and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    captures = pages.select(
        "page_id",
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    responses = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = F.col("page_id") < F.col("response.page_id")
    record_id = _record_id("page_id", "url", "content")
    record_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": _record_id("response.page_id", "response.url", "content"),
        "WARC-Refers-To-Target-URI": F.col("response.url"),
        "WARC-Refers-To-Date": F.lit(captured_at),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.length(record_payload),
    }
    # Spark splits a skewed join only if neither side is an aggregate on the join key.
    return captures.join(stored(responses, "responses"), "content", "left").select(
        record_id.alias("record_id"),
        F.concat(_build_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head"),
        record_payload.alias("payload"),
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are computed from the payload, using the referenced response for revisit
    records. The job fails if the digest does not match the one in the record's header.
    """
    parsed = records.select(
        "record_id",
        header_field("Page-ID").cast("long").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Payload-Digest").alias("declared"),
        F.coalesce(header_field("WARC-Refers-To"), "record_id").alias("holder"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("digest"),
    )
    parsed = stored(parsed, "record-summaries")
    metadata = F.struct("page_id", "payload_bytes", "digest")
    payload_lookup = parsed.select(
        F.col("record_id").alias("holder"), metadata.alias("held")
    ).distinct()
    digest_matches = F.col("declared") == F.concat(F.lit("sha1:"), "held.digest")
    error = F.raise_error(
        F.concat(F.lit("missing or damaged payload of "), "record_id")
    )
    return parsed.join(payload_lookup, "holder", "left").select(
        "page_id",
        "held.payload_bytes",
        F.when(digest_matches, F.col("held.digest"))
        .otherwise(error)
        .alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("held.page_id")).alias(
            "refers_to"
        ),
    )


def header_field(name: str) -> Column:
    """Extract a WARC header field from the ``head`` column, or null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), F.lit("")
    )


def payload_digest(payload: Column) -> Column:
    """Compute the Base32-encoded SHA-1 digest used in WARC headers."""

    def sha1_base32(payloads: pa.Array) -> pa.Array:
        raw_digests = (hashlib.sha1(value.as_py()).digest() for value in payloads)
        return pa.array(
            [base64.b32encode(digest) for digest in raw_digests], pa.string()
        )

    return F.arrow_udf(sha1_base32, "string")(payload)


def write_warc(records: DataFrame, output_dir: str) -> DataFrame:
    """Write one ``.warc.gz`` file per partition to a new directory, one gzip member per record.

    Returns the index (``record_id``, ``path``, ``offset`` and ``length``), which is also written to
    ``<output_dir>/index``. Each task attempt writes a uniquely named file, and only indexed files
    belong to the archive, so executor loss cannot drop or duplicate records.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        uri = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
        filesystem, path = resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in chain([first_batch], batches):
                entries = []
                for record_id, head, payload in zip(*batch.columns):
                    member = gzip.compress(
                        head.as_py() + payload.as_py() + _RECORD_END, 4, mtime=0
                    )
                    location = {
                        "path": uri,
                        "offset": file.tell(),
                        "length": file.write(member),
                    }
                    entries.append({"record_id": record_id.as_py() or "", **location})
                yield pa.RecordBatch.from_pylist(entries)

    index = records.select(*_RECORD_SCHEMA.names).mapInArrow(
        write_partition, "record_id string, path string, offset long, length long"
    )
    return write_table(index, f"{output_dir}/index")


def read_warc(files: DataFrame) -> DataFrame:
    """Read records from the plain or gzipped WARC files listed in the ``path`` column.

    Files are streamed, so they can be any size. A truncated or malformed file fails the job.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(uri)
            with filesystem.open_input_stream(path) as file:
                yield from _batch_records(
                    parse_records(io.BufferedReader(file, 1 << 20))
                )

    paths = (
        files.select("path")
        .distinct()
        .repartition(shuffle_partitions(files.sparkSession))
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse an uncompressed WARC stream into records, preserving headers byte for byte."""
    while header := stream.readline():
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        pairs = re.findall(rb"\r\n([^:\s]+):[ \t]*([^\r]*)", header)
        fields = {name.lower(): value for name, value in pairs}
        length = fields.get(b"content-length", b"").strip()
        if not header.startswith(b"WARC/") or not length.isdigit():
            raise ValueError(f"not the header of a WARC record: {header[:80]!r}")
        block = stream.read(int(length))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"a WARC record does not end where it says: {header[:200]!r}"
            )
        is_http = (
            fields.get(b"content-type", b"").lower().startswith(b"application/http")
        )
        http_header, separator, payload = (
            block.partition(_RECORD_END) if is_http else (b"", b"", block)
        )
        record_id = fields.get(b"warc-record-id", b"").decode(errors="replace")
        yield {
            "record_id": record_id,
            "head": header + http_header + separator,
            "payload": payload,
        }


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += len(record["head"]) + len(record["payload"])
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(*key_columns: str) -> Column:
    """Build a deterministic name-based UUID so that reruns write identical records."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    digest = F.md5(F.concat_ws(" ", *key_columns))
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
