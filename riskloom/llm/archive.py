"""A content-addressed archive of WARC records.

``payloads/`` stores deduplicated payloads keyed by SHA-256. ``heads/`` stores the raw header of
every record with its payload's content address. Joining the two restores the original bytes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import stored_briefly, write_table

_HEADS = "record_id string, head binary, address binary"
_PAYLOADS = "address binary, payload binary"


def store_records(records_df: DataFrame, folder: str) -> None:
    """Write rows of ``record_id``, ``head`` and ``payload`` to a new archive.

    Payloads are deduplicated map-side before the shuffle. They are compared by content, not just
    by digest, so a hash collision fails the job. A null payload is stored as empty bytes. Headers
    are written last, so a partially written archive cannot be read.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed_df = records_df.select(
        "record_id",
        "head",
        _address(payload).alias("address"),
        payload.alias("payload"),
    )
    with stored_briefly(hashed_df, "records") as staged_df:
        payloads_df = write_table(
            staged_df.select("address", "payload").distinct(), f"{folder}/payloads"
        )
        if not payloads_df.groupBy("address").count().filter("count > 1").isEmpty():
            raise ValueError("two different payloads have the same SHA-256")
        write_table(staged_df.drop("payload"), f"{folder}/heads")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived records, including duplicates. A missing or corrupt payload fails the job.

    Both sides of the join are plain scans, so Spark can split partitions skewed by a hot payload.
    """
    headers_df = spark.read.schema(_HEADS).parquet(f"{folder}/heads")
    payloads_df = spark.read.schema(_PAYLOADS).parquet(f"{folder}/payloads")
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    verified_payload = F.when(
        _address(F.col("payload")) == F.col("address"), F.col("payload")
    )
    return headers_df.join(payloads_df, "address", "left").select(
        "record_id",
        "head",
        verified_payload.otherwise(integrity_error).alias("payload"),
    )


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))
