"""Contiguous shards of nearly equal byte size, with built-in functions only."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.prefix_sums import prefix_sums
from riskloom.llm.staging import stored_briefly


def assign_shards(
    docs: DataFrame, shards: int, carry: Mapping[str, Column] | None = None
) -> DataFrame:
    """Give each row ``doc_id``, ``size``, ``shard``, ``slot`` and the columns in ``carry``.

    A document's size is its UTF-8 bytes plus one for a separator, so a null or empty text has size
    1. Documents are laid end to end in the order of their ids, the line is cut into ``shards``
    equal parts, and each document goes where its middle lies. A shard therefore misses the mean
    size by no more than the largest document, and may be empty next to a very large one. ``slot``
    numbers a shard's rows from 0 without gaps.

    Every row gets a slot of its own: null ids come first, and equal ids go by size. An empty table
    gives no rows, and other columns of ``docs`` are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    carried = [column.alias(name) for name, column in (carry or {}).items()]
    sized = docs.select(
        "doc_id", size.alias("size"), F.struct("doc_id", *carried).alias("carried")
    )
    # Range partitioning samples its input first, which should not mean reading the texts twice.
    with stored_briefly(sized, "sizes") as sizes:
        summed = prefix_sums(sizes, ["doc_id", "size"], "size")

    # Decimals keep the product exact for any corpus and any number of shards.
    shard = f"(2 * weight_before + size) * {shards:d}BD div (2 * total_weight)"
    placed = summed.withColumn("shard", F.expr(shard).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = F.col("rows_before") - F.col("first_row")
    return placed.join(F.broadcast(firsts), "shard").select(
        "carried.*", "size", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the texts to new folders ``shard=<n>``, whose files in name order hold them by slot."""
    placed = assign_shards(docs, shards, {"text": F.col("text")})
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)
