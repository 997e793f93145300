"""Kafka sources and sinks. Requires the ``spark-sql-kafka-0-10`` package."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.keyed import conform_to_schema
from riskloom.schemas import MESSAGE_SCHEMA

MESSAGES_PER_BATCH = 10_000

_SCHEME = "kafka://"

_KAFKA_COLUMN_MAPPING = {
    "partition": "partition_id",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "kafka_ts",
}


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. If ``name`` is None, each row is routed by its ``topic`` column on write.

    The defaults guard against data loss: a new query starts at the earliest offset and fails if
    messages expire before they are consumed.
    """

    servers: str
    name: str | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = True

    @classmethod
    def from_url(cls, url: str) -> "Topic | None":
        """Parse ``kafka://host:port[,host:port][/topic]``, or return None for any other scheme."""
        if not url.startswith(_SCHEME):
            return None
        servers, _, name = url.removeprefix(_SCHEME).partition("/")
        return cls(servers, name or None)

    def source_options(
        self, messages_per_batch: int = MESSAGES_PER_BATCH
    ) -> dict[str, str]:
        if self.name is None:
            raise ValueError("a topic needs a name to be read")
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(messages_per_batch),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }

    def stream(
        self,
        spark: SparkSession,
        schema: StructType = MESSAGE_SCHEMA,
        messages_per_batch: int = MESSAGES_PER_BATCH,
    ) -> DataFrame:
        options = self.source_options(messages_per_batch)
        return from_kafka_records(
            spark.readStream.load(format="kafka", **options), schema
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Publish rows at least once. Consumers can detect replays by the ``load_id`` header."""
        writer = to_kafka_records(df, load_id, self.name).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()


def from_kafka_records(
    records_df: DataFrame, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Convert Kafka records to ``schema``, parsing values as JSON if it has no ``msg_value``."""
    if "msg_value" in schema.names:
        return conform_to_schema(
            records_df.withColumnsRenamed(_KAFKA_COLUMN_MAPPING), schema
        )
    parsed = F.from_json(F.col("value").cast("string"), schema)
    return records_df.select(parsed.alias("row")).select("row.*")


def to_kafka_records(
    df: DataFrame, load_id: str, topic: str | None = None
) -> DataFrame:
    """Convert rows to Kafka records, serializing as JSON if there is no ``msg_value`` column."""
    if "msg_value" not in df.columns:
        df = df.withColumn(
            "msg_value", F.to_json(F.struct(*df.drop("msg_key").columns))
        )
    header = F.struct(
        F.lit("load_id").alias("key"), F.lit(load_id.encode()).alias("value")
    )
    if topic is None:
        routing_cols = [
            F.col("topic"),
            F.col("partition_id").cast("int").alias("partition"),
        ]
    else:
        routing_cols = [F.lit(topic).alias("topic")]
    return df.select(
        *routing_cols,
        F.col("msg_key").cast("binary").alias("key"),
        _build_value_column(df).alias("value"),
        F.array(header).alias("headers"),
    )


def _build_value_column(df: DataFrame) -> Column:
    """Return the payload as binary, falling back to ``raw_value`` for undecodable dead letters."""
    value_cols = [name for name in ("msg_value", "raw_value") if name in df.columns]
    return F.coalesce(*(F.col(name).cast("binary") for name in value_cols))
