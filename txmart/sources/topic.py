"""Streaming sources for the transactions topic, all using the `schemas.MESSAGE` schema."""

from pyspark.sql import DataFrame, SparkSession

from txmart.files import literal_path
from txmart.functions import alias_columns
from txmart.functions.times import as_utc_time
from txmart.schemas import MESSAGE

# Sort columns that define message arrival order.
MESSAGE_ORDER = ("received_at", "topic_partition", "topic_offset")
MESSAGES_PER_BATCH = 10_000_000


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        *alias_columns(
            topic_partition="bigint(partition)",
            topic_offset="offset",
            received_at=as_utc_time("timestamp"),
            message_key="string(key)",
            payload="string(value)",
        )
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "transactions",
    **options: str,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires Spark's Kafka connector.

    Micro-batches are capped at `MESSAGES_PER_BATCH`. Any excess is deferred to later batches, never dropped.
    """
    default_options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
    }
    kafka_options = (
        {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
        | default_options
        | options
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def read_log_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder or its subfolders."""
    return (
        spark.readStream.schema(MESSAGE)
        .options(recursiveFileLookup=True, **options)
        .parquet(literal_path(folder))
    )
