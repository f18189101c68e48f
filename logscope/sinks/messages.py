"""Publishing JSON request messages: to a Kafka topic, or offline to a folder of
newline-delimited messages with the same ``value`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.sinks.tables import write_batch


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send ``topic, key, value`` rows to the broker (at least once)."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def publish_to_folder(messages: DataFrame, folder: str, batch_id: int) -> None:
    """Land one batch of messages under ``folder``; a rerun replaces the batch."""
    write_batch(messages.select("topic", "key", "value"), folder, batch_id, ["topic"])


def read_message_folder(spark, folder: str) -> DataFrame:
    """Messages landed by :func:`publish_to_folder`."""
    return (spark.read.schema("key string, value string, batch_id long, topic string")
            .parquet(folder).select("topic", "key", "value"))


def write_bulk_text(lines: DataFrame, folder: str) -> None:
    """Write bulk-index lines as newline-delimited text files.

    The two lines of a document come from one input row and stay adjacent.
    """
    lines.select(F.col("value")).write.mode("overwrite").text(folder)
