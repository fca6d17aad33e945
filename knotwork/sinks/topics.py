"""Kafka sink. Publishing requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kafka producer settings. Batch and buffer sizes are in bytes; linger is the wait in ms for a batch to fill.
PRODUCER_OPTIONS = {
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka brokers and the topic for each output. Publishing is disabled if no brokers are set."""

    brokers: str | None = None
    properties: str = "properties"
    relationships: str = "relationships"
    items: str = "items"
    relationship_changes: str = "relationship_changes"

    def __post_init__(self) -> None:
        outputs_without_topic = [
            output for output, topic in vars(self).items() if not topic
        ]
        if self.brokers and outputs_without_topic:
            raise ValueError(
                f"brokers are set, but there is no topic for: {', '.join(outputs_without_topic)}"
            )

    def messages(self, output: str, records: DataFrame) -> DataFrame:
        """Convert each `record` to a Kafka message with `topic`, a null `key` and `value`."""
        topic = F.lit(getattr(self, output)).alias("topic")
        return records.select(
            topic,
            F.lit(None).cast("string").alias("key"),
            F.col("record").alias("value"),
        )

    def publish(self, output: str, records: DataFrame) -> None:
        """Publish the records and block until all are acknowledged. Task retries can produce duplicates."""
        if self.brokers:
            options = PRODUCER_OPTIONS | {"kafka.bootstrap.servers": self.brokers}
            self.messages(output, records).write.save(
                format="kafka", mode="append", **options
            )


NO_BROKERS = KafkaTopics()
