"""Topics: a Kafka topic, or a Parquet folder of records with the same columns.

A folder topic stores what Spark's Kafka source yields (key and value as bytes,
topic, partition, offset, timestamp, timestampType), so a job reads either kind with
the same code. Folder topics are what runs without a broker, and what the tests use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.schemas import TOPIC_RECORD_SCHEMA
from millrace.session import prepare_session, stream_path
from millrace.sources import lake
from millrace.sources.lake import guard_checkpoint


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    name: the topic name ("mfg.public.machine_events").
    folder: a Parquet folder of topic records; when None, ``kafka`` options are used.
    glob: optional file-name filter inside the folder (e.g. "raw_changes.parquet").
    kafka: Kafka client options, e.g. {"kafka.bootstrap.servers": "host:9092"}.
    partitions: partitions of the topic, used to place keyed messages in a folder topic.
    min_partitions: split Kafka's partitions by offset range into at least this many Spark
        partitions, without a shuffle. A folder topic is read by its files' own splits.
    """

    name: str
    folder: str | None = None
    glob: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)
    partitions: int = 8
    min_partitions: int | None = None


def read_stream(spark: SparkSession, topic: Topic, starting: str = "latest",
                max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of records.

    ``starting`` applies to Kafka only and only on a query's first start; afterwards
    the checkpoint's offsets decide. A folder topic is read from its first file.
    """
    prepare_session(spark)
    if topic.folder is not None:
        # Sub-folders name published batches; they are no column of the records.
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
        if topic.glob:
            reader = reader.option("pathGlobFilter", topic.glob)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.parquet(stream_path(spark, topic.folder))
    reader = spark.readStream.format("kafka").options(**topic.kafka)
    reader = reader.option("subscribe", topic.name).option("startingOffsets", starting)
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    if topic.min_partitions:
        reader = reader.option("minPartitions", topic.min_partitions)
    return reader.load()


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """All retained records of a topic as a table."""
    prepare_session(spark)
    if topic.folder is not None:
        reader = spark.read.schema(TOPIC_RECORD_SCHEMA)
        if topic.glob:
            reader = reader.option("pathGlobFilter", topic.glob)
        return reader.parquet(topic.folder).select(*TOPIC_RECORD_SCHEMA.fieldNames())
    return (
        spark.read.format("kafka").options(**topic.kafka).option("subscribe", topic.name)
        .option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
    )


def as_records(messages: DataFrame, topic: Topic, timestamp: str | None = None) -> DataFrame:
    """Shape (key, value) text messages as topic records.

    A keyed message goes to partition hash(key) mod partitions, so equal keys always
    share a partition; unkeyed messages are spread by their value.
    """
    key, value = F.col("key"), F.col("value")
    part = F.when(key.isNotNull(), F.pmod(F.hash(key), F.lit(topic.partitions))).otherwise(
        F.pmod(F.hash(value), F.lit(topic.partitions))
    )
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return messages.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        part.cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_stream(messages: DataFrame, topic: Topic, checkpoint: str,
                 timestamp: str | None = None) -> DataStreamWriter:
    """Append (key, value) messages to a topic, at least once (exactly once for folders)."""
    if topic.folder is not None:
        guard_checkpoint(messages.sparkSession, topic.folder, checkpoint)
        return (
            as_records(messages, topic, timestamp).writeStream.format("parquet")
            .option("path", topic.folder).option("checkpointLocation", checkpoint).outputMode("append")
        )
    return (
        messages.select(F.col("key"), F.col("value")).writeStream.format("kafka").options(**topic.kafka)
        .option("topic", topic.name).option("checkpointLocation", checkpoint).outputMode("append")
    )


def publish_once(messages: DataFrame, topic: Topic, part: str, timestamp: str | None = None) -> bool:
    """Append a batch of (key, value) messages under a name that tells a retry from a new one.

    A folder topic takes each name once, whole. Kafka has no such names: a retry sends its
    messages again, and consumers drop copies by key and log position.
    """
    if topic.folder is not None:
        return lake.publish_once(as_records(messages, topic, timestamp), topic.folder, part)
    append_batch(messages, topic)
    return True


def append_batch(messages: DataFrame, topic: Topic, timestamp: str | None = None) -> None:
    """Append a batch of (key, value) messages to a topic."""
    if topic.folder is not None:
        as_records(messages, topic, timestamp).write.mode("append").parquet(topic.folder)
    else:
        messages.select("key", "value").write.format("kafka").options(**topic.kafka).option(
            "topic", topic.name
        ).save()
