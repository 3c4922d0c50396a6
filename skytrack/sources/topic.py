"""The flight message topic.

Messages have the envelope of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). A
topic is either a Kafka topic or a folder of Parquet files with that
envelope (a landed dump or a file topic); both are read as a stream with
:func:`read_stream` and written with :func:`publish`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack import schemas
from skytrack.functions.messages import encode_record


BATCH_BYTES = 1 << 30  # of files in one micro-batch, unless a cap is given
WRITTEN, FILE = "_written", "_file"  # columns that tell the landed batches of a trigger apart, in their order
LANES = 8  # shares of a landed topic that queries read side by side


@dataclass
class TopicSource:
    """Where a stream reads the topic from.

    ``kafka`` holds Kafka options (``kafka.bootstrap.servers``,
    ``subscribe``...); otherwise ``path`` is a folder of envelope Parquet
    files and ``glob`` optionally selects files in it.
    """

    path: str | None = None
    glob: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def read_stream(spark: SparkSession, source: TopicSource, max_per_batch: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest offset.

    ``max_per_batch`` caps a micro-batch: in messages for Kafka, in files for
    a file topic (whose files are written with at most that many messages,
    see :func:`land`). Without it, files make batches of ``BATCH_BYTES``, so
    a backlog is never taken as one batch.
    """
    if source.is_kafka:
        reader = spark.readStream.format("kafka").options(**source.kafka).option("startingOffsets", "earliest")
        if max_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_batch))
        return reader.load()
    reader = spark.readStream.schema(schemas.MESSAGE_ENVELOPE)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if max_per_batch:
        reader = reader.option("maxFilesPerTrigger", "1")
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source.path)


def read_landed_batches(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A file topic as a stream that takes many batches in one trigger.

    Each file that :func:`land` wrote is one batch. The columns ``_written`` and
    ``_file`` tell them apart and sort them as a stream with one file a trigger
    takes them, so work per batch needs no trigger of its own.
    """
    meta = F.col("_metadata")
    return read_stream(spark, source).select(
        "*", meta["file_modification_time"].alias(WRITTEN), meta["file_path"].alias(FILE))


def envelope(
    records: DataFrame,
    topic: str,
    partitions: int,
    offset: Column,
    timestamp: Column,
) -> DataFrame:
    """Flight records (canonical columns) as topic messages.

    The key is the flight id, so every message of a flight goes to the same
    partition; the value is the record as UTF-8 JSON with wire names and
    null fields written out.
    """
    wire = [F.col(canonical).alias(wire_name) for wire_name, canonical in schemas.WIRE_TO_CANONICAL.items()]
    return records.select(
        F.encode(F.col("flight_id"), "UTF-8").alias("key"),
        encode_record(wire).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("flight_id"), F.lit(partitions)).cast("int").alias("partition"),
        offset.cast("bigint").alias("offset"),
        timestamp.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, source: TopicSource, max_per_file: int | None = None) -> None:
    """Send envelope rows to the topic: Kafka, which places
    messages by their key, or appended Parquet files of at most ``max_per_file`` messages."""
    if source.is_kafka:
        opts = {k: v for k, v in source.kafka.items() if k.startswith("kafka.")}
        messages.select("key", "value", "topic").write.format("kafka").options(**opts).save()
        return
    writer = messages.select(*schemas.MESSAGE_ENVELOPE.fieldNames()).write.mode("append")
    if max_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_per_file))
    writer.parquet(source.path)


def land(messages: DataFrame, folder: str, max_per_file: int) -> TopicSource:
    """Copy landed messages into a file topic whose files hold at most
    ``max_per_file`` messages, in offset order within each partition, so a
    stream over it can be capped per micro-batch."""
    # Range partitioning splits a busy topic partition over several tasks
    # while keeping offsets in order inside every file.
    ordered = messages.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    publish(ordered, TopicSource(path=folder), max_per_file)
    return TopicSource(path=folder)


def land_lanes(messages: DataFrame, folder: str, max_per_file: int, lanes: int = LANES) -> list[TopicSource]:
    """As :func:`land`, with the topic's partitions dealt out to up to ``lanes``
    file topics. Queries can read them side by side, as the consumers of a group
    share the partitions of a topic, so a small cap per micro-batch doesn't make
    one long row of batches."""
    dealt = messages.withColumn("lane", F.pmod("partition", F.lit(lanes)))
    ordered = dealt.repartitionByRange("lane", "partition", "offset").sortWithinPartitions("lane", "partition", "offset")
    ordered.write.partitionBy("lane").option("maxRecordsPerFile", str(max_per_file)).parquet(folder)
    found = sorted(row["lane"] for row in dealt.select("lane").distinct().collect())
    return [TopicSource(path=f"{folder}/lane={lane}") for lane in found]
