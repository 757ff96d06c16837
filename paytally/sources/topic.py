"""The payment topic: live messages in, replayed archive lines out.

Messages have a fixed schema ``(source_partition, seq, ingest_time, value)``:
the topic partition, the offset within it, the arrival time and the text.
Live jobs read a Kafka topic; offline they read the same columns from a
folder of Parquet files, one file per delivery, in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.sources.tables import is_file

MESSAGE_SCHEMA = "source_partition INT, seq BIGINT, ingest_time TIMESTAMP, value STRING"


# Most messages, or delivery files, that one micro-batch takes; a backlog is worked off in several.
MESSAGES_PER_BATCH = 10_000_000
FILES_PER_BATCH = 100


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int = MESSAGES_PER_BATCH, **options: str) -> DataFrame:
    """Stream the topic from Kafka, keeping partition, offset, time and the value as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("maxOffsetsPerTrigger", max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ingest_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream messages from Parquet files: a folder of deliveries, or a single file."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored message log, read as a batch table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def publish(messages: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``value`` (and ``ord`` when present, for files) as keyless messages.

    ``fmt="kafka"`` sends to a topic (``options`` carry the servers and the
    topic); otherwise a folder is written.  Each task writes its rows in the
    order it holds them, so an ordered frame keeps its order within every
    writer.
    """
    if fmt == "kafka":
        writer = messages.select("value").write.format("kafka")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    cols = [c for c in ("ord", "value") if c in messages.columns]
    messages.select(*cols).write.mode("errorifexists").format(fmt).options(**options).save(target)
