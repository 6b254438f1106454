"""Topic sources and sinks.

On a cluster a topic is read with Spark's Kafka connector
(:func:`kafka_stream`); messages a topic no longer retains are tolerated
(``failOnDataLoss=false``).  Offline, a recorded topic table with the same
seven columns plays the topic (:func:`recorded_stream`).  Starting positions
follow Kafka: ``earliest`` reads everything the topic holds, ``latest`` only
what arrives after the stream first starts.  For a recorded table the end of
each partition at first start is stored next to the checkpoint, so a restart
keeps the same starting point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.hashing import record_id
from ledgerline.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, RAW_COLUMNS
from ledgerline.sources import fs
from ledgerline.sources.tables import read_stream

DEFAULT_STARTING_OFFSETS = "latest"


def kafka_options(
    bootstrap_servers: str,
    security_protocol: str | None = None,
    sasl_mechanism: str | None = None,
    sasl_jaas_config: str | None = None,
    **extra: str,
) -> dict[str, str]:
    """Connection options for the Kafka connector; credentials come from the caller."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        opts["kafka.sasl.mechanism"] = sasl_mechanism
    if sasl_jaas_config:
        opts["kafka.sasl.jaas.config"] = sasl_jaas_config
    opts.update(extra)
    return opts


def kafka_stream(spark: SparkSession, topic: str, options: dict[str, str], starting_offsets: str | None = None) -> DataFrame:
    """Stream one Kafka topic as its seven message columns."""
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets or DEFAULT_STARTING_OFFSETS)
        .option("failOnDataLoss", "false")
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def kafka_batch(spark: SparkSession, topic: str, options: dict[str, str]) -> DataFrame:
    """Everything a Kafka topic still retains, read once."""
    return (
        spark.read.format("kafka")
        .options(**options)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def _start_positions_path(state_dir: str, topic: str) -> str:
    return f"{state_dir.rstrip('/')}/start_positions/topic={topic}"


def recorded_stream(
    spark: SparkSession,
    recorded_path: str,
    topic: str,
    starting_offsets: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream one topic out of a recorded topic table (seven message columns)."""
    start = starting_offsets or DEFAULT_STARTING_OFFSETS
    stream = read_stream(spark, recorded_path, MESSAGE_SCHEMA, max_files_per_trigger).where(F.col("topic") == topic)
    if start == "earliest":
        return stream.select(*MESSAGE_COLUMNS)
    if start != "latest":
        raise ValueError(f"unsupported starting position for a recorded topic: {start!r}")
    if state_dir is None:
        raise ValueError("a 'latest' start needs a state folder to remember the starting point")
    ends_path = _start_positions_path(state_dir, topic)
    if not fs.has_success_marker(spark, ends_path):
        (
            spark.read.parquet(recorded_path)
            .where(F.col("topic") == topic)
            .groupBy("partition")
            .agg(F.max("offset").alias("_start_after"))
            .write.mode("overwrite")
            .parquet(ends_path)
        )
    # One row per topic partition: bounded by the topic's partition count.
    ends = F.broadcast(spark.read.parquet(ends_path))
    return (
        stream.join(ends, "partition", "left")
        .where(F.col("_start_after").isNull() | (F.col("offset") > F.col("_start_after")))
        .select(*MESSAGE_COLUMNS)
    )


def recorded_batch(spark: SparkSession, recorded_path: str, topic: str) -> DataFrame:
    """Everything a recorded topic holds for ``topic``, read once."""
    return spark.read.parquet(recorded_path).where(F.col("topic") == topic).select(*MESSAGE_COLUMNS)


def to_raw(messages: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Raw-table rows from messages: record id first, value as text, ingest time last.

    Bytes that aren't UTF-8 show as U+FFFD in the text.

    ``ingest_time`` defaults to ``current_timestamp()``, which a streaming
    micro-batch evaluates once per batch.
    """
    return messages.select(
        record_id().alias("recordId"),
        *MESSAGE_COLUMNS,
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_str"),
        (ingest_time if ingest_time is not None else F.current_timestamp()).alias("ingestTime"),
    ).select(*RAW_COLUMNS)


def publish(messages: DataFrame, kafka: dict[str, str] | None = None, folder: str | None = None) -> None:
    """Write messages (``key``, ``value``, ``topic``) to Kafka, or to a folder offline.

    The offline folder has the seven topic columns; the position columns,
    which a broker would assign, are left NULL.
    """
    if kafka is not None:
        messages.select("key", "value", "topic").write.format("kafka").options(**kafka).save()
        return
    if folder is None:
        raise ValueError("publish needs Kafka options or a folder")
    messages.select(
        "key",
        "value",
        "topic",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
    ).write.mode("append").parquet(folder)
