"""Forward opaque messages unchanged to a consumer sink, each ended by a NUL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshape.streaming.sinks import with_trigger

# Ends a message in the sink's files. JSON text can hold line breaks, but never this.
MESSAGE_END = "\u0000"


def read_relayed(spark: SparkSession, sink_path: str) -> DataFrame:
    """The messages of a relay's sink, one row each, as ``value``."""
    return spark.read.option("lineSep", MESSAGE_END).text(sink_path)


def start_relay(
    messages: DataFrame,
    sink_path: str,
    checkpoint: str,
    body: str = "body",
    available_now: bool = True,
    name: str = "event_relay",
) -> StreamingQuery:
    """Write each message's ``body`` to a text sink; nothing is
    parsed, trimmed or re-encoded. The file sink's log and the checkpoint make a
    restart neither lose nor repeat messages."""
    writer = (
        messages.select(F.col(body).alias("value"))
        .writeStream.queryName(name)
        .format("text")
        .outputMode("append")
        .option("lineSep", MESSAGE_END)
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now).start()
