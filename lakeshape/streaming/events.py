"""JSON messages from a live stream into a typed event table.

The source's format and options are parameters: the same job reads Kafka, files or any other stream that
has the message as text or bytes. Each micro-batch becomes a partition of the event table under its batch id, and the
checkpoint says which messages a batch holds. A batch that runs again after a stop replaces what its first
attempt left, so no event is lost or stored twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.streaming.sinks import BATCH_COLUMN, with_trigger, write_batch

ORDER_EVENTS_TABLE = "order_events"
ORDER_EVENT_FIELDS = "operation string, order_id int, customer string, amount double, status string, eventTime timestamp"


def read_messages(
    spark: SparkSession, source_format: str, options: Mapping[str, str], schema: str | None = None, message: str = "value"
) -> DataFrame:
    """The stream's messages as text, one row each, in column ``message``.

    ``schema`` is for file formats that need one; ``message`` names the source's column that holds the text or bytes."""
    reader = spark.readStream.format(source_format).options(**options)
    return (reader.schema(schema) if schema else reader).load().select(F.col(message).cast("string").alias("message"))


def typed_events(messages: DataFrame, fields: str) -> DataFrame:
    """One row per message with ``fields`` (names and types) read from its JSON object. A field
    that is absent or of another type is NULL, and so are all fields of a text that is no object."""
    columns = [field.split()[0] for field in fields.split(", ")]
    return messages.select(F.from_json("message", fields).alias("event")).select(*[F.col(f"event.{c}").alias(c) for c in columns])


def start_event_store(
    messages: DataFrame,
    lh: Lakehouse,
    checkpoint: str,
    table: str = ORDER_EVENTS_TABLE,
    fields: str = ORDER_EVENT_FIELDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the events of ``messages`` to ``table``, which is created if absent."""
    lh.create_if_absent(table, f"{fields}, {BATCH_COLUMN} bigint", partitioned_by=BATCH_COLUMN)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(typed_events(batch, fields), lh, table, batch_id)

    writer = messages.writeStream.queryName(table).option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now).start()
