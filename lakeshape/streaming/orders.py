"""The orders change feed read as a stream: JSON events and late-started readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakeshape.plans.orders.jobs import CHANGES_TABLE, FEED_COLUMNS, ORDERS, read_recorded_table
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.streaming.sinks import with_trigger

# Change types that become events.
EVENT_TYPES = ["insert", "update_postimage", "delete"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("customer", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("_change_type", T.StringType()),
        T.StructField("_commit_timestamp", T.TimestampType()),
        T.StructField("_commit_version", T.LongType()),
    ]
)


def read_feed_stream(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    """The change table as a stream; new version folders become new micro-batches."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(lh.path(CHANGES_TABLE)).select(*FEED_COLUMNS)


def utc_text(ts: Column, session_zone: str) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC whatever the session zone."""
    wall = F.convert_timezone(F.lit(session_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def change_payloads(changes: DataFrame, session_zone: str) -> DataFrame:
    """One JSON ``payload`` per insert, post-update image and delete; NULL fields
    are left out of the object. Works on batch and streaming frames."""
    kept = changes.filter(F.col("_change_type").isin(EVENT_TYPES))
    event = F.struct(
        F.col("_change_type").alias("operation"),
        *[F.col(c) for c in ORDERS.columns],
        utc_text(F.col("_commit_timestamp"), session_zone).alias("eventTime"),
    )
    return kept.select(F.to_json(event, {"ignoreNullFields": "true"}).alias("payload"))


def start_change_events(
    spark: SparkSession, lh: Lakehouse, sink_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream the change table from its first version into a text sink of JSON
    events, one per line; the checkpoint makes a restart lose and repeat nothing."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    writer = (
        change_payloads(read_feed_stream(spark, lh), zone)
        .writeStream.queryName("order_change_events")
        .format("text")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now).start()


def read_events(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.text(sink_path).select(F.col("value").alias("payload"))


def start_late_change_stream(
    spark: SparkSession,
    lh: Lakehouse,
    version: int,
    version_time,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """A change stream first started after ``version`` without a start version:
    the table as of ``version`` as inserts, then every later change.

    The snapshot is written once, next to the checkpoint, before the first start;
    a restart finds it and the checkpoint, and continues after the last processed
    version.
    """
    snapshot_path = f"{checkpoint}/initial_snapshot"
    try:
        spark.read.parquet(snapshot_path).limit(0).collect()
    except AnalysisException:
        initial = read_recorded_table(lh, version).select(
            *ORDERS.columns,
            F.lit("insert").alias("_change_type"),
            F.lit(version_time).cast("timestamp").alias("_commit_timestamp"),
            F.lit(version).cast("bigint").alias("_commit_version"),
        )
        initial.write.mode("overwrite").parquet(snapshot_path)
    first = spark.readStream.schema(FEED_SCHEMA).parquet(snapshot_path)
    later = read_feed_stream(spark, lh).filter(F.col("_commit_version") > version)
    writer = (
        first.select(*FEED_COLUMNS)
        .unionByName(later)
        .writeStream.queryName("order_change_stream_late_start")
        .format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", f"{checkpoint}/stream")
    )
    return with_trigger(writer, available_now).start()
