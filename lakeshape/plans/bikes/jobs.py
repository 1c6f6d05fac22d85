"""Bike dock readings: JSON messages from a broker feed, parsed into typed
readings and summarised per street, neighbourhood, dock and time window.

A message is ``(seq, arrival_time, body)``; ``seq`` is the broker offset and
``seq div 10^10`` its partition. Replays repeat a message exactly, so each
``seq`` counts once. The batch queries here read the landed feed; the same
parsing feeds the streaming jobs in :mod:`lakeshape.streaming.bikes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.json import json_field, parse_json_object
from lakeshape.functions.sketches import approx_distinct
from lakeshape.operators.nearest import nearest_target, valid_place
from lakeshape.operators.ranges import least_covering
from lakeshape.operators.sequence import nearest_values, prefix_max_before, previous_value
from lakeshape.operators.shaping import latest_per_key
from lakeshape.plans.common import job_lakehouse
from lakeshape.session import materialize, run_dir
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import read_table, spread_scan

# Fields of a reading and their JSON kind.
READING_FIELDS = [
    ("BikepointID", "string"),
    ("Street", "string"),
    ("Neighbourhood", "string"),
    ("Latitude", "number"),
    ("Longitude", "number"),
    ("No_Bikes", "integer"),
    ("No_Empty_Docks", "integer"),
]
READING_COLUMNS = ["seq", "arrival_time", *[f for f, _ in READING_FIELDS]]
PARTITION_SPAN = 10**10  # seq div this is the broker partition
WINDOW = "5 seconds"


def feed(spark: SparkSession, base: str) -> DataFrame:
    """The landed messages, spread over the task slots by ``seq`` when the
    landed files are too few to parse in parallel."""
    return spread_scan(read_table(spark, base, "bike_feed"), "seq")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed reading fields of every message plus ``_valid`` (the body is a JSON
    object); a field that is absent, JSON null or of the wrong kind is NULL.

    The body is parsed once in its own projection and each field is read from
    the parsed value. Keep ``_valid`` as a column until after any deduplication:
    a filter on it placed directly above the parse would be pushed below the
    projection and parse every body a second time."""
    parsed = messages.select("seq", "arrival_time", parse_json_object(F.col("body")).alias("_v"))
    return parsed.select(
        "seq",
        "arrival_time",
        F.col("_v").isNotNull().alias("_valid"),
        *[json_field(F.col("_v"), name, kind).alias(name) for name, kind in READING_FIELDS],
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_valid")).drop("_valid")


def parse_readings(messages: DataFrame) -> DataFrame:
    """Typed readings of the messages whose body is a JSON object (no dedup);
    batch or stream."""
    return valid_readings(parse_messages(messages))


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Each seq once, invalid bodies excluded: the rows of the raw bike table.

    Bodies are parsed first (a narrow projection) and the typed rows are then
    deduplicated, so the dedup shuffle carries only the columns a query uses,
    never the message text; replays are exact copies, so the order does not
    change the result. The validity filter sits above the dedup, so each body is
    parsed once."""
    return valid_readings(parse_messages(feed(spark, base)).dropDuplicates(["seq"]))


def utc_hour(ts: Column | str = "arrival_time") -> Column:
    """Start of the UTC clock hour of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def bike_replayed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Offsets delivered more than once, with their delivery count."""
    return feed(spark, base).groupBy("seq").agg(F.count(F.lit(1)).alias("deliveries")).filter(F.col("deliveries") >= 2)


def feed_rejects(messages: DataFrame) -> DataFrame:
    """One row per (seq, reason) for messages that cannot feed the street
    aggregate: ``not_json`` (only reason given when it applies),
    ``missing_street`` and ``bad_no_bikes``."""
    v = parse_json_object(F.col("body"))
    staged = messages.select("seq", "arrival_time", "body", v.alias("_v"))
    is_obj = F.col("_v").isNotNull()
    reasons = F.when(~is_obj, F.array(F.lit("not_json"))).otherwise(
        F.filter(
            F.array(
                F.when(json_field(F.col("_v"), "Street", "string").isNull(), F.lit("missing_street")),
                F.when(json_field(F.col("_v"), "No_Bikes", "integer").isNull(), F.lit("bad_no_bikes")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return staged.select("seq", F.explode(reasons).alias("reason"), "arrival_time", "body")


def bike_feed_rejects(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Quarantine of unusable bike messages, each seq judged once; the rejected
    messages are written to the table ``bike_rejects``."""
    lh = lakehouse or job_lakehouse(spark, "bike_feed_rejects")
    rejects = feed_rejects(feed(spark, base).dropDuplicates(["seq"]))
    lh.replace(rejects, "bike_rejects")
    return lh.read("bike_rejects")


def bike_street_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per street over the whole feed: readings, docks, total and mean bikes."""
    return readings(spark, base).groupBy("Street").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("BikepointID").alias("docks"),
        F.sum("No_Bikes").cast("bigint").alias("total_bikes"),
        F.avg("No_Bikes").alias("mean_bikes"),
    )


def bike_availability_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Mean share of occupied docks per street and UTC hour."""
    r = readings(spark, base)
    total = F.col("No_Bikes") + F.col("No_Empty_Docks")
    usable = r.filter(F.col("No_Bikes").isNotNull() & F.col("No_Empty_Docks").isNotNull() & (total > 0))
    return usable.groupBy("Street", utc_hour().alias("hour_start")).agg(
        F.avg(F.col("No_Bikes") / total).alias("availability"), F.count(F.lit(1)).alias("readings")
    )


def bike_empty_dock_hours(spark: SparkSession, base: str) -> DataFrame:
    """Per street and hour: readings with no bikes and the docks that ran empty."""
    r = readings(spark, base).filter(F.col("No_Bikes") == 0)
    return r.groupBy("Street", utc_hour().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("empty_readings"), F.count_distinct("BikepointID").alias("empty_docks")
    )


def bike_docks_per_street_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct docks per street and hour (mergeable HLL sketches)."""
    return (
        readings(spark, base)
        .groupBy("Street", utc_hour().alias("hour_start"))
        .agg(approx_distinct("BikepointID", lg_k).cast("bigint").alias("docks"))
    )


def bike_heavy_streets_approx(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` streets with the most readings. Counts are exact: a grouped count
    is combined map-side, so only one partial count per street and task is
    shuffled, which is as cheap as a sketch and has no error."""
    counts = (
        readings(spark, base)
        .filter(F.col("Street").isNotNull())
        .groupBy("Street")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return counts.orderBy(F.col("readings").desc(), F.col("Street")).limit(k)


def bike_late_readings(spark: SparkSession, base: str, offsets_per_block: int = 1 << 16) -> DataFrame:
    """Per street: readings whose 5-second window had already closed when they
    arrived, i.e. a reading of the same broker partition with a smaller seq had
    arrived at or after the window's end.

    The running maximum is computed per (partition, block of offsets) and carried
    across blocks, so a broker partition is scanned by many tasks.
    """
    r = readings(spark, base).withColumn("_part", F.floor(F.col("seq") / PARTITION_SPAN))
    seen = prefix_max_before(
        r, ["_part"], "seq", "arrival_time", F.floor(F.col("seq") / offsets_per_block), name="_seen"
    )
    window_end = F.window("arrival_time", WINDOW).end
    late = seen.filter(window_end <= F.col("_seen"))
    return late.groupBy("Street").agg(
        F.count(F.lit(1)).alias("late_readings"), F.sum("No_Bikes").cast("bigint").alias("late_bikes")
    )


def bike_dock_changes(spark: SparkSession, base: str, bucket: str = "hour") -> DataFrame:
    """Readings whose bike count differs from the dock's previous reading (by
    arrival time, then seq). The scan per dock is split into time buckets, so a
    busy dock is spread over many tasks."""
    r = readings(spark, base).filter(F.col("BikepointID").isNotNull() & F.col("No_Bikes").isNotNull())
    with_prev = previous_value(
        r.select("seq", "BikepointID", "arrival_time", "No_Bikes"),
        ["BikepointID"],
        ["arrival_time", "seq"],
        "No_Bikes",
        F.date_trunc(bucket, "arrival_time"),  # any bucket that follows arrival order
        name="prev_no_bikes",
    )
    return with_prev.filter(F.col("prev_no_bikes") != F.col("No_Bikes")).select(
        "seq",
        "BikepointID",
        "arrival_time",
        "prev_no_bikes",
        "No_Bikes",
        (F.col("No_Bikes") - F.col("prev_no_bikes")).alias("delta"),
    )


def window_sums(readings_df: DataFrame, key: str, duration: str, slide: str | None = None, start: str | None = None) -> DataFrame:
    """Sum of bikes per ``key`` and event-time window of arrival time, as
    ``(key, SUM_No_Bikes double, Window_End_Time)``; batch or stream."""
    w = F.window("arrival_time", duration, slide, start) if (slide or start) else F.window("arrival_time", duration)
    return readings_df.groupBy(key, w.alias("w")).agg(F.sum("No_Bikes").cast("double").alias("SUM_No_Bikes")).select(
        key, "SUM_No_Bikes", F.col("w.end").alias("Window_End_Time")
    )


def neighbourhood_sums(readings_df: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Bikes, empty docks and readings per neighbourhood and window."""
    return readings_df.groupBy("Neighbourhood", F.window("arrival_time", duration).alias("w")).agg(
        F.sum("No_Bikes").cast("bigint").alias("bikes"),
        F.sum("No_Empty_Docks").cast("bigint").alias("empty_docks"),
        F.count(F.lit(1)).alias("readings"),
    ).select("Neighbourhood", F.col("w.end").alias("Window_End_Time"), "bikes", "empty_docks", "readings")


def bike_readings(spark: SparkSession, base: str) -> DataFrame:
    """The raw bike table computed in batch (same rows as the streaming ingest)."""
    return readings(spark, base).select(*READING_COLUMNS)


def bike_nearest_stocked_dock(spark: SparkSession, base: str) -> DataFrame:
    """For every dock that is empty now, the nearest dock with bikes, by great-circle distance.

    Docks without a valid position are left out on both sides; if no dock has bikes, the rest is NULL."""
    docks = readings(spark, base).filter(F.col("BikepointID").isNotNull())
    docks = latest_per_key(docks.select("BikepointID", "arrival_time", "seq", "Street", "Latitude", "Longitude", "No_Bikes"), ["BikepointID"], ["arrival_time", "seq"])
    docks = materialize(docks.filter(valid_place("Latitude", "Longitude")), f"{run_dir(spark, 'nearest_dock')}/docks")
    places = docks.select("BikepointID", "No_Bikes", F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"))
    empty, stocked = (places.filter(which).drop("No_Bikes") for which in ("No_Bikes = 0", "No_Bikes > 0"))
    found = nearest_target(empty, stocked, "BikepointID")
    there = docks.select(F.col("BikepointID").alias("nearest"), F.col("Street").alias("nearest_street"), F.col("No_Bikes").alias("nearest_bikes"))
    return empty.select("BikepointID").join(found, "BikepointID", "left").join(there, "nearest", "left").select(
        "BikepointID", F.col("nearest").alias("nearest_dock"), F.col("distance").alias("distance_m"), "nearest_street", "nearest_bikes"
    )


def bike_stream_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per broker partition and minute of arrival: messages, how many are not processed yet, and the mean, 99th percentile
    and longest delay in seconds until the first batch that read them was done."""
    messages = read_table(spark, base, "bike_feed").select("seq", "arrival_time").dropDuplicates(["seq"])
    batches = read_table(spark, base, "bike_progress").select(F.col("first_seq").alias("first"), F.col("last_seq").alias("last"), "processed_at")
    done = least_covering(messages, "seq", batches, "processed_at", "done_at")
    micros = F.unix_micros("done_at") - F.unix_micros("arrival_time")
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_time") / 60) * 60)
    lags = done.select(F.floor(F.col("seq") / PARTITION_SPAN).alias("broker_partition"), minute.alias("minute_start"), micros.alias("micros"))
    delay = F.col("micros") / 1_000_000
    return lags.groupBy("broker_partition", "minute_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay.isNull()).alias("unprocessed"),
        F.avg(delay).alias("mean_delay"),
        # every delay of a group is shuffled for this, and whole numbers take less room
        (F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY micros)") / 1_000_000).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def empty_spells(readings_df: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every longest run of a dock's readings without bikes. A dock's readings are searched in spans of time side by side;
    runs that reach over the edge of a span come out whole.

    All readings of a run share the next reading with bikes, so that reading names the run; a run without one is still open."""
    r = readings_df.filter(F.col("BikepointID").isNotNull() & F.col("No_Bikes").isNotNull())
    # readings without a time come first in their dock's order, so their span does too
    span = F.coalesce(F.date_trunc(bucket, "arrival_time"), F.lit("0001-01-01").cast("timestamp"))
    r = r.select("BikepointID", F.struct("arrival_time", "seq").alias("at"), "No_Bikes", span.alias("span"))
    # shuffled here as narrow rows: the search keeps this partitioning and adds its wider columns after it
    r = r.repartition("BikepointID", "span")
    stocked = F.col("No_Bikes") != 0
    following = {"stocked_seq": F.when(stocked, F.col("at.seq")), "stocked_time": F.when(stocked, F.col("at.arrival_time"))}
    r = nearest_values(r, ["BikepointID"], "at", following, F.col("span"), later=True).filter("No_Bikes = 0")
    # a run of which no reading has a time has no end either
    spell_end = F.min(F.when(F.col("at.arrival_time").isNotNull(), F.col("stocked_time"))).alias("spell_end")
    spells = r.groupBy("BikepointID", "stocked_seq").agg(F.min("at").alias("start"), spell_end, F.count(F.lit(1)).alias("readings"))
    seconds = (F.unix_micros("spell_end") - F.unix_micros("start.arrival_time")) / 1_000_000
    start = [F.col("start.seq").alias("first_seq"), F.col("start.arrival_time").alias("spell_start")]
    return spells.select("BikepointID", *start, "spell_end", "readings", seconds.alias("empty_seconds"))


def bike_dock_empty_spells(spark: SparkSession, base: str) -> DataFrame:
    """Every spell during which a dock stood empty, with its start, end and length."""
    return empty_spells(readings(spark, base))
