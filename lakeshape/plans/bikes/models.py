"""Service zones and short-term forecasts from the bike readings."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.bikes.jobs import readings, utc_hour
from lakeshape.session import materialize, run_dir


def dock_locations(spark: SparkSession, base: str) -> DataFrame:
    """Mean position and reading count per dock (readings with both coordinates)."""
    r = readings(spark, base).filter(
        F.col("BikepointID").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    )
    return r.groupBy("BikepointID").agg(
        F.avg("Latitude").alias("Latitude"), F.avg("Longitude").alias("Longitude"), F.count(F.lit(1)).alias("readings")
    )


def bike_dock_location_clusters(spark: SparkSession, base: str, zones: int = 8, seed: int = 42) -> DataFrame:
    """Group docks into ``zones`` service zones by position with k-means
    (k-means|| initialisation, distributed Lloyd iterations in MLlib). Each dock
    gets its zone and the zone's centre."""
    # One row per dock, read by every k-means pass.
    docks = materialize(dock_locations(spark, base), run_dir(spark, "bike_dock_location_clusters"))
    features = VectorAssembler(inputCols=["Latitude", "Longitude"], outputCol="features").transform(docks)
    model = KMeans(k=zones, seed=seed, featuresCol="features", predictionCol="zone", maxIter=30).fit(features)
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "zone int, zone_latitude double, zone_longitude double",
    )
    assigned = model.transform(features).select("BikepointID", "Latitude", "Longitude", "readings", "zone")
    # one row per zone: the broadcast side is bounded by `zones`
    return assigned.join(F.broadcast(centers), "zone").select(
        "BikepointID", "Latitude", "Longitude", "readings", "zone", "zone_latitude", "zone_longitude"
    )


def street_hourly_bikes(spark: SparkSession, base: str) -> DataFrame:
    """Available bikes per street and UTC hour: the sum over the street's docks of
    each dock's mean bike count in that hour."""
    r = readings(spark, base).filter(
        F.col("Street").isNotNull() & F.col("BikepointID").isNotNull() & F.col("No_Bikes").isNotNull()
    )
    per_dock = r.groupBy("Street", utc_hour("arrival_time").alias("hour"), "BikepointID").agg(
        F.avg("No_Bikes").alias("bikes")
    )
    return per_dock.groupBy("Street", "hour").agg(F.sum("bikes").alias("bikes"))


DAY = ("day", "east", "north")  # days since the forecast hour; the hour's place on the clock


def _determinant(m: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _forecast(hourly: DataFrame, target: str) -> DataFrame:
    """Per street: a trend and a daily wave fitted by least squares to all hours before
    the column ``target``, evaluated there. Slope and wave are held towards zero with the weight
    of one reading, so that a street with few hours gets about its mean."""
    angle = F.col("_x") * (math.pi / 12)
    past = hourly.filter(F.col("_x") < F.col(target)).select(
        "Street", "bikes", target, ((F.col("_x") - F.col(target)) / 24).alias("day"), F.sin(angle).alias("east"), F.cos(angle).alias("north")
    )
    sums = past.groupBy("Street", target).agg(
        F.avg("bikes").alias("mean"),
        *[F.avg(a).alias(f"mean_{a}") for a in DAY],
        *[F.covar_pop(a, "bikes").alias(f"{a}_bikes") for a in DAY],
        *[(F.covar_pop(a, b) + (1 / F.count("*") if a == b else 0)).alias(f"{a}_{b}") for i, a in enumerate(DAY) for b in DAY[i:]],
    )
    matrix = [[F.col("_".join(sorted((a, b), key=DAY.index))) for b in DAY] for a in DAY]
    at = (F.lit(0.0), F.sin(F.col(target) * (math.pi / 12)), F.cos(F.col(target) * (math.pi / 12)))
    value = F.col("mean")
    for i, name in enumerate(DAY):  # Cramer's rule
        replaced = [[F.col(f"{a}_bikes") if j == i else m for j, m in enumerate(row)] for a, row in zip(DAY, matrix, strict=True)]
        value += (at[i] - F.col(f"mean_{name}")) * _determinant(replaced) / _determinant(matrix)
    return sums.select("Street", F.greatest(value, F.lit(0.0)).alias("forecast"))


def bike_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Available bikes per street in the hour after the feed's last one, the same for all
    streets, from a trend and a daily wave over all past hours (never below zero), with a
    backtest: the same method forecasting the feed's last hour from the hours before
    it, beside the actual value where the street has one."""
    hourly = street_hourly_bikes(spark, base).withColumn("_x", (F.unix_seconds("hour") / 3600).cast("double"))
    hourly = materialize(hourly.filter("hour is not null"), run_dir(spark, "bike_demand_forecast"))
    ends = hourly.agg(F.max("_x").alias("_last")).withColumn("_next", F.col("_last") + 1)
    hourly = hourly.crossJoin(F.broadcast(ends))  # one row
    actual = hourly.filter("_x = _last").select("Street", F.col("bikes").alias("actual"))
    back = _forecast(hourly, "_last").withColumnRenamed("forecast", "_bf")

    def to_ts(c: str) -> Column:
        return F.timestamp_seconds((F.col(c) * 3600).cast("bigint"))

    return _forecast(hourly, "_next").join(back, "Street", "left").join(actual, "Street", "left").crossJoin(F.broadcast(ends)).select(
        "Street",
        to_ts("_next").alias("forecast_hour"),
        F.col("forecast").alias("forecast_bikes"),
        to_ts("_last").alias("backtest_hour"),
        F.col("_bf").alias("backtest_forecast"),
        F.col("actual").alias("backtest_actual"),
        F.abs(F.col("_bf") - F.col("actual")).alias("backtest_abs_error"),
    )
