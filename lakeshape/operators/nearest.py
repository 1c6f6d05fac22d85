"""The nearest of many places on a sphere, for each of many others.

Places are points on a unit sphere, so neither the date line nor the poles are special. The cube around the sphere is cut
into cells, each cell into smaller ones, and so on. The search goes from large cells to small ones: for every place it keeps
the cells that may hold the nearest target, judged by the box around the targets in a cell. These are few on every level,
however many targets there are and however far away the nearest one is. Only the targets in the smallest cells that are
left are measured. Places never meet all targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres
SPLIT = 16  # a cell is cut this many times along each axis
LEVELS = 4  # the smallest cells are about 200 m wide on earth
AXES = ("x", "y", "z")


def valid_place(latitude: str, longitude: str) -> Column:
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def _on_sphere(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _cell(level: int) -> Column:
    """The cell of a point, as text, so that cells of different levels never mix."""
    parts = [F.least(F.floor((F.col(a) + 1) / 2 * SPLIT**level), F.lit(SPLIT**level - 1)) for a in AXES]
    return F.concat_ws("_", *parts)


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column, radius: float = EARTH_RADIUS) -> Column:
    """Distance along the surface, by the haversine formula."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_target(places: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """For each row of ``places`` (``key``, ``latitude``, ``longitude``) the nearest of ``targets``, which has the
    same columns: ``key``, ``nearest`` and ``distance`` in metres. Targets equally far rank by their key in
    byte order. Without targets there are no rows. Coordinates must be valid; ``key`` must be unique in ``places``.
    """
    on_sphere = _on_sphere(F.col("latitude"), F.col("longitude"))
    # targets at one place are one
    targets = targets.groupBy("latitude", "longitude").agg(F.min(key).alias("nearest")).withColumns(on_sphere)
    open_cells = places.select(F.col(key).alias("place"), "latitude", "longitude").withColumns(on_sphere)
    for level in range(1, LEVELS + 1):
        bounds = [f(a).alias(f"{n}_{a}") for a in AXES for f, n in ((F.min, "low"), (F.max, "high"))]
        cells = targets.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("inner")).agg(*bounds)
        near = [F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]
        far = [F.greatest(F.abs(F.col(a) - F.col(f"low_{a}")), F.abs(F.col(f"high_{a}") - F.col(a))) for a in AXES]
        length = {n: F.sqrt(reduce(Column.__add__, [d * d for d in sides])) for n, sides in (("closest", near), ("farthest", far))}
        if level == 1:  # every place looks at all of the largest cells, SPLIT ** 3 at most
            largest = cells.agg(F.collect_list(F.struct(*cells.columns))).scalar()
            paired = open_cells.withColumn("c", F.explode(largest)).select("*", "c.*")
        else:
            paired = open_cells.join(cells, "cell")
        found = paired.select("place", "latitude", "longitude", *AXES, "inner", *[c.alias(n) for n, c in length.items()])
        entry = F.struct("inner", "closest")
        found = found.groupBy("place", "latitude", "longitude", *AXES).agg(F.min("farthest").alias("reach"), F.collect_list(entry).alias("cells"))
        # the margin is for rounding; on earth it is less than a hundredth of a millimetre
        within = F.filter("cells", lambda c: c["closest"] <= F.col("reach") + 1e-12)
        open_cells = found.select("place", "latitude", "longitude", *AXES, F.explode(within).alias("c")).select("place", "latitude", "longitude", *AXES, F.col("c.inner").alias("cell"))
    leaves = targets.select(_cell(LEVELS).alias("cell"), "nearest", F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))
    distance = great_circle(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
    measured = open_cells.join(leaves, "cell").select("place", F.struct(distance.alias("distance"), "nearest").alias("found"))
    return measured.groupBy("place").agg(F.min("found").alias("found")).select(F.col("place").alias(key), "found.nearest", "found.distance")
