"""Near duplicates among embeddings, found exactly by walking two cover trees at once.

A cover tree nests balls: the members of a ball lie in smaller balls of half its radius. Two
balls whose centres are further apart than both radii and the threshold together hold no
pair, so their members are never compared. Spark builds the upper levels: a group of many vectors is
cut into cells around a few pivots, a vector also visits the other cells that may hold a partner, and
every pair of cells is a group of its own, cut again until it fits a task. Equal vectors are one
point with a weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.graph import connected_components
from lakeshape.session import materialize, run_dir

COSINE = 0.98
CELL = 4_000  # vectors around one pivot, on average
PIVOTS = 64  # cells that a group is cut into at once, at most about
LEAF = 128
SLACK = 1e-7  # for rounding in distances; similarities are compared exactly
GROUP = ["label", "dims", "path"]  # path: the pairs of cells passed on the way down


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _units(vectors: pd.Series) -> np.ndarray:
    units = np.stack(vectors.to_list()).astype(float)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


class Ball:
    """A node of the cover tree over the rows ``members`` of ``points``, which have unit length."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self.members = members
        self.centre = points[members[0]]
        away = _distance(points[members] @ self.centre)
        self.radius = float(away.max())
        self.inner: list[Ball] = []
        if len(members) > LEAF and self.radius > 1e-6:
            block, free = points[members], np.ones(len(members), bool)
            for start in range(0, len(members), 256):
                heads = start + np.flatnonzero(free[start : start + 256])
                near = block[heads] @ block.T >= 1 - self.radius**2 / 8  # half the radius, as a cosine
                for head, close in zip(heads, near, strict=True):
                    if free[head]:
                        close &= free
                        close[head] = True
                        free ^= close
                        self.inner.append(Ball(points, members[close]))
            self.centres = np.stack([b.centre for b in self.inner])
            self.radii = np.array([b.radius for b in self.inner])


def close_pairs(left: np.ndarray, right: np.ndarray | None, cosine: float = COSINE):
    """Yield blocks ``(i, j)`` of row numbers with at least ``cosine`` between ``left[i]`` and ``right[j]``.

    Without ``right``, pairs within ``left``, each once.
    """
    if not len(left) or (right is not None and not len(right)):
        return
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    own = right is None
    right = left if own else right
    a = Ball(left, np.arange(len(left)))
    stack = [(a, a if own else Ball(right, np.arange(len(right))))]
    while stack:
        a, b = stack.pop()
        if not a.inner and not b.inner:
            i, j = np.nonzero(left[a.members] @ right[b.members].T >= cosine)
            i, j = a.members[i], b.members[j]
            if a is b:
                i, j = i[i < j], j[i < j]
            yield i, j
            continue
        first, second = a.inner or [a], b.inner or [b]
        centres = (a.centres if a.inner else a.centre[None], b.centres if b.inner else b.centre[None])
        radii = (a.radii if a.inner else np.array([a.radius]), b.radii if b.inner else np.array([b.radius]))
        near = _distance(centres[0] @ centres[1].T) <= radii[0][:, None] + radii[1] + reach
        if a is b:
            near = np.triu(near)
            alone = [i for i, ball in enumerate(first) if len(ball.members) == 1]
            near[alone, alone] = False
        stack += [(first[i], second[j]) for i, j in np.argwhere(near)]


def _cut_groups(rows: DataFrame, sizes: DataFrame, level: int, folder: str) -> DataFrame:
    """The groups of ``rows`` named in ``sizes``, cut into pairs of cells that may hold close pairs."""
    reach = float(np.sqrt(2 - 2 * COSINE)) + SLACK
    chunks = F.ceil(F.col("size") / CELL)
    label = rows.schema["label"].dataType.simpleString()
    rows = rows.join(sizes, GROUP).withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(-1)), chunks))
    wanted = F.least(chunks + 4, F.lit(PIVOTS)) / F.col("size")
    picked = rows.filter(F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1_000_000_007)) < wanted * 1_000_000_007)
    pivots = materialize(picked.select(*GROUP, "id", F.col("embedding").alias("pivot"), chunks.alias("chunks")), f"{folder}/pivots-{level}")
    pivots = pivots.select(*GROUP, "id", "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    columns = [*GROUP, "mixed", "side", "id", "copies", "embedding"]

    def place(vectors: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        """The nearest pivot of each vector, and the cells across whose border a partner may lie."""
        if not len(vectors):
            return vectors[columns].assign(home=0, away=0.0, cells=None)
        units = _units(vectors["embedding"])
        centres = _units(pivots.sort_values("id")["pivot"]) if len(pivots) else units[:0]
        if not len(centres):  # none was picked: the next level tries again
            return vectors[columns].assign(home=0, away=2.0, cells=[[(0, 2.0)]] * len(vectors))
        away = _distance(units @ centres.T)
        ties = away <= away.min(1, keepdims=True) + SLACK  # many vectors of one direction spread over equal pivots
        turn = np.arange(len(away)) % ties.sum(1)
        home = (np.cumsum(ties, 1) > turn[:, None]).argmax(1)
        own = away[np.arange(len(away)), home]
        border = 2 * reach * _distance(centres @ centres.T)[home] + 10 * SLACK
        near = away**2 - own[:, None] ** 2 <= border
        cells = [[(int(c), float(d[c])) for c in np.flatnonzero(n)] for n, d in zip(near, away, strict=True)]
        return vectors[columns].assign(home=home, away=own, cells=cells)

    keys = [*GROUP, "chunk"]
    schema = f"label {label}, dims int, path string, mixed boolean, side int, id long, copies long, embedding array<double>"
    schema += ", home int, away double, cells array<struct<cell int, away double>>"
    placed = rows.select(*columns, "chunk").groupBy(*keys).cogroup(pivots.groupBy(*keys)).applyInPandas(place, schema)
    placed = materialize(placed, f"{folder}/placed-{level}")
    balls = placed.groupBy(*GROUP, "side", F.col("home").alias("cell")).agg(F.max("away").alias("radius"))
    balls = balls.groupBy(*GROUP).agg(F.collect_list(F.struct("side", "cell", "radius")).alias("balls"))  # two for each pivot at most
    other = F.when(F.col("mixed"), 1 - F.col("side")).otherwise(F.col("side"))
    met = F.filter("cells", lambda c: F.exists("balls", lambda b: (b["side"] == other) & (b["cell"] == c["cell"]) & (c["away"] <= b["radius"] + reach)))
    sent = placed.join(balls, GROUP).select(*columns, "home", F.explode(F.transform(met, lambda c: c["cell"])).alias("cell"))
    swapped = F.when(F.col("mixed"), F.col("side") == 1).otherwise(F.col("home") > F.col("cell"))
    pair = F.when(swapped, F.concat_ws("-", "cell", "home")).otherwise(F.concat_ws("-", "home", "cell"))
    return sent.select(
        "label", "dims", F.concat_ws("/", "path", pair).alias("path"), (F.col("mixed") | (F.col("home") != F.col("cell"))).alias("mixed"),
        swapped.cast("int").alias("side"), "id", "copies", "embedding",
    )


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two rows are linked when their ``label`` is equal and not null and the cosine of ``embedding`` is 0.98 or more.
    ``n_links`` counts the other rows a row is linked to directly, ``component_id`` is the smallest ``vec_id`` that
    links lead to, and ``kept`` tells whether it is the row's own. Embeddings that are null, zero, or
    hold null or non-finite numbers have no link, nor do embeddings of another length. Other
    columns are left out.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector_join")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.col("label").isNotNull() & (length > 0) & (length < float("inf"))  # null and NaN fail both
    usable = usable & ~F.isnan(length)
    marked = rows.withColumn("point", F.when(usable, F.xxhash64("label", "embedding")))
    points = marked.filter("point is not null").groupBy("point", "label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    points = materialize(points.withColumn("dims", F.size("embedding")), f"{folder}/points")

    rows = points.select("label", "dims", F.lit("").alias("path"), F.lit(False).alias("mixed"), F.lit(0).alias("side"), "id", "copies", "embedding")
    fitting, level = [], 0
    while True:
        sizes = materialize(rows.groupBy(*GROUP).agg(F.count("*").alias("size")), f"{folder}/sizes-{level}")
        large = sizes.filter(F.col("size") > 2 * CELL)
        if large.isEmpty():
            break
        fitting.append(rows.join(large, GROUP, "left_anti"))
        rows = materialize(_cut_groups(rows, large, level, folder), f"{folder}/level-{level}")
        level += 1
    for more in fitting:
        rows = rows.unionByName(more)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        units, side = _units(rows["embedding"]), rows["side"].to_numpy()
        mixed = rows["mixed"].iloc[0]
        first = np.flatnonzero(side == 0)
        second = np.flatnonzero(side == 1) if mixed else first
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i, j in close_pairs(units[first], units[second] if mixed else None):
            i, j = first[i], second[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while (root[i] != root[j]).any():  # smallest row on either side, until nothing changes
                least = np.minimum(root[i], root[j])
                np.minimum.at(root, root[i], least)
                np.minimum.at(root, root[j], least)
                root = root[root]
        while (root != root[root]).any():
            root = root[root]
        linked = links > 0
        return pd.DataFrame({"src": ids[root[linked]], "dst": ids[linked], "links": links[linked]})

    found = rows.repartition(*GROUP).groupBy(*GROUP).applyInPandas(compare, "src long, dst long, links long")
    found = materialize(found, f"{folder}/links")
    ends = found.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(ends, found).withColumnRenamed("node", "id")
    counts = found.groupBy(F.col("dst").alias("id")).agg(F.sum("links").alias("links"))
    known = points.filter("copies > 1").select("point", "label", "embedding", "id", "copies").unionByName(
        points.filter("copies = 1").select("point", "label", "embedding", "id", "copies").join(counts.select("id"), "id", "left_semi")
    )
    known = known.join(counts, "id", "left").join(groups, "id", "left").select(
        "point", F.struct("label", "embedding").alias("held"), F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    known = materialize(known, f"{folder}/known")
    same = (F.col("own") == F.col("point")) & (F.struct("label", "embedding") == F.col("held"))
    out = marked.withColumnRenamed("point", "own").join(known, same, "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
