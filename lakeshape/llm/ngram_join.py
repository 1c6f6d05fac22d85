"""Near duplicates by exact Jaccard similarity of word n-gram sets.

Two sets this similar must share one of their rarest n-grams, so the join goes from coarse to exact:

1. Count in how many texts each n-gram occurs. The counts' magnitude orders all n-grams from rare to
   frequent. Texts are dealt into bundles, and each bundle gets the magnitudes of its own repeated n-grams, so
   no task needs those of all texts. An n-gram of a single text has no partner and is not looked at again.
2. Sets that share an n-gram among their rarest ones (as many as two similar sets can
   differ in, and one more) are tied into coarse groups.
3. Inside a group, the sets stand in a prefix tree in one common order. Each set walks the tree:
   overlaps are counted once for a shared beginning, and a branch is left when its remaining
   length can't reach the threshold, or when all its sets are already linked to the walker.
   Large groups are cut into blocks. First every block is compared with itself and a few leaders of
   the group, which ties a group of near copies together in one pass. Only sets outside a group's
   largest cluster then meet the other blocks, and each pair of blocks is a task of its own.

Sets that are equal are one node throughout, so exact copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.words import Numbered, map_texts, texts, words
from lakeshape.operators.graph import connected_components
from lakeshape.session import materialize, run_dir

WORDS = 5
PERCENT = 80
BLOCK = 400  # sets that one side of a task holds
LEADERS = 16  # sets of a large group that all others are compared with first, about
CHUNK = 250_000  # words turned into n-grams at once
FLUSH = 2_500_000  # n-grams counted together before they travel
BUNDLE = 8 << 20  # bytes of texts that look up their n-grams together
BUNDLE_BITS = 16
SLICES = 2**12  # parts in which n-grams are added up
SLICE_BITS = 28  # of the 40 bits of an n-gram, those that tell it from others of its slice
COUNTED = pa.schema([("slice", pa.int32()), ("keys", pa.binary()), ("bundles", pa.binary()), ("counts", pa.binary())])


def shingle_sets(documents: list[bytes], n: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit n-gram hashes of each text. A text of fewer than ``n`` words has its whole
    sequence as one; a text without words has none."""
    group: list[list[bytes]] = []
    size = 0
    for i, text in enumerate(documents):
        group.append(words(text))
        size += len(group[-1])
        if size > CHUNK or i == len(documents) - 1:
            yield from _shingle(group, n)
            group, size = [], 0


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def _shingle(group: list[list[bytes]], n: int) -> Iterator[np.ndarray]:
    number = Numbered()
    ids = np.concatenate([number(found) for found in group])
    known = np.fromiter(map(xxhash.xxh64_intdigest, number.ids), np.uint64, len(number.ids))
    flat = known[ids] if len(ids) else np.empty(0, np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    made = np.zeros(max(len(flat) - n + 1, 0), np.uint64)
    for i in range(n):
        made = _mix(made * step + flat[i : i + len(made)])
    start = 0
    for found in group:
        size = len(found)
        if size >= n:
            yield np.unique(made[start : start + size - n + 1])
        elif size:
            yield np.array([xxhash.xxh64_intdigest(b" ".join(found), size)], np.uint64)
        else:
            yield np.empty(0, np.uint64)
        start += size


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``bundle`` each belongs to: about ``BUNDLE`` bytes of texts that are looked up together."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = min(size // BUNDLE + 1, 2**BUNDLE_BITS)
    return docs.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)).cast("int"))


def _repeated(placed: DataFrame) -> DataFrame:
    """For each ``bundle``, those of its n-grams that more than one text has, with their counts' magnitudes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes], np.ndarray] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            owners = np.repeat(np.array([bundle for bundle, _ in held], np.uint64), [len(found) for found in held.values()])
            pairs, counts = np.unique(np.concatenate(list(held.values())) << np.uint64(BUNDLE_BITS) | owners, return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(SLICES + 1, dtype=np.uint64) << np.uint64(SLICE_BITS + BUNDLE_BITS))
            low = (pairs >> np.uint64(BUNDLE_BITS) & np.uint64(2**SLICE_BITS - 1)).astype(np.uint32)
            columns = low, pairs.astype(np.uint16), counts.astype(np.uint32)
            parts = [(i, *(c[a:b].tobytes() for c in columns)) for i, (a, b) in enumerate(pairwise(cuts)) if b > a]
            return pa.RecordBatch.from_pylist([dict(zip(COUNTED.names, part, strict=True)) for part in parts], COUNTED)

        for batch in batches:
            for bundle, found in zip(batch.column("bundle").to_pylist(), shingle_sets(texts(batch.column("text"))), strict=True):
                held[bundle, xxhash.xxh3_128_digest(found.tobytes())] = found >> np.uint64(24)  # 40 bits are enough to order by
                size += len(found)
                if size > FLUSH:
                    yield flush()
                    held.clear()
                    size = 0
        if size:
            yield flush()

    counted = map_texts(placed.select("bundle", "text"), count, "slice int, keys binary, bundles binary, counts binary")
    sliced = counted.repartition("slice").sortWithinPartitions("slice")
    return map_texts(sliced, repeated_ngrams, "bundle int, ngrams binary")


def repeated_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each slice that occur more than once, for each bundle that has them, from counts that are sorted
    by slice. An n-gram's 40 bits are followed by 8 for its magnitude. Only one slice is held at a time."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in COUNTED.names), strict=True))
    for part, found in groupby(rows, itemgetter(0)):
        columns = list(zip(*found, strict=True))[1:]
        keys, bundles, counts = (np.frombuffer(b"".join(c), t) for c, t in zip(columns, (np.uint32, np.uint16, np.uint32), strict=True))
        distinct, at = np.unique(keys, return_inverse=True)
        levels = np.ceil(np.log2(np.bincount(at, counts))).astype(np.uint64)
        ngrams = (np.uint64(part << SLICE_BITS) | distinct) << np.uint64(8) | levels
        often = levels[at] > 0
        pairs = np.unique(bundles[often].astype(np.uint64) << np.uint64(32) | at[often].astype(np.uint64))
        owners, at = pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)
        edges = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(pairs)] if len(pairs) else [0]
        made = [(int(owners[a]), ngrams[at[a:b]].tobytes()) for a, b in pairwise(edges)]
        yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.int32()), pa.array([m[1] for m in made], pa.binary())], ["bundle", "ngrams"])


def magnitudes(found: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """For each n-gram hash, the magnitude of its count: 0 for one text, 1 for two, 2 for up to four ..."""
    if not len(repeated):
        return np.zeros(len(found), np.uint8)
    keys = found >> np.uint64(24)
    at = np.minimum(np.searchsorted(repeated, keys << np.uint64(8)), len(repeated) - 1)
    return np.where(repeated[at] >> np.uint64(8) == keys, repeated[at] & np.uint64(255), 0).astype(np.uint8)


def tree_links(
    sets: list[np.ndarray], sides: np.ndarray | None = None, clusters: np.ndarray | None = None, percent: int = PERCENT
) -> list[tuple[int, int]]:
    """Links between ``sets`` of at least ``percent`` Jaccard similarity, as few as connect what is linked.

    With ``sides``, only sets of different sides are compared; with ``clusters``, only sets of different clusters.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    if count < 2:
        return []
    _, tokens, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(uses), np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))  # frequent first: long shared beginnings
    paths = [np.sort(part) for part in np.split(rank[tokens], np.cumsum(sizes)[:-1])]
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes = [paths[i] for i in order], sizes[order]
    side = np.asarray(sides)[order] if sides is not None else None
    shared = np.zeros(count + 1, np.int64)  # common beginning of each path and the one before
    for i in range(1, count):
        a, b = paths[i - 1], paths[i]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared[i] = differ[0] if len(differ) else n
    tree: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def node(low: int, high: int) -> tuple[int, list[tuple[int, int]]]:
        """Depth to which the sets from ``low`` to ``high`` agree, and the branches below."""
        if (low, high) not in tree:
            inner = shared[low + 1 : high]
            depth = int(inner.min()) if len(inner) else int(sizes[low])
            cuts = [low, *(low + 1 + np.flatnonzero(inner == depth)).tolist(), high]
            tree[low, high] = depth, list(zip(cuts, cuts[1:], strict=False)) if len(inner) else []
        return tree[low, high]

    linked = np.arange(count) if clusters is None else np.asarray(clusters)[order]  # the cluster of each set
    links = []
    held = np.zeros(len(uses), bool)
    for q in range(count):
        other = linked != linked[q]
        if side is not None:
            other &= side != side[q]
        other &= (np.minimum(sizes, sizes[q]) * 100 >= percent * np.maximum(sizes, sizes[q]))
        if not other.any():
            continue
        held[:] = False
        held[paths[q]] = True
        passed = np.cumsum(held)
        open_before = np.concatenate([[0], np.cumsum(other)])
        found = []
        stack = [(0, count, 0, 0)]
        while stack:
            low, high, depth, overlap = stack.pop()
            if open_before[low] == open_before[high]:
                continue
            end, branches = node(low, high)
            if end > depth:
                part = paths[low][depth:end]
                overlap += int(held[part].sum())
                left = sizes[q] - passed[part[-1]]
            else:
                left = sizes[q] - overlap
            rest = min(int(sizes[low:high].max()) - end, int(left))
            smallest = int(sizes[low:high].min())
            if (overlap + rest) * (100 + percent) < percent * (int(sizes[q]) + smallest):
                continue
            if not branches:
                if other[low]:
                    found.append((low, overlap))
                continue
            for a, b in branches:
                stack.append((a, b, end, overlap))
        for s, overlap in found:
            if 100 * overlap >= percent * (sizes[q] + sizes[s] - overlap) and linked[s] != linked[q]:
                links.append((order[q], order[s]))
                a, b = sorted((linked[q], linked[s]))
                linked[linked == b] = a
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``n_shingles`` counts the distinct five-word sequences of ``text``; rows whose sets have a Jaccard
    similarity of 0.8 or more are linked, and ``component_id`` is the smallest ``doc_id`` that links lead to. Null
    and empty texts have no sequence and no link. Repeated rows are linked like any copies. A null
    ``doc_id`` keeps its row, and is never the smallest. Other columns are left out.
    """
    folder = run_dir(docs.sparkSession, "ngram_join")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    placed = _placed(rows)

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Texts with the repeated n-grams of their bundle, which come before them."""
        bundle, parts, repeated = None, [], np.empty(0, np.uint64)
        for batch in batches:
            bundles = batch.column("bundle").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(bundles)) + 1).tolist(), len(bundles)]
            for start, end in pairwise(edges if len(bundles) else []):
                if bundles[start] != bundle:
                    bundle, parts, repeated = bundles[start], [], np.empty(0, np.uint64)
                part = batch.slice(start, end - start)
                parts += part.column("ngrams").drop_null().to_pylist()
                part = part.filter(part.column("ngrams").is_null())
                if part.num_rows:
                    if parts:
                        repeated, parts = np.sort(np.frombuffer(b"".join(parts), np.uint64)), []
                    yield part, repeated

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, repeated in bundled(batches):
            out = []
            for found in shingle_sets(texts(batch.column("text"))):
                levels = magnitudes(found, repeated)
                common = np.flatnonzero(levels)
                size = len(found)
                wanted = size - -(-PERCENT * size // 100) + 1 - (size - len(common))  # beyond those without a partner
                rare, whole = None, None
                if size and wanted > 0:
                    common = common[np.argsort(levels[common], kind="stable")][:wanted]
                    rare, whole = found[common].view(np.int64), found.tobytes()
                out.append((size, xxhash.xxh3_128_digest(found.tobytes()), rare, whole))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            made = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "size", "set_id", "rare", "whole"])

    schema = "doc_id long, size long, set_id binary, rare array<long>, whole binary"
    both = placed.withColumn("ngrams", F.lit(None).cast("binary")).unionByName(_repeated(placed), allowMissingColumns=True)
    both = both.repartition("bundle").sortWithinPartitions("bundle", F.col("ngrams").isNull())
    described = map_texts(both, describe, schema).withColumn("row_id", F.monotonically_increasing_id())
    described = materialize(described, f"{folder}/sets")
    tokens = described.filter("rare is not null").select("set_id", F.explode("rare").alias("token")).distinct()
    tokens = materialize(tokens, f"{folder}/tokens")
    leaders = tokens.groupBy("token").agg(F.min("set_id").alias("src"), F.count("*").alias("sets")).filter("sets > 1")
    leaders = materialize(leaders, f"{folder}/leaders")
    ties = tokens.join(leaders, "token").filter("set_id != src").select("src", F.col("set_id").alias("dst")).distinct()
    ties = materialize(ties, f"{folder}/ties")
    links = _exact_links(described, connected_components(_ends(ties), ties), folder)
    joined = connected_components(_ends(links), links).withColumnRenamed("node", "set_id")

    sets = described.filter("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    sets = sets.join(joined, "set_id", "left").filter("copies > 1 or component is not null")
    sets = materialize(sets.withColumn("component", F.coalesce("component", "set_id")), f"{folder}/linked")
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    found = materialize(sets.join(least, "component").select("set_id", "component_id"), f"{folder}/components")
    return described.select("doc_id", F.col("size").alias("n_shingles"), "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _exact_links(described: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """Links of at least the threshold between sets of the same coarse group, enough to connect what is linked."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    groups = groups.join(sizes, "component").withColumnRenamed("node", "set_id")
    one_each = described.filter("rare is not null").groupBy("set_id").agg(F.min("row_id").alias("row_id"))
    groups = materialize(groups.join(one_each, "set_id"), f"{folder}/groups")
    small, large = groups.filter(F.col("members") <= BLOCK), groups.filter(F.col("members") > BLOCK)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("component", sort=False):
            sets = [np.frombuffer(whole, np.uint64) for whole in group["whole"]]
            sides = group["block"].to_numpy() if group["mixed"].iloc[0] else None
            clusters = pd.factorize(group["cluster"])[0] if group["cluster"].iloc[0] is not None else None
            ids, cut = group["set_id"].to_numpy(), bool(group["cut"].iloc[0])
            out += [(ids[a], ids[b], cut) for a, b in tree_links(sets, sides, clusters)]
        return pd.DataFrame(out, columns=["src", "dst", "cut"])

    def compare(placed: DataFrame, name: str) -> DataFrame:
        wanted = placed.join(described.select("row_id", "set_id", "whole"), "row_id")
        return materialize(wanted.groupBy("cut", "number").applyInPandas(link, "src binary, dst binary, cut boolean"), f"{folder}/{name}")

    bundles = small.count() // (2 * BLOCK) + 1
    none, alone = F.lit(None).cast("binary").alias("cluster"), F.lit(False).alias("mixed")
    whole = small.select(
        "row_id", "component", F.lit(0).cast("long").alias("block"), F.expr(f"pmod(xxhash64(component), {bundles})").alias("number"), F.lit(False).alias("cut"), alone, none
    )
    blocks = F.ceil(F.col("members") / BLOCK)
    leads = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("members")) < LEADERS
    places = F.when(leads, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_id"), blocks)))
    spread = large.select("row_id", "component", F.explode(places).alias("block"))
    spread = spread.select("*", F.xxhash64("component", "block").alias("number"), F.lit(True).alias("cut"), alone, none)
    links = compare(whole.unionByName(spread), "links")
    if large.isEmpty():
        return links.drop("cut")

    # what the leaders left apart: all but the largest cluster of a group meets every other block
    tied = links.filter("cut")
    clusters = connected_components(_ends(tied), tied).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    held = large.join(clusters, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))
    held = materialize(held, f"{folder}/clusters")
    main = held.groupBy("component", "cluster").agg(F.count("*").alias("most")).groupBy("component")
    main = main.agg(F.max(F.struct("most", "cluster")).alias("main"))
    apart = held.join(main, "component").filter("members > main.most")
    others, rest = F.ceil((F.col("members") - F.col("main.most")) / BLOCK), F.ceil(F.col("main.most") / BLOCK)
    inside = F.col("cluster") == F.col("main.cluster")
    block = F.when(inside, others + F.pmod(F.xxhash64("set_id"), rest)).otherwise(F.pmod(F.xxhash64("set_id"), others))
    partners = F.sequence(F.lit(0).cast("long"), F.when(inside, others).otherwise(others + rest) - 1)
    apart = apart.select("row_id", "component", "cluster", block.alias("block"), F.explode(partners).alias("partner"))
    low, high = F.least("block", "partner"), F.greatest("block", "partner")
    apart = apart.select("row_id", "component", "cluster", "block", F.xxhash64("component", low, high).alias("number"), F.lit(True).alias("cut"), (low != high).alias("mixed"))
    return links.unionByName(compare(apart, "more_links")).drop("cut")
