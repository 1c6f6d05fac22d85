"""Benchmark items found in documents by SimHash fingerprints of item-sized windows.

A window has as many words as the item it may hold. Fingerprints sum up the windows' and the
items' five-word shingles in 64 bits. Cut into ``BLOCKS`` parts, two fingerprints within
``RADIUS`` bits agree in at least one part up to ``NEAR`` bits; items are indexed under every
value that near to each of their parts, so an equality join finds all pairs within
the radius. The pairs are then held to the exact similarity of their weighted
shingles, each shingle weighing as often as it occurs.

A window in which too few places hold a shingle of an item can't be similar to one and gets no
fingerprint. Only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.session import materialize, run_dir

WORDS = 5
SIMILARITY = 0.8
BLOCKS, NEAR = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12)), 3
RADIUS = len(BLOCKS) * (NEAR + 1) - 1
BROADCAST_ROWS = 500_000  # shingles of items sent to all executors at once, 16 MB


def _with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``shingles``, the hashes of all five-word sequences of ``text`` in order."""
    hashes = F.transform(F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def join(h: Column) -> Column:
        steps = F.when(F.size(h) >= WORDS, F.sequence(F.lit(0), F.size(h) - WORDS)).otherwise(F.array().cast("array<int>"))
        return F.transform(steps, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)]))

    # as a lambda's variable the hashes are made once for each text, not once for each shingle
    return rows.withColumn("shingles", F.get(F.transform(F.array(hashes), join), 0))


def _fingerprint(shingle: str) -> Column:
    """SimHash of a group: each bit is what most of its shingles have there."""
    half = "if(2 * sum(shiftrightunsigned({0}, {1}) & 1) > count(*), shiftleft(1L, {1}), 0L)"
    return F.expr(" | ".join(half.format(shingle, b) for b in range(64)))


def _part(fingerprint: str, start: int, size: int) -> Column:
    return F.shiftrightunsigned(fingerprint, start).bitwiseAND((1 << size) - 1)


def _indexed(items: DataFrame) -> DataFrame:
    """``items`` once for each block and each value within ``NEAR`` bits of the block's own."""
    entries = None
    for block, (start, size) in enumerate(BLOCKS):
        masks = [sum(1 << b for b in bits) for n in range(NEAR + 1) for bits in combinations(range(size), n)]
        mask = F.explode(F.lit(masks).cast("array<long>")).alias("mask")
        rows = items.select("*", F.lit(block).alias("block"), mask)
        rows = rows.withColumn("value", _part("item_print", start, size).bitwiseXOR(F.col("mask"))).drop("mask")
        entries = rows if entries is None else entries.unionByName(rows)
    return entries


def _starts(hits: DataFrame) -> DataFrame:
    """Windows that may be similar to an item, from the places that hold an item's shingle and the
    ``start`` of the window lined up with it.

    Similarity 0.8 takes shared shingles at 4/9 of the window's and the item's together. The best window
    begins between the lowest and the highest lined-up start of the places in it: beyond them its outer
    shingle is no item's, and moving on loses nothing.
    """
    keys = ["doc_id", "text_id", "size", "whole"]
    places = hits.groupBy(*keys, "place").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    least = F.expr("int((4 * (least(whole, size) + size) + 8) div 9)")
    by_text = places.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("place", "low", "high"))).alias("h")).withColumn("least", least)
    by_text = by_text.filter(F.size("h") >= F.col("least")).select(*keys, "least", "h.place", "h.low", "h.high")

    def between(i: Column) -> Column:
        """Starts of the windows that hold the places from the i-th on, as many as it takes."""
        low = F.greatest(F.get("place", i + F.col("least") - 1) - F.col("size") + 1, F.array_min(F.slice("low", i + 1, F.col("least"))))
        high = F.least(F.get("place", i), F.array_max(F.slice("high", i + 1, F.col("least"))))
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    starts = F.flatten(F.transform(F.sequence(F.lit(0), F.size("place") - F.col("least")), between))
    return by_text.select("doc_id", "text_id", "size", F.explode(F.array_distinct(starts)).alias("start"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of ``docs`` that hold an item of ``items`` whole or nearly so.

    One row for each document and item with a window of weighted shingle similarity 0.8 or more:
    ``doc_id``, ``text_id`` (a hash of the text, for documents without an id of their own), ``item_id``,
    ``similarity``, and the best window's ``first_word`` and ``n_words``. Case and the kind of white space don't
    count. Items of fewer than five words are too short to tell a leak and match nothing, as do
    null and empty texts. Repeated rows give one result; items with equal text each give theirs.
    """
    folder = run_dir(docs.sparkSession, "decontamination")
    items = _with_shingles(items.select(F.col("item_id"), F.col("text").cast("string").alias("item_text")), "item_text")
    items = items.filter(F.size("shingles") > 0).select("item_id", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle"))
    items = materialize(items.dropDuplicates(["item_id", "size", "at", "shingle"]), f"{folder}/items")
    texts = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")

    # windows that share enough shingles with items
    places = items.select("size", "at", "shingle").distinct()
    parts = places.count() // BROADCAST_ROWS + 1
    cut = _with_shingles(texts, "text").select("doc_id", "text_id", F.size("shingles").alias("whole"), F.posexplode_outer("shingles").alias("place", "shingle"))
    found = None
    for part in range(parts):
        some = places.filter(F.expr(f"pmod(shingle, {parts})") == part) if parts > 1 else places
        start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("whole") - F.col("size"))).alias("start")
        hits = cut.join(F.broadcast(some), "shingle").select("doc_id", "text_id", "size", "whole", "place", start)  # BROADCAST_ROWS at most
        found = hits if found is None else found.unionByName(hits)
    windows = materialize(_starts(found), f"{folder}/windows")

    # fingerprints of the windows and the items
    by_text = windows.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    own = by_text.select(F.col("doc_id").alias("own_id"), F.col("text_id").alias("own_text"), "windows")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_id") == F.col("own_text"))
    held = _with_shingles(texts.join(own, same).drop("own_id", "own_text").dropDuplicates(["doc_id", "text_id"]), "text")
    held = held.select("doc_id", "text_id", "shingles", F.explode("windows").alias("w")).select(
        "doc_id", "text_id", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.size")).alias("shingles")
    )
    held = held.withColumn("window", F.xxhash64("doc_id", "text_id", "start", "size"))
    held = materialize(held, f"{folder}/held")
    window_prints = held.select("window", "size", F.explode("shingles").alias("shingle")).groupBy("window", "size").agg(_fingerprint("shingle").alias("print"))
    item_prints = items.groupBy("item_id", "size").agg(_fingerprint("shingle").alias("item_print"))
    blocks = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), _part("print", *b).alias("value")) for i, b in enumerate(BLOCKS)])).alias("b")
    near = window_prints.select("window", "size", "print", blocks).select("window", "size", "print", "b.*")
    pairs = near.join(_indexed(item_prints), ["size", "block", "value"])
    pairs = pairs.filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("window", "item_id").distinct()
    pairs = materialize(pairs, f"{folder}/pairs")

    # exact similarity of what is left
    theirs = items.groupBy("item_id", "size", "shingle").agg(F.count("*").alias("theirs"))
    ours = held.join(pairs, "window").select("doc_id", "text_id", "window", "start", "size", "item_id", F.size("shingles").alias("whole"), F.explode("shingles").alias("shingle"))
    keys = ["doc_id", "text_id", "window", "start", "size", "item_id", "whole"]
    ours = ours.groupBy(*keys, "shingle").agg(F.count("*").alias("ours"))
    shared = ours.join(theirs, ["item_id", "size", "shingle"]).groupBy(*keys).agg(F.sum(F.least("ours", "theirs")).alias("shared"))
    similarity = F.col("shared") / (F.col("whole") + F.col("size") - F.col("shared"))
    leaks = shared.withColumn("similarity", similarity).filter(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best")
    return leaks.groupBy("doc_id", "text_id", "item_id").agg(best).select(
        "doc_id", "text_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), (F.col("best.size") + WORDS - 1).alias("n_words")
    )
