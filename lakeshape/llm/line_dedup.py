"""Removal of line runs that repeat an earlier run, by a suffix array over line ids.

Every text is a sequence of line ids (blank lines aside). Prefix doubling orders all
suffixes by their first 1, 2, 4, ... lines: each round sorts the distinct pairs of two ranks of the round before, over
all partitions at once, and a pair's place in that order is its new rank. Suffixes with equal ranks
form the interval of the suffix array with that common prefix, and
two ranks that overlap name a run of any length. A run counts as repeated from ``min_words``
words on: such runs are covered by the shortest windows that reach ``min_words`` forwards from their
lines and backwards from their lines, so comparing these windows finds the lines of all
maximal repeated runs.

Only DataFrame functions are used. Lines that occur once anywhere end a run and
never enter the doubling. Texts that keep all their lines are never moved: a bitmap of fixed size tells them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.session import materialize, run_dir

MIN_WORDS = 50
MAP_WORDS = 1 << 18  # 64-bit words in the bitmap of texts that lose lines


def _text_id():
    """Names a row by what it holds: rows with equal id and text are one document."""
    doc = F.concat(F.lit("="), F.col("row.doc_id").cast("string"))
    return [F.coalesce(doc, F.lit("")).alias("doc"), F.xxhash64("row.text", F.lit(1)).alias("text_id")]


def _lines(rows: DataFrame) -> DataFrame:
    """``doc``, ``text_id``, ``at`` (place among lines with words), ``line``, ``id`` and ``words`` of each line with words."""
    described = F.transform(
        F.split("row.text", "\n"),
        lambda text, i: F.struct(i.alias("line"), F.xxhash64(text).alias("id"), F.regexp_count(text, F.lit(r"[^ \t\r\x0B\f]+")).alias("words")),
    )
    spoken = F.filter(described, lambda line: line["words"] > 0)
    # the outer form spares Spark a filter that would describe every line twice
    rows = rows.select(*_text_id(), "row.doc_id", F.posexplode_outer(spoken).alias("at", "found")).filter("at is not null")
    return rows.select("doc", "text_id", "doc_id", "at", "found.*")


def repeated_lines(docs: DataFrame, folder: str, min_words: int) -> DataFrame:
    """``doc``, ``text_id`` and ``gone`` (places of lines to delete) of each text with a later copy of a run."""
    rows = docs.filter("text is not null").select(F.struct("doc_id", "text").alias("row"))
    lines = materialize(_lines(rows), f"{folder}/lines")
    often = materialize(lines.groupBy("id").count().filter("count > 1").select("id"), f"{folder}/often")
    lines = lines.join(often, "id", "left_semi").dropDuplicates(["doc", "text_id", "at"])
    text = Window.partitionBy("doc", "text_id").orderBy("at")
    lines = lines.withColumn("chain", F.col("at") - F.row_number().over(text)).withColumn("until", F.sum("words").over(text))
    lines = materialize(lines.withColumn("before", F.col("until") - F.col("words")), f"{folder}/repeated")

    # shortest windows of min_words words that start at a line, and that end at one
    chain = Window.partitionBy("doc", "text_id", "chain")
    ahead = chain.orderBy("before").rangeBetween(0, min_words - 1)
    back = chain.orderBy("until").rangeBetween(1 - min_words, 0)
    both = lines.select(
        "doc", "text_id", "doc_id", "at",
        F.count("*").over(ahead).cast("int").alias("next"), F.sum("words").over(ahead).alias("next_words"),
        F.count("*").over(back).cast("int").alias("last"), F.sum("words").over(back).alias("last_words"),
    )
    onward = F.when(F.col("next_words") >= min_words, F.struct("at", F.col("next").alias("size")))
    behind = F.when(F.col("last_words") >= min_words, F.struct((F.col("at") - F.col("last") + 1).alias("at"), F.col("last").alias("size")))
    windows = both.select("doc", "text_id", "doc_id", F.explode(F.array_compact(F.array_distinct(F.array(onward, behind)))).alias("run"))
    windows = windows.select("doc", "text_id", "doc_id", "run.*").distinct().withColumn("level", F.floor(F.log2("size")).cast("int"))
    windows = materialize(windows, f"{folder}/windows")
    levels = windows.agg(F.max("level")).first()[0]
    if levels is None:
        return windows.select("doc", "text_id", F.array("at").alias("gone"))

    # ranks by the first 2 ** level lines
    ranks = lines.select("doc", "text_id", "at", F.col("id").alias("rank"))
    found = [ranks.withColumn("level", F.lit(0))]
    for level in range(1, levels + 1):
        behind = ranks.select("doc", "text_id", (F.col("at") - 2 ** (level - 1)).alias("at"), F.col("rank").alias("next"))
        pairs = materialize(ranks.join(behind, ["doc", "text_id", "at"]), f"{folder}/pairs-{level}")
        order = pairs.select("rank", "next").distinct().repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
        order = materialize(order.withColumn("order", F.monotonically_increasing_id()), f"{folder}/order-{level}")
        ranks = pairs.join(order, ["rank", "next"]).select("doc", "text_id", "at", F.col("order").alias("rank"))
        ranks = materialize(ranks, f"{folder}/ranks-{level}")
        found.append(ranks.withColumn("level", F.lit(level)))
    ranks = found[0]
    for more in found[1:]:
        ranks = ranks.unionByName(more)

    first = ranks.withColumnRenamed("rank", "first")
    second = ranks.select("doc", "text_id", "level", F.col("at").alias("tail"), F.col("rank").alias("second"))
    named = windows.join(first, ["doc", "text_id", "at", "level"]).withColumn("tail", F.expr("at + size - shiftleft(1, level)"))
    named = named.join(second, ["doc", "text_id", "tail", "level"])
    spot = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc", "text_id", "at").alias("spot")
    named = materialize(named.select("doc", "text_id", "at", "size", "first", "second", spot), f"{folder}/named")
    runs = ["size", "first", "second"]
    earliest = named.groupBy(*runs).agg(F.min("spot").alias("earliest"), F.count("*").alias("copies")).filter("copies > 1")
    earliest = materialize(earliest, f"{folder}/earliest")
    later = named.join(earliest, runs).filter("spot != earliest")
    # a copy that overlaps the first one leaves it whole
    same = (F.col("doc") == F.col("earliest.doc")) & (F.col("text_id") == F.col("earliest.text_id"))
    start = F.when(same, F.greatest("at", F.col("earliest.at") + F.col("size"))).otherwise(F.col("at"))
    later = later.select("doc", "text_id", F.explode(F.sequence(start, F.col("at") + F.col("size") - 1)).alias("at")).distinct()
    gone = later.join(lines.select("doc", "text_id", "at", "line"), ["doc", "text_id", "at"])
    return gone.groupBy("doc", "text_id").agg(F.collect_set("line").alias("gone"))


def _may_be_among(keys: DataFrame, folder: str) -> tuple[Column, Column]:
    """Two tests of a row's ``doc`` and ``text_id``: true if they may be among ``keys``, and true if they aren't.

    The bitmap has a fixed size. The more keys, the more rows pass the first test in vain."""
    bit = F.pmod(F.xxhash64("doc", "text_id"), F.lit(64 * MAP_WORDS))
    word, place = F.floor(bit / 64), (bit % 64).cast("int")
    set_bits = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("bits"))
    empty = keys.sparkSession.range(MAP_WORDS).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = materialize(set_bits.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits")), f"{folder}/bitmap")
    bitmap = words.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda entry: entry["bits"]))
    found = F.getbit(F.get(bitmap.scalar(), word.cast("int")), place)
    return found == 1, found == 0


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of ``text``, and ``removed_lines``.

    A run of consecutive lines with ``min_words`` words or more stays where the smallest ``doc_id`` has it
    (null last; within a text, at its first place) and goes everywhere else; of a copy that overlaps the first
    one, only the lines beyond it go. Shorter repeated runs, blank
    lines and null or empty texts stay as they are. Rows that repeat both ``doc_id`` and ``text`` are
    one document and are treated alike. All columns pass through, whatever their names; a
    column named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    gone = materialize(repeated_lines(docs, folder := run_dir(docs.sparkSession, "line_dedup"), min_words), f"{folder}/gone")
    rows = docs.select(F.struct("*").alias("row")).select("row", *_text_id())
    losing, whole = _may_be_among(gone, folder)
    joined = rows.filter(losing).join(gone, ["doc", "text_id"], "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]
    shortened = joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
    return shortened.unionByName(rows.filter(whole).select("row.*", F.lit(0).alias("removed_lines")))
