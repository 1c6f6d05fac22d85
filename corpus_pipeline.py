"""Documents to training tokens: toxic texts out, repeated runs out, one of each group of near duplicates,
no benchmark items, then subword ids.

Each stage takes ``(spark, docs, base)``: the documents its predecessor kept and the folder of the
landed tables. Stages before the last return the columns of ``documents``. What a stage returns is
written as Parquet in the shared folder before the next one reads it.

A row is known by its ``doc_id`` and text together, so rows that share an id or have none are told apart. All
columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm import decontamination, line_dedup, ngram_join, subword, toxicity
from lakeshape.llm.words import release_memory
from lakeshape.session import materialize, run_dir
from lakeshape.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole documents as ``row``, with a ``key`` from id and text."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not call toxic."""
    model = toxicity.train_classifier(docs, read_table(spark, base, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score_toxicity(rows, model).filter("toxicity < 0.5").select("row.*")


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the runs an earlier one has too; a document of which nothing is left goes."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    kept = line_dedup.drop_repeated_runs(docs.select("doc_id", "text", F.struct(*rest).alias("rest")))
    changed = F.col("removed_lines") > 0
    kept = kept.filter(~F.coalesce(changed & (F.trim("text") == ""), F.lit(False)))
    length = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("rest.n_chars")).alias("n_chars")
    own = {"text": F.col("text"), "n_chars": length}
    return kept.select(*[own.get(name, F.col(f"rest.`{name}`")) for name in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest ``doc_id`` (null last), once."""
    folder = run_dir(spark, "pipeline")
    rows = _keyed(docs)
    groups = ngram_join.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
    names = rows.select("key", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key").alias("name")).groupBy("key").agg(F.min("name").alias("name"))
    groups = materialize(groups.join(names, "key"), f"{folder}/groups")
    first = groups.groupBy("group").agg(F.min("name").alias("first"), F.max("name").alias("last")).filter("first != last")
    later = groups.join(first, "group").filter("key != first.key").select("key")
    rows = rows.join(materialize(later, f"{folder}/later"), "key", "left_anti")
    repeated = groups.filter("copies > 1").select("key")
    if not repeated.isEmpty():
        once = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
        rows = rows.join(repeated, "key", "left_anti").select("key", "row").unionByName(once)
    return rows.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    release_memory()  # of the tables that the search for near duplicates needed
    rows = _keyed(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), read_table(spark, base, "benchmark"))
    leaks = materialize(leaks.select(F.col("doc_id").alias("key")).distinct(), f"{run_dir(spark, 'pipeline')}/leaks")
    return rows.join(leaks, "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Subword ids of each document."""
    return subword.encode_documents(docs, keep=["token_ids"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_runs),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("subword encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, base, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, base), f"{folder}/{i}")
    return docs
