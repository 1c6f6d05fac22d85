"""Queries over the landed tables, one for each operator, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm import (
    curve_shards,
    decontamination,
    line_dedup,
    line_quality,
    ngram_join,
    packing,
    page_text,
    periodic_runs,
    ranked_search,
    state_model,
    subword,
    toxicity,
    vector_join,
)
from lakeshape.llm.labelled import bucket
from lakeshape.sources.tables import read_table

SHARDS = 24


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the four fifths of labels that are not held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = bucket("doc_id", 5) == 0
    model = toxicity.train_classifier(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the three quarters of labels that are not held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = bucket("doc_id", 4) == 2
    field = line_quality.train_field(docs, labels.filter(~held_out))
    scored = line_quality.score_quality(docs.select("doc_id", "text"), field)
    good = (F.col("line_quality") >= line_quality.CUT).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("line_quality").alias("score"), good.alias("predicted"))


def subword_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return subword.encode_documents(read_table(spark, base, "documents"), keep=())


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and place in it, along a curve through source, language and length."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = curve_shards.shard_by_curve(docs, ["source", "lang", "size"], SHARDS, ["text_crc32", "doc_id"])
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, base, "documents")
    return state_model.score_documents(docs, bucket("doc_id", 7) != 2)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    docs, items = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    return decontamination.find_leaks(docs, items).drop("text_id")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the line runs that an earlier one has too."""
    return line_dedup.drop_repeated_runs(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, base, "pages"))


def near_vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return vector_join.near_vectors(read_table(spark, base, "embeddings"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), keep_ids=False)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with the most periods, and digests of
    the list of runs and of the text without their repetitions."""
    found = periodic_runs.collapse_runs(docs).withColumn("most", periodic_runs.most_repeated("runs"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
