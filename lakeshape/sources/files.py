"""Delimited text files: the tab-separated projection file and the UTF-16 store file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated file with a header; every column is text, names and values keep
    their spaces (no schema inference, no trimming)."""
    return (
        spark.read.option("header", "true")
        .option("sep", "\t")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_delimited_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-16LE", line_sep: str = "\r\n"
) -> DataFrame:
    """Read a text file in ``encoding`` as one ``line`` column, one row per line.

    The fields are split later with Spark expressions, so quoting, escapes and
    field counts never reach the file parser. Empty and blank lines are rows too.
    An explicit line separator keeps the file splittable across tasks; a byte-order
    mark is dropped. Bytes that are no text in ``encoding`` fail the job.
    """
    # The text reader finds the separator in the encoding but hands the line's bytes over as they are.
    lines = spark.read.option("encoding", encoding).option("lineSep", line_sep).text(path)
    text = F.decode(F.col("value").cast("binary"), encoding)
    return lines.select(F.regexp_replace(text, "^\ufeff", "").alias("line"))


def write_delimited_lines(df: DataFrame, path: str, encoding: str = "UTF-16LE", line_sep: str = "\r\n") -> None:
    """Write the ``line`` column of ``df`` as text in ``encoding``, one line per row,
    with no quoting: the inverse of :func:`read_delimited_lines`."""
    # The text writer encodes the separator but writes the line's bytes as they are.
    encoded = df.select(F.encode("line", encoding).cast("string").alias("value"))
    encoded.write.mode("overwrite").option("encoding", encoding).option("lineSep", line_sep).text(path)
