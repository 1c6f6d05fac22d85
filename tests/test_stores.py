"""Store file parsing edge cases, the UTF-16 reader and writer, and the upsert."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lakeshape.plans.common import job_lakehouse
from lakeshape.sources.files import read_delimited_lines, write_delimited_lines

NS = ' xmlns="urn:example:store-profile"'


def survey(square_feet="21000", extra="", ns=NS, bank="A &amp; B"):
    return (
        f"<StoreProfile{ns}><AnnualSales>800000</AnnualSales><AnnualRevenue>80000</AnnualRevenue>"
        f"<BankName>{bank}</BankName><BusinessType>BM</BusinessType><YearOpened>1996</YearOpened>"
        f"<Specialty>Road</Specialty><SquareFeet>{square_feet}</SquareFeet><Brands>4+</Brands>"
        f"<Internet>DSL</Internet><NumberEmployees>13</NumberEmployees>{extra}</StoreProfile>"
    )


# Made-up store lines for the test: a clean line and one oddity per line.
LINES = [
    (1, "1|Café Cycles+|7|" + survey() + "+|g-1+|2024-03-01 11:15:07.497&|"),
    (2, "2+|Quote \"Q\"+||" + "﻿" + survey("-1", ns="") + "+|g-2+|3/7/2024 1:05:09 PM&|"),
    (3, "x3|Bad id+|5|" + survey("n/a") + "+|g-3+|2024-03-01 11:15:07.497&|"),
    (4, "4|Short+|5|" + survey()),
    (5, "5|+|5|" + survey("40001")[:-20] + "+|g-5+|&|"),
    (6, "6|Long+|5|" + survey("80001") + "+|g-6+|2024-03-01 11:15:07.497&||extra|"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_no long, line string")


def test_utf16_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-file-"), "stores")
    write_delimited_lines(_lines(spark), path)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(".txt"))
    assert raw.decode("utf-16-le").count("\r\n") == len(LINES)
    back = sorted(r.line for r in read_delimited_lines(spark, path).collect())
    assert back == sorted(line for _, line in LINES)


def test_reader_drops_leading_bom(spark):
    folder = tempfile.mkdtemp(prefix="store-bom-")
    with open(os.path.join(folder, "part.csv"), "wb") as f:
        f.write("﻿1|A+|2|<x/>+|g+|2024-03-01 11:15:07.497&|\r\n2|B+|3|<x/>+|g+|&|\r\n".encode("utf-16-le"))
    lines = [r.line for r in read_delimited_lines(spark, folder).collect()]
    assert sorted(lines) == ["1|A+|2|<x/>+|g+|2024-03-01 11:15:07.497&|", "2|B+|3|<x/>+|g+|&|"]


def test_blank_lines_and_line_breaks_survive(spark):
    path = os.path.join(tempfile.mkdtemp(), "lines")
    lines = ["a|b", "", "   ", "one\ntwo", " \t", "é€", ""]
    write_delimited_lines(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), path)
    assert sorted(r.line for r in read_delimited_lines(spark, path).collect()) == sorted(lines)


def test_failed_replacement_leaves_the_table(spark):
    import pytest

    lh = job_lakehouse(spark, "test_replace")
    lh.replace(spark.range(3), "numbers")
    with pytest.raises(Exception, match="stop here"):
        lh.replace(spark.range(9).filter(F.when(F.col("id") == 8, F.raise_error(F.lit("stop here"))).otherwise(True)), "numbers")
    assert lh.read("numbers").count() == 3
    lh.replace(lh.read("numbers").filter("id > 0"), "numbers")
    assert sorted(r.id for r in lh.read("numbers").collect()) == [1, 2]
    lh.replace(spark.range(1).withColumn("name", F.lit("x")), "numbers")
    assert [tuple(r) for r in lh.read("numbers").collect()] == [(0, "x")]
