"""Message text survives parsing and relaying whole. The messages are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshape.functions.json import parse_json_object
from lakeshape.streaming.relay import read_relayed, start_relay


@pytest.mark.parametrize(
    ("body", "valid"),
    [
        ('{"a":1}', True),
        (' {"a":\n1} ', True),
        ('{"a":1} junk', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1}]', False),
        ('{"a":1},"end of body"', False),
        ('{"a":1', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_only_whole_objects_parse(spark, body, valid):
    rows = spark.createDataFrame([(body,)], "body string")
    assert rows.select(parse_json_object("body").isNotNull()).first()[0] is valid


def test_relay_keeps_line_breaks(spark, tmp_path):
    bodies = ['{"a":\n1}', '{"b":\r\n2}', "plain"]
    spark.createDataFrame([(b,) for b in bodies], "body string").coalesce(1).write.parquet(f"{tmp_path}/in")
    messages = spark.readStream.schema("body string").parquet(f"{tmp_path}/in")
    start_relay(messages, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r.value for r in read_relayed(spark, f"{tmp_path}/out").collect()) == sorted(bodies)
