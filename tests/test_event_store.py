"""Order events received from a stream. The messages are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshape.plans.common import job_lakehouse
from lakeshape.plans.orders import jobs as orders
from lakeshape.streaming import events
from lakeshape.streaming import jobs as streams
from lakeshape.streaming.events import read_messages, start_event_store
from tests.replay import bag


def send(spark, folder: str, messages: list[str]) -> None:
    spark.createDataFrame([(m.encode(),) for m in messages], "payload binary").coalesce(1).write.mode("append").parquet(folder)


def receive(spark, lh, folder: str) -> list[tuple]:
    messages = read_messages(spark, "parquet", {"path": folder}, "payload binary", "payload")
    start_event_store(messages, lh, f"{lh.root}/_checkpoints/events").awaitTermination()
    return [tuple(r)[:6] for r in spark.sql(f"SELECT * FROM {lh.name('order_events')}").collect()]


def test_fields_are_typed_and_text_is_kept(spark, tmp_path):
    lh = job_lakehouse(spark, "test_events")
    send(spark, str(tmp_path), [
        '{"operation":"insert","order_id":7,"customer":"Ann \\"é\\"\\n日本","amount":0.1,"status":" Open ","eventTime":"2024-02-29T23:59:59.123Z"}',
        '{"operation":"delete","order_id":8}',
        '{"operation":"delete","order_id":8}',
        "no event",
    ])
    when = dt.datetime(2024, 2, 29, 23, 59, 59, 123000)
    gone = ("delete", 8, None, None, None, None)
    assert bag(receive(spark, lh, str(tmp_path))) == bag([("insert", 7, 'Ann "é"\n日本', 0.1, " Open ", when), gone, gone, (None,) * 6])


def test_restarts_neither_lose_nor_repeat_events(spark, tmp_path, monkeypatch):
    lh = job_lakehouse(spark, "test_event_restart")
    sent = [f'{{"operation":"insert","order_id":{i}}}' for i in range(5)]
    send(spark, str(tmp_path), sent[:2])
    assert len(receive(spark, lh, str(tmp_path))) == 2
    assert len(receive(spark, lh, str(tmp_path))) == 2
    send(spark, str(tmp_path), sent[2:])
    write = events.write_batch

    def stops_after_writing(*args):
        write(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(events, "write_batch", stops_after_writing)
    with pytest.raises(Exception, match="stopped"):
        receive(spark, lh, str(tmp_path))
    monkeypatch.setattr(events, "write_batch", write)
    assert sorted(r[1] for r in receive(spark, lh, str(tmp_path))) == [0, 1, 2, 3, 4]


def test_stored_events_are_the_recorded_changes(spark, odd):
    lh = job_lakehouse(spark, "test_order_events")
    kept = orders.change_feed(spark, odd).filter(F.col("_change_type").isin("insert", "update_postimage", "delete"))
    want = bag(map(tuple, kept.select("_change_type", *orders.ORDERS.columns, F.date_trunc("millisecond", "_commit_timestamp")).collect()))
    for _ in range(2):  # the second run finds nothing new
        assert bag(map(tuple, streams.order_event_store(spark, odd, lh).collect())) == want
    assert spark.table("order_events").count() == sum(want.values())


def test_a_second_run_of_the_bike_stream_adds_nothing(spark, odd):
    lh = job_lakehouse(spark, "test_bike_names")
    first = bag(map(tuple, streams.bike_street_window_sums(spark, odd, lh).collect()))
    assert bag(map(tuple, streams.bike_street_window_sums(spark, odd, lh).collect())) == first
    assert bag(map(tuple, spark.newSession().sql("SELECT Street, SUM_No_Bikes, Window_End_Time FROM bikes_by_street").collect())) == first
