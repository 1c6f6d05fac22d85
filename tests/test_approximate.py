"""Approximate and sampled queries checked against exact answers and their
stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from lakeshape.plans.bikes import jobs as bikes
from lakeshape.plans.sales import star
from tests.compare import duck


def test_customers_per_month_within_five_percent(spark, odd):
    got = {(r.Year, r.Month, r.SalesRegion): r.customers for r in star.sales_customers_per_month_approx(spark, odd).collect()}
    _, exact = duck(odd, """
        SELECT d.Year, d.Month, c.CountryRegion, COUNT(DISTINCT f.CustomerKey)
        FROM fact_sales_order f JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
        JOIN dim_customer c ON f.CustomerKey = c.CustomerKey GROUP BY 1, 2, 3""")
    want = {(y, m, r): n for y, m, r, n in exact}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_order_value_quantiles_rank_error(spark, odd):
    got = {r.year: (r.p50, r.p90, r.p99) for r in star.sales_order_value_quantiles_approx(spark, odd).collect()}
    _, rows = duck(odd, """
        SELECT CAST(MIN(SalesOrderDateKey) // 10000 AS INTEGER), SUM(SalesTotal) FROM fact_sales_order
        GROUP BY SalesOrderKey HAVING SUM(SalesTotal) IS NOT NULL""")
    by_year: dict[int, list[float]] = {}
    for y, v in rows:
        by_year.setdefault(y, []).append(float(v))
    assert got.keys() == by_year.keys()
    for y, values in by_year.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[y]):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_stratified_sample_is_sub_bag_within_bounds_and_repeatable(spark, sf001):
    sample = star.sales_stratified_sample(spark, sf001)
    rows = sample.collect()
    again = star.sales_stratified_sample(spark, sf001).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    _, population = duck(sf001, """
        SELECT f.SalesOrderKey, f.ProductKey, f.CustomerKey, d.Year, d.Month, c.CountryRegion, f.SalesTotal
        FROM fact_sales_order f JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
        JOIN dim_customer c ON f.CustomerKey = c.CustomerKey""")
    pop = Counter(tuple(int(v) if hasattr(v, "as_tuple") else v for v in r) for r in population)
    got = Counter(tuple(int(v) if hasattr(v, "as_tuple") else v for v in r) for r in rows)
    assert not (got - pop)
    per_region = Counter(r[5] for r in population)
    kept = Counter(r[5] for r in rows)
    for region, n in per_region.items():
        assert abs(kept[region] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1e-9, region


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def draw(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        return Counter(map(tuple, star.sales_stratified_sample(spark, sf001).collect()))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        assert draw("100k") == draw("10m")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_heavy_streets_and_docks(spark, odd):
    readings = bikes.readings(spark, odd)
    exact = Counter({r.Street: r.n for r in readings.filter(F.col("Street").isNotNull()).groupBy("Street").agg(F.count(F.lit(1)).alias("n")).collect()})
    top = {r.Street: r.readings for r in bikes.bike_heavy_streets_approx(spark, odd).collect()}
    assert len(top) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    assert all(abs(top[s] - exact[s]) <= 0.01 * exact[s] for s in top)
    assert all(s in top for s, n in exact.items() if n > 1.01 * tenth)
    assert all(exact[s] >= 0.99 * tenth for s in top)
    docks = {(r.Street, r.hour_start): r.docks for r in bikes.bike_docks_per_street_approx(spark, odd).collect()}
    truth = {
        (r.Street, r.hour_start): r.n
        for r in readings.groupBy("Street", F.date_trunc("hour", "arrival_time").alias("hour_start"))
        .agg(F.count_distinct("BikepointID").alias("n"))
        .collect()
    }
    assert docks.keys() == truth.keys()
    assert all(abs(docks[k] - n) <= round(0.05 * n) + 0.5 for k, n in truth.items())
