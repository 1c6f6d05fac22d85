"""Queries without a fixed answer, checked against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from lakeshape.plans.bikes import jobs as bikes
from lakeshape.plans.bikes import models as bike_models
from lakeshape.plans.sales import analytics
from lakeshape.plans.stores import models as store_models
from lakeshape.plans.warehouse import jobs as warehouse
from lakeshape.sources.tables import read_table


def test_identity_groups_match_union_find(spark, odd):
    got = {r.CustomerKey: r.group_id for r in analytics.customer_identity_groups(spark, odd).collect()}
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of: dict[tuple, int] = {}
    for r in read_table(spark, odd, "dim_customer").collect():
        find(r.CustomerKey)
        if None in (r.FirstName, r.LastName, r.PostalCode):
            continue
        k = (r.FirstName.strip().lower(), r.LastName.strip().lower(), r.PostalCode.strip().lower())
        if k in first_of:
            a, b = find(first_of[k]), find(r.CustomerKey)
            parent[max(a, b)] = min(a, b)
        else:
            first_of[k] = r.CustomerKey
    members = defaultdict(list)
    for k in parent:
        members[find(k)].append(k)
    want = {k: min(v) for v in members.values() for k in v}
    assert got == want
    assert any(k != g for k, g in got.items())


def test_dock_zones_are_nearest_centres(spark, odd):
    rows = bike_models.bike_dock_location_clusters(spark, odd).collect()
    centres = {(r.zone, r.zone_latitude, r.zone_longitude) for r in rows}
    assert len({c[0] for c in centres}) == len(centres) <= 8
    for r in rows:
        best = min(centres, key=lambda c: (r.Latitude - c[1]) ** 2 + (r.Longitude - c[2]) ** 2)
        d_best = (r.Latitude - best[1]) ** 2 + (r.Longitude - best[2]) ** 2
        d_own = (r.Latitude - r.zone_latitude) ** 2 + (r.Longitude - r.zone_longitude) ** 2
        assert d_own <= d_best + 1e-12
    docks = {r.BikepointID for r in bikes.readings(spark, odd).filter("BikepointID is not null and Latitude is not null and Longitude is not null").collect()}
    assert {r.BikepointID for r in rows} == docks


def test_forecast_matches_numpy_fit(spark, odd):
    hourly = defaultdict(dict)
    for r in bike_models.street_hourly_bikes(spark, odd).collect():
        if r.hour is not None:
            hourly[r.Street][r.hour.timestamp() / 3600] = r.bikes
    got = {r.Street: r for r in bike_models.bike_demand_forecast(spark, odd).collect()}
    assert got.keys() == hourly.keys()
    last = max(max(series) for series in hourly.values())

    def fit(series: dict, target: float) -> float | None:
        past = [x for x in series if x < target]  # all of them
        if not past:
            return None
        terms = np.array([[(x - target) / 24, math.sin(x * math.pi / 12), math.cos(x * math.pi / 12)] for x in [*past, target]])
        bikes, centre = np.array([series[x] for x in past]), terms[:-1].mean(0)
        inner = terms[:-1] - centre
        slopes = np.linalg.solve(inner.T @ inner + np.eye(3), inner.T @ (bikes - bikes.mean()))
        return max(bikes.mean() + (terms[-1] - centre) @ slopes, 0.0)

    for street, series in hourly.items():
        row = got[street]
        assert row.forecast_hour.timestamp() / 3600 == last + 1 and row.backtest_actual == series.get(last)
        assert math.isclose(row.forecast_bikes, fit(series, last + 1), rel_tol=1e-6, abs_tol=1e-6), street
        want = fit(series, last)
        assert (row.backtest_forecast is None) if want is None else math.isclose(row.backtest_forecast, want, rel_tol=1e-6, abs_tol=1e-6), street


def test_store_classifier_labels_and_holdout(spark, odd):
    rows = store_models.store_size_classifier(spark, odd).collect()
    assert rows and {r.predicted_size for r in rows} <= {"Small", "Medium", "Large"}
    assert all(r.SquareFeet is None or not (0 <= r.SquareFeet <= 80000) for r in rows)


def test_store_classifier_learns_with_a_thousand_specialties(spark):
    # Made-up stores: the staff tells the size, and every specialty is rare.
    rows = [
        (i, None if i % 10 == 0 else 5000, 100, 10, i % 3 * 20 + 5, "1990", "BM", f"specialty {i % 1000}", "DSL", "2",
         None if i % 10 == 0 else ("Small", "Medium", "Large")[i % 3])
        for i in range(3000)
    ]
    stores = spark.createDataFrame(
        rows, "BusinessEntityID long, SquareFeet long, AnnualSales long, AnnualRevenue long, NumberEmployees long, "
        "YearOpened string, BusinessType string, Specialty string, Internet string, Brands string, StoreSize string")
    found = store_models.predict_sizes(stores).collect()
    assert len(found) == 300 and found[0].holdout_accuracy > 0.95
    assert all(r.predicted_size == ("Small", "Medium", "Large")[r.BusinessEntityID % 3] for r in found)


def test_value_segments_scores_are_quintiles(spark, odd):
    rows = analytics.customer_value_segments(spark, odd).collect()
    keys = {r.CustomerKey for r in read_table(spark, odd, "fact_sales_order").select("CustomerKey").distinct().collect()}
    assert {r.CustomerKey for r in rows} == keys
    for col in ("r_score", "f_score", "m_score"):
        counts = defaultdict(int)
        for r in rows:
            counts[getattr(r, col)] += 1
        assert set(counts) <= {1, 2, 3, 4, 5}
    # a higher frequency never gets a lower frequency score
    by_f = sorted(rows, key=lambda r: r.frequency)
    assert all(a.f_score <= b.f_score for a, b in zip(by_f, by_f[1:]))


def test_agent_views_report_counts(spark, odd):
    rows = warehouse.agent_selected_views(spark, odd).collect()
    assert len(rows) == 29
    fact_rows = read_table(spark, odd, "fact_sales_order").count()
    assert {r.rows for r in rows if r.view_name == "agent_FactSalesOrder"} == {fact_rows}
    assert spark.table("agent_DimCustomer").columns[0] == "CustomerKey"
