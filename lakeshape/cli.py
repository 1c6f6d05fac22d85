"""Command-line runner: ``python -m lakeshape.cli list`` and
``python -m lakeshape.cli run NAME BASE OUT`` (writes the result as Parquet).

``BASE`` is the folder of landed ``<table>.parquet`` files. Tables the job
leaves behind go below ``spark.checkpoint.dir``, which the session must name.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeshape.plans.bikes import jobs as bikes
from lakeshape.plans.bikes import models as bike_models
from lakeshape.plans.orders import jobs as orders
from lakeshape.plans.population import jobs as population
from lakeshape.plans.sales import analytics, star
from lakeshape.plans.stores import jobs as stores
from lakeshape.plans.stores import models as store_models
from lakeshape.plans.warehouse import jobs as warehouse
from lakeshape.plans.warehouse import publish
from lakeshape.session import apply_recommended_conf
from lakeshape.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sales_revenue_by_period_region": star.sales_revenue_by_period_region,
    "sales_revenue_by_year_region": star.sales_revenue_by_year_region,
    "sales_revenue_model_view": star.sales_revenue_model_view,
    "sales_region_cumulative_revenue": star.sales_region_cumulative_revenue,
    "sales_customers_per_month_approx": star.sales_customers_per_month_approx,
    "sales_revenue_by_category_month": star.sales_revenue_by_category_month,
    "sales_daily_revenue": star.sales_daily_revenue,
    "sales_revenue_by_weekday": star.sales_revenue_by_weekday,
    "sales_top_products_by_year": star.sales_top_products_by_year,
    "sales_order_totals": star.sales_order_totals,
    "sales_order_value_quantiles_approx": star.sales_order_value_quantiles_approx,
    "sales_orphan_facts": star.sales_orphan_facts,
    "sales_revenue_reconciliation": star.sales_revenue_reconciliation,
    "sales_revenue_conformed": star.sales_revenue_conformed,
    "sales_stratified_sample": star.sales_stratified_sample,
    "customer_duplicate_keys": star.customer_duplicate_keys,
    "customer_lifetime_revenue": star.customer_lifetime_revenue,
    "customer_identity_groups": analytics.customer_identity_groups,
    "customer_value_segments": analytics.customer_value_segments,
    "product_pair_counts": analytics.product_pair_counts,
    "customer_cohort_retention": analytics.customer_cohort_retention,
    "star_rule_violations": warehouse.star_rule_violations,
    "dim_customer_conform": warehouse.dim_customer_conform,
    "dim_product_conform": warehouse.dim_product_conform,
    "dim_date_conform": warehouse.dim_date_conform,
    "fact_sales_conform": warehouse.fact_sales_conform,
    "fact_sales_model_view": warehouse.fact_sales_model_view,
    "dim_customer_model_view": warehouse.dim_customer_model_view,
    "dim_date_model_view": warehouse.dim_date_model_view,
    "dim_product_model_view": warehouse.dim_product_model_view,
    "fact_sales_default_summary": warehouse.fact_sales_default_summary,
    "dim_date_default_summary": warehouse.dim_date_default_summary,
    "dim_customer_default_summary": warehouse.dim_customer_default_summary,
    "dim_product_default_summary": warehouse.dim_product_default_summary,
    "agent_selected_views": warehouse.agent_selected_views,
    "sales_warehouse_publish": publish.sales_warehouse_publish,
    "population_clean_load": population.population_clean_load,
    "population_baseline_trend": population.population_baseline_trend,
    "population_long": population.population_long,
    "population_trend_all": population.population_trend_all,
    "population_scenario_gap": population.population_scenario_gap,
    "population_growth_by_geo": population.population_growth_by_geo,
    "population_linear_trend": population.population_linear_trend,
    "population_cell_flags": population.population_cell_flags,
    "population_year_sums": population.population_year_sums,
    "population_age_structure": population.population_age_structure,
    "store_line_rejects": stores.store_line_rejects,
    "store_survey_upsert": stores.store_survey_upsert,
    "store_size_distribution": stores.store_size_distribution,
    "store_sales_by_specialty": stores.store_sales_by_specialty,
    "store_size_classifier": store_models.store_size_classifier,
    "order_change_capture": orders.order_change_capture,
    "order_table_snapshot": orders.order_table_snapshot,
    "order_table_at_version": orders.order_table_at_version,
    "order_feed_since_version": orders.order_feed_since_version,
    "order_change_audit": orders.order_change_audit,
    "order_table_history": orders.order_table_history,
    "order_net_changes": orders.order_net_changes,
    "order_status_summary": orders.order_status_summary,
    "order_table_properties": orders.order_table_properties,
    "order_row_history": orders.order_row_history,
    "order_change_replay_check": orders.order_change_replay_check,
    "order_status_flow": orders.order_status_flow,
    "order_event_store": streams.order_event_store,
    "order_change_events": streams.order_change_events,
    "order_change_stream_late_start": streams.order_change_stream_late_start,
    "bike_raw_ingest": streams.bike_raw_ingest,
    "bike_street_window_sums": streams.bike_street_window_sums,
    "bike_neighbourhood_window_sums": streams.bike_neighbourhood_window_sums,
    "bike_street_hourly_offset": streams.bike_street_hourly_offset,
    "bike_street_sliding_sums": streams.bike_street_sliding_sums,
    "bike_dock_latest": streams.bike_dock_latest,
    "event_relay": streams.event_relay,
    "bike_replayed_messages": bikes.bike_replayed_messages,
    "bike_feed_rejects": bikes.bike_feed_rejects,
    "bike_street_daily_totals": bikes.bike_street_daily_totals,
    "bike_availability_by_hour": bikes.bike_availability_by_hour,
    "bike_empty_dock_hours": bikes.bike_empty_dock_hours,
    "bike_docks_per_street_approx": bikes.bike_docks_per_street_approx,
    "bike_heavy_streets_approx": bikes.bike_heavy_streets_approx,
    "bike_late_readings": bikes.bike_late_readings,
    "bike_dock_changes": bikes.bike_dock_changes,
    "bike_nearest_stocked_dock": bikes.bike_nearest_stocked_dock,
    "bike_stream_lag": bikes.bike_stream_lag,
    "bike_dock_empty_spells": bikes.bike_dock_empty_spells,
    "bike_dock_location_clusters": bike_models.bike_dock_location_clusters,
    "bike_demand_forecast": bike_models.bike_demand_forecast,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshape", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("base", help="folder of landed <table>.parquet files")
    run.add_argument("out", help="folder to write the result to")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"lakeshape-{args.name}").getOrCreate()
    apply_recommended_conf(spark)
    JOBS[args.name](spark, args.base).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
