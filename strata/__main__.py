"""Command line: list the jobs, or run one over a folder of source tables.

    python -m strata list
    python -m strata run delivery_avg /data/tables --show 20
    python -m strata run cdc_replay_batch /data/tables --out /data/out/replica
"""

from __future__ import annotations

import argparse
import sys

from strata.plans import alarms, catalog, cdc, medallion, rental_layers, rentals, retail, rules, star

# Jobs a user can run by name: each takes (spark, folder of source tables).
JOBS = {
    "bronze_ingest_orders": medallion.bronze_ingest_orders,
    "bronze_ingest_history": medallion.bronze_ingest_history,
    "silver_all_orders": medallion.silver_all_orders,
    "silver_incremental_refresh": medallion.silver_incremental_refresh,
    "gold_delivery_avg": medallion.gold_delivery_avg,
    "gold_delivery_count": medallion.gold_delivery_count,
    "medallion_daily_run": medallion.medallion_daily_run,
    "delivery_times": retail.delivery_times,
    "delivery_avg": retail.delivery_avg,
    "delivery_count": retail.delivery_count,
    "top_branches": retail.top_branches,
    "delivery_daily_by_branch": retail.delivery_daily_by_branch,
    "delivery_time_quantiles": retail.delivery_time_quantiles,
    "delivery_sla_breaches": retail.delivery_sla_breaches,
    "latest_order_status": retail.latest_order_status,
    "open_orders_by_branch": retail.open_orders_by_branch,
    "order_status_funnel": retail.order_status_funnel,
    "open_order_arrivals": retail.open_order_arrivals,
    "order_status_transitions": retail.order_status_transitions,
    "source_high_water_marks": retail.source_high_water_marks,
    "alarm_stream_ingest": alarms.alarm_stream_ingest,
    "alarm_quarantine": alarms.alarm_quarantine,
    "alarm_counts_by_node": alarms.alarm_counts_by_node,
    "alarm_counts_by_type": alarms.alarm_counts_by_type,
    "alarm_counts_by_node_and_type": alarms.alarm_counts_by_node_and_type,
    "alarm_timeline_hourly": alarms.alarm_timeline_hourly,
    "alarm_timeline_by_node": alarms.alarm_timeline_by_node,
    "alarm_retries_removed": alarms.alarm_retries_removed,
    "alarm_timeline_watermarked": alarms.alarm_timeline_watermarked,
    "alarm_late_arrivals": alarms.alarm_late_arrivals,
    "alarm_threshold_alerts": alarms.alarm_threshold_alerts,
    "alarm_top_types_per_node": alarms.alarm_top_types_per_node,
    "alarm_node_activity": alarms.alarm_node_activity,
    "alarm_repeat_bursts": alarms.alarm_repeat_bursts,
    "alarm_assign_ids": alarms.alarm_assign_ids,
    "alarm_publish_json": alarms.alarm_publish_json,
    "cdc_unnest_changes": cdc.cdc_unnest_changes,
    "cdc_change_counts": cdc.cdc_change_counts,
    "cdc_decode_requests": cdc.cdc_decode_requests,
    "cdc_key_changes": cdc.cdc_key_changes,
    "cdc_relay_changes": cdc.cdc_relay_changes,
    "cdc_replay_batch": cdc.cdc_replay_batch,
    "cdc_rejected_changes": cdc.cdc_rejected_changes,
    "cdc_replica_as_of": cdc.cdc_replica_as_of,
    "cdc_replica_history": cdc.cdc_replica_history,
    "cdc_net_changes": cdc.cdc_net_changes,
    "cdc_replica_reconcile": cdc.cdc_replica_reconcile,
    "cdc_replicate": cdc.cdc_replicate,
    "cdc_cascade_note_keys": cdc.cdc_cascade_note_keys,
    "star_schema_load": star.star_schema_load,
    "star_incremental_load": star.star_incremental_load,
    "rental_by_category_refresh": star.rental_by_category_refresh,
    "payment_monthly_partitions": star.payment_monthly_partitions,
    "star_dim_customers": rentals.star_dim_customers,
    "star_dim_films": rentals.star_dim_films,
    "star_fact_sales": rentals.star_fact_sales,
    "fact_sales_preview": rentals.fact_sales_preview,
    "film_revenue_top10": rentals.film_revenue_top10,
    "customer_debt_ageing": rentals.customer_debt_ageing,
    "overdue_call_list": rentals.overdue_call_list,
    "film_store_stockouts": rentals.film_store_stockouts,
    "star_load_audit": rentals.star_load_audit,
    "customer_cohort_retention": rentals.customer_cohort_retention,
    "rental_medallion_run": rental_layers.rental_medallion_run,
    "customer_balance": rentals.customer_balance,
    "customer_balance_at": catalog.customer_balance_at,
    "branch_hourly_orders": retail.branch_hourly_orders,
    "rewards_report": rentals.rewards_report,
    "inventory_in_stock": rentals.inventory_in_stock,
    "inventory_held_by_customer": rentals.inventory_held_by_customer,
    "film_in_stock": rentals.film_in_stock,
    "film_not_in_stock": rentals.film_not_in_stock,
    "available_copies_by_film_store": rentals.available_copies_by_film_store,
    "film_categories_concat": rentals.film_categories_concat,
    "sales_by_film_category": rentals.sales_by_film_category,
    "monthly_revenue_by_category": rentals.monthly_revenue_by_category,
    "rental_overdue_days": rentals.rental_overdue_days,
    "rental_utilisation": rentals.rental_utilisation,
    "customer_revenue_summary": rentals.customer_revenue_summary,
    "payment_id_repeats": rentals.payment_id_repeats,
    "film_fulltext_terms": rentals.film_fulltext_terms,
    "primary_key_violations": rules.primary_key_violations,
    "foreign_key_violations": rules.foreign_key_violations,
    "domain_violations": rules.domain_violations,
    "sql_catalog_registration": catalog.sql_catalog_registration,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of source tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base", help="folder holding <table>.parquet source tables")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from strata.session import build_session
    spark = build_session(app_name=f"strata-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
