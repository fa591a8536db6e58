"""Queries with exact expected results, keyed by the name of their reference SQL."""

from tillhouse.analytics import queries as analytics
from tillhouse.curated import queries as curated
from tillhouse.governance import queries as governance
from tillhouse.ingest import queries as ingest
from tillhouse.plans import end_to_end
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

# Reports computed from the input tables in a single query plan.
REPORT_QUERIES = {
    "delivery_report": ingest.file_report,
    "exception_summary": quality.exception_summary,
    "customer_profiles": curated.customer_360,
    "fanout_audit": curated.customer_360_fanout_audit,
    "sales_spikes": governance.sales_spikes,
    "high_spenders": governance.high_spenders,
    "inactive_customers": governance.inactive_customers,
    "order_outliers": governance.order_outliers,
    "unsold_products": governance.unsold_products,
    "barely_active_customers": governance.barely_active_customers,
    "monthly_revenue_growth": analytics.monthly_revenue_growth,
    "churn_rate": analytics.churn_rate,
    "customer_segments": analytics.customer_segments,
    "category_revenue": analytics.category_revenue,
    "engagement_rate": analytics.engagement_rate,
    "top_customers": analytics.top_customers_by_revenue,
    "top_products": analytics.top_products_per_category,
    "category_trend": analytics.category_monthly_trend,
    "daily_trend": analytics.daily_sales_trend,
    "weekday_sales": analytics.sales_by_weekday,
    "sales_rollup": analytics.sales_mart_rollup,
    "order_reconciliation": analytics.order_total_reconciliation,
    "rfm_scores": analytics.customer_rfm_scores,
    "cohort_retention": analytics.signup_cohort_retention,
    "sessions": analytics.activity_sessions,
    "funnel": analytics.activity_funnel,
}

# Together, these queries cover every job that writes tables.
END_TO_END_QUERIES = {
    "published_measures": end_to_end.files_to_kpi_mart,
    "loaded_files": ingest.auto_ingest,
    "recovered_keys": quality.late_parent_retry,
    "kpi_history": analytics.kpi_mart_refresh,
    "profiles_by_run": curated.customer_360_load_run,
    "feed_slots": streaming.feed_five_minute_counts,
    "churn_watch": streaming.churn_watch,
    "paths_by_pattern": ingest.ingest_by_pattern,
    "daily_segments": analytics.daily_customer_kpis,
    "row_outcomes": streaming.late_parent_retry,
}

TABLE_QUERIES = {
    "loaded_customers": ingest.ingest_customers,
    "loaded_products": ingest.ingest_products,
    "loaded_orders": ingest.ingest_orders,
    "loaded_order_items": ingest.ingest_order_items,
    "loaded_user_activity": ingest.ingest_user_activity,
    "archive_records": ingest.ingest_compressed_files,
    "load_errors": ingest.load_errors,
    "full_load_accounting": quality.data_quality_run,
    "valid_customers": quality.validate_customers,
    "valid_products": quality.validate_products,
    "valid_orders": quality.validate_orders,
    "valid_order_items": quality.validate_order_items,
    "valid_user_activity": quality.validate_user_activity,
    "rejected_customers": quality.rejected_customers,
    "rejected_products": quality.rejected_products,
    "rejected_orders": quality.rejected_orders,
    "rejected_order_items": quality.rejected_order_items,
    "rejected_user_activity": quality.rejected_user_activity,
    "run_accounting": quality.data_quality_incremental_run,
    "merged_customers": quality.merge_customers,
    "merged_products": quality.merge_products,
    "merged_orders": quality.merge_orders,
    "merged_order_items": quality.merge_order_items,
    "merged_user_activity": quality.merge_user_activity,
    "control_totals": streaming.cycle_restart_drill,
    "star_accounting": curated.curated_load_run,
    "customer_versions": curated.dim_customer_scd2,
    "product_versions": curated.dim_product_scd2,
    "loaded_sales": curated.fact_sales_load,
    "merged_sales": curated.fact_sales_merge,
    "merged_activity": curated.fact_activity_merge,
    "customer_snapshot": curated.customer_summary_snapshot,
    "customer_snapshots": curated.customer_summary_history,
    "deferred_customer_versions": curated.dim_customer_deferred_scd2,
    "overwritten_products": curated.dim_product_scd1,
    "appended_orders": curated.fact_orders_append,
    "appended_items": curated.fact_order_items_append,
    "appended_activity": curated.fact_user_activity_append,
    "masked_customers": governance.masked_customer_view,
    "anomaly_hits": governance.anomaly_engine_run,
    "sound_star": governance.star_integrity_audit,
    "ignored_corrections": governance.ignored_corrections,
    "repricing_effect": analytics.sales_price_at_order_date,
    "city_revenue": analytics.city_revenue_then_and_now,
    "lifetime_summary": analytics.customer_lifetime_summary,
    "segment_migration": analytics.customer_segment_migration,
    "live_customers": streaming.customer_upsert,
    "daily_sales": streaming.sales_spike_monitor,
    "early_and_orphaned_items": streaming.order_item_match,
}

QUERIES = END_TO_END_QUERIES | TABLE_QUERIES | REPORT_QUERIES
