"""DuckDB SQL that states what each job returns with its default parameters.

The SQL runs over the same Parquet tables registered as views under their
table names. It is an independent statement of the result: plain joins that
repeat lines per lookup row, window functions and rank sums where the jobs use
weights, bit masks and distributed running totals. Model outputs have no
entry, since MLlib's binned thresholds have no SQL equivalent.
"""

from __future__ import annotations

from churnlens.plans import params as P


def check_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each query run with its default parameters."""
    panel_sql = P.panel_sql()
    current = P.current_status_sql()
    windows = P.window_params()
    return {
        "seller_feature_snapshot": P.snapshot_sql(),
        "churn_training_table": panel_sql,
        "purchase_date_range": P.load_sql("purchase_date_range"),
        "panel_dates_present": P.load_sql("panel_dates_present", panel=panel_sql),
        "churn_rate_by_ref_date": P.load_sql("churn_rate_by_ref_date", panel=panel_sql),
        "panel_preview": P.load_sql("panel_preview", panel=panel_sql),
        "append_panel_month": panel_sql,
        "restartable_panel_backfill": panel_sql,
        "seller_feature_snapshot_windows": P.load_sql("seller_feature_snapshot_windows", **windows),
        "best_first_split": P.load_sql("best_first_split", panel=panel_sql),
        "feed_arrival_lag": P.load_sql("feed_arrival_lag"),
        "status_transitions": P.load_sql("status_transitions"),
        "seller_duplicate_impact": P.load_sql("seller_duplicate_impact"),
        "ingest_orders": P.load_sql("ingest_orders"),
        "ingest_order_items": P.load_sql("ingest_order_items"),
        "data_integrity_report": P.load_sql("data_integrity_report"),
        "current_order_status": current,
        "order_status_as_of": P.load_sql("order_status_as_of", t=P.STATUS_AS_OF),
        "refresh_orders_from_feed": P.load_sql("refresh_orders_from_feed", current=current),
        "feed_status_conflicts": P.load_sql("feed_status_conflicts", current=current),
        "stream_current_order_status": current,
        "stream_feed_dedup": P.load_sql("stream_feed_dedup"),
        "stream_daily_status_counts": P.load_sql("stream_daily_status_counts"),
        "stream_seller_last_sale": P.load_sql("stream_seller_last_sale"),
        "sale_lines": P.sale_lines_sql(),
        "late_delivery_flags": P.load_sql("late_delivery_flags"),
        "active_sellers_at": P.active_sellers_sql(),
        "future_order_counts": P.future_orders_sql(),
        "churn_labels_at": P.load_sql("churn_labels_at", active=P.active_sellers_sql(),
                                      future=P.future_orders_sql(), **windows),
        "window_bounds_by_day": P.load_sql("window_bounds_by_day"),
        "seller_active_month_ratio": P.load_sql("seller_active_month_ratio", **windows),
        "snapshots_for_many_dates": P.load_sql("snapshots_for_many_dates", start=P.PANEL_START,
                                               end=P.PANEL_END),
        "stack_snapshot_runs": P.load_sql("stack_snapshot_runs",
                                          first=P.panel_sql(P.PANEL_START, "2023-05-01"),
                                          second=P.panel_sql("2023-04-01", P.PANEL_END)),
        "monthly_active_sellers": P.load_sql("monthly_active_sellers"),
        "top_sellers_by_revenue": P.load_sql("top_sellers_by_revenue", snapshot=P.snapshot_sql(), **windows),
        "late_delivery_rate_by_seller": P.load_sql("late_delivery_rate_by_seller", **windows),
        "revenue_by_state_and_category": P.load_sql("revenue_by_state_and_category",
                                                    lines=P.sale_lines_sql()),
        "churned_revenue_by_ref_date": P.load_sql("churned_revenue_by_ref_date", panel=panel_sql),
        "seller_recency_at": P.load_sql("seller_recency_at", active=P.active_sellers_sql(), **windows),
        "seller_first_sale_cohorts": P.load_sql("seller_first_sale_cohorts"),
        "save_feature_snapshot": P.snapshot_sql(),
        "save_panel_table": panel_sql,
        "export_panel_csv": panel_sql,
        "load_panel_csv": panel_sql,
        "training_rows": P.load_sql("training_rows", panel=panel_sql),
        "score_metrics": P.load_sql("score_metrics", panel=panel_sql),
        "seller_churn_by_state": P.load_sql("seller_churn_by_state", panel=panel_sql),
        "panel_status_as_of": P.panel_sql(
            sold=P.load_sql("delivered_as_known", start=P.PANEL_START, end=P.PANEL_END)),
        "refresh_panel_from_feed": P.panel_sql(orders=P.load_sql("refreshed_orders", current=current)),
        "silent_seller_returns": P.load_sql("silent_seller_returns", start=P.PANEL_START, end=P.PANEL_END,
                                            longest=P.LONGEST_SILENCE),
        "feature_drift": P.load_sql("feature_drift", panel=panel_sql, snapshot=P.snapshot_sql(P.SCORE_DATE)),
        "panel_from_bucketed_orders": panel_sql,
        "seller_activity_spells": P.load_sql("seller_activity_spells"),
        "time_to_next_order": P.load_sql("time_to_next_order", start=P.PANEL_START, end=P.PANEL_END),
        "stream_silent_sellers": P.load_sql("stream_silent_sellers"),
        "dated_sql_report": P.load_sql("dated_sql_report", start=P.PANEL_START, end=P.PANEL_END),
        "seller_feature_snapshot_status_as_of": P.load_sql(
            "seller_feature_snapshot_status_as_of", **P.window_params(P.STATUS_AS_OF_SNAPSHOT)),
    }
