"""The batch jobs by name, for running from the command line or a scheduler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import behavior, clicks, custom, feed, graph, lateness, logins, orders, payments, sensors, shoppers, text

Job = Callable[[SparkSession, str], DataFrame]

#: Every batch job that takes (session, folder of tables).
JOBS: dict[str, Job] = {
    "hot_items_file": behavior.hot_items_file,
    "hot_items_sql": behavior.hot_items_sql,
    "sliding_item_counts": behavior.sliding_item_counts,
    "hourly_pv_uv": behavior.hourly_pv_uv,
    "unique_visitors_hourly": behavior.unique_visitors_hourly,
    "approx_unique_visitors_hourly": behavior.approx_unique_visitors_hourly,
    "behavior_ingest": behavior.behavior_ingest,
    "behavior_type_filter": behavior.behavior_type_filter,
    "behavior_file_to_topic": behavior.behavior_file_to_topic,
    "user_clicks_filter": clicks.user_clicks_filter,
    "tumbling_url_counts": clicks.tumbling_url_counts,
    "arrival_tumbling_url_counts": clicks.arrival_tumbling_url_counts,
    "arrival_sliding_url_counts": clicks.arrival_sliding_url_counts,
    "window_members": clicks.window_members,
    "click_sessions": clicks.click_sessions,
    "arrival_click_sessions": clicks.arrival_click_sessions,
    "running_page_views": clicks.running_page_views,
    "click_count_changelog": clicks.click_count_changelog,
    "click_count_sql": clicks.click_count_sql,
    "visit_histogram": clicks.visit_histogram,
    "visit_histogram_json": clicks.visit_histogram_json,
    "event_followups": clicks.event_followups,
    "arrival_followups": clicks.arrival_followups,
    "rebalance_rows": clicks.rebalance_rows,
    "early_window_counts": clicks.early_window_counts,
    "control_filtered_clicks": clicks.control_filtered_clicks,
    "click_last_url_upsert": clicks.click_last_url_upsert,
    "watermark_trace": lateness.watermark_trace,
    "late_rows_side_output": lateness.late_rows_side_output,
    "window_late_rows": lateness.window_late_rows,
    "allowed_lateness_counts": lateness.allowed_lateness_counts,
    "late_rows_hourly_audit": lateness.late_rows_hourly_audit,
    "running_sum": feed.running_sum,
    "running_max": feed.running_max,
    "running_min_max": feed.running_min_max,
    "running_avg": feed.running_avg,
    "running_stats": feed.running_stats,
    "sorted_history": feed.sorted_history,
    "throttled_stats": feed.throttled_stats,
    "parity_partitioning": feed.parity_partitioning,
    "login_three_fails": logins.login_three_fails,
    "login_repeated_fails": logins.login_repeated_fails,
    "login_state_machine": logins.login_state_machine,
    "order_pay_within": orders.order_pay_within,
    "order_timeout": orders.order_timeout,
    "order_ship_interval_join": orders.order_ship_interval_join,
    "order_lifecycle_summary": orders.order_lifecycle_summary,
    "order_funnel_daily": orders.order_funnel_daily,
    "login_attack_summary": logins.login_attack_summary,
    "top_urls_hourly": clicks.top_urls_hourly,
    "sensor_temperature_hourly": sensors.sensor_temperature_hourly,
    "hot_items_changelog": behavior.hot_items_changelog,
    "category_funnel_daily": behavior.category_funnel_daily,
    "page_transitions": clicks.page_transitions,
    "login_breach_report": logins.login_breach_report,
    "order_transition_audit": orders.order_transition_audit,
    "order_payment_audit": orders.order_payment_audit,
    "payment_inner_join": payments.payment_inner_join,
    "payment_window_join": payments.payment_window_join,
    "union_payment_feeds": payments.union_payment_feeds,
    "payment_reconcile": payments.payment_reconcile,
    "reconcile_summary_hourly": payments.reconcile_summary_hourly,
    "temperature_rise_alert": sensors.temperature_rise_alert,
    "sensor_alert_daily": sensors.sensor_alert_daily,
    "throttled_latest": sensors.throttled_latest,
    "word_count_file": text.word_count_file,
    "word_tokens": text.word_tokens,
    "flow_leaf_paths": graph.flow_leaf_paths,
    "flow_step_order": graph.flow_step_order,
    "behavior_clean": shoppers.behavior_clean,
    "view_cart_buy": shoppers.view_cart_buy,
    "items_bought_together": shoppers.items_bought_together,
    "visitor_rollup": shoppers.visitor_rollup,
    "open_orders_changelog": orders.open_orders_changelog,
    "sorted_history_trace": feed.sorted_history_trace,
    "forward_click_paths": clicks.forward_click_paths,
    "scalar_udf": custom.scalar_udf,
    "flat_map_udtf": custom.flat_map_udtf,
    "partition_udf": custom.partition_udf,
    "reduce_by_key_udf": custom.reduce_by_key_udf,
    "window_udaf": custom.window_udaf,
    "window_apply": custom.window_apply,
    "keyed_process_udf": custom.keyed_process_udf,
    "co_process_udf": custom.co_process_udf,
}
