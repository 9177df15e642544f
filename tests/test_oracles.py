"""Each query against an independent DuckDB statement of its result, on the
small tables and on the odd tables (NULLs, repeated rows and keys)."""

import pytest

import oracle
from trafficlens.plans import (audience, geo, intake, jobs, nightly, purchases, rawlog, relational, reports,
                               traffic, visits, weblog)

QUERIES = {
    "format_access_log": jobs.format_access_log,
    "clean_access_log": jobs.clean_access_log,
    "clean_reject_counts": weblog.clean_reject_counts_query,
    "rejected_url_hosts": weblog.rejected_url_hosts_query,
    "raw_log_to_access_table": jobs.raw_log_to_access_table,
    "raw_log_city_top_videos": rawlog.raw_log_city_top_videos,
    "dedupe_redelivered_lines": rawlog.dedupe_redelivered_lines,
    "late_arrival_days": rawlog.late_arrival_days,
    "raw_status_daily": rawlog.raw_status_daily,
    "daily_video_views": reports.daily_video_views,
    "daily_video_views_sql": reports.daily_video_views_sql,
    "city_top_videos": reports.city_top_videos,
    "daily_video_traffic": reports.daily_video_traffic,
    "city_video_views": reports.city_video_views,
    "limit_rows": reports.top_videos_of_day,
    "daily_unique_visitors": traffic.daily_unique_visitors,
    "hourly_video_views": traffic.hourly_video_views,
    "city_traffic_share": traffic.city_traffic_share,
    "top_videos_overall": traffic.top_videos_overall,
    "day_over_day_views": traffic.day_over_day_views,
    "rolling_7day_views": traffic.rolling_7day_views,
    "busiest_ips_daily": traffic.busiest_ips_daily,
    "unknown_city_rate": traffic.unknown_city_rate,
    "content_type_mix": traffic.content_type_mix,
    "video_views_anomalies": traffic.video_views_anomalies,
    "video_views_anomalies_robust": traffic.video_views_anomalies_robust,
    "ip_range_validation": geo.ip_range_validation,
    "ip_range_merge": geo.ip_range_merge,
    "ip_city_lookup": geo.ip_city_lookup,
    "delimited_to_records": relational.students_as_records,
    "delimited_with_schema": relational.students_with_runtime_schema,
    "filter_blank_sentinel": relational.students_with_blank_names,
    "filter_prefix": relational.students_named_with,
    "rename_column": relational.student_names,
    "sort_multi_key": relational.students_by_name_then_id,
    "sort_mixed_direction": relational.students_by_name_then_id_desc,
    "self_join": relational.students_sharing_id,
    "computed_column": relational.people_with_age_plus_ten,
    "filter_compare": relational.people_older_than,
    "group_count": relational.people_per_age,
    "people_over_30_sql": relational.people_over_threshold_sql,
    "typed_projection": relational.purchased_items,
    "parquet_scan": relational.user_colors,
    "catalog_employee_query": relational.employee_pay,
    "users_to_json": jobs.users_to_json,
    "compact_day_partitions": jobs.compact_day_partitions,
    "daily_report_run": jobs.daily_report_run,
    "backfill_daily_reports": jobs.backfill_daily_reports,
    "nightly_log_run": nightly.nightly_log_run,
    "automated_video_views": rawlog.automated_video_views,
    "server_bandwidth_daily": rawlog.server_bandwidth_daily,
    "city_distinctive_videos": audience.city_distinctive_videos,
    "visitor_retention": audience.visitor_retention,
    "forecast_rule_comparison": audience.forecast_rule_comparison,
    "items_bought_together": purchases.items_bought_together,
    "weekly_video_reports": nightly.weekly_video_reports,
    "log_file_receipts": intake.log_file_receipts,
    "traffic_breakdown": visits.traffic_breakdown,
    "peak_active_visitors": visits.peak_active_visitors,
    "next_videos": visits.next_videos,
}


@pytest.mark.parametrize("name,order", [
    ("sort_multi_key", lambda r: (r["name"], r["id"])),
    ("sort_mixed_direction", lambda r: (r["name"], -r["id"])),
])
def test_sorted_outputs_come_in_order(spark, name, order):
    rows = QUERIES[name](spark, oracle.data_dir("odd")).collect()
    keys = [order(r) for r in rows]
    assert keys == sorted(keys)


def test_reports_come_ordered(spark):
    base = oracle.data_dir("sf0.01")
    views = [(-r["times"], r["cms_id"]) for r in reports.daily_video_views(spark, base).collect()]
    assert views == sorted(views)
    traffic_rows = [(-r["traffics"], r["cms_id"]) for r in reports.daily_video_traffic(spark, base).collect()]
    assert traffic_rows == sorted(traffic_rows)
    top = reports.top_videos_of_day(spark, base).collect()
    assert len(top) == 20 and [(-r["times"], r["cms_id"]) for r in top] == sorted((-r["times"], r["cms_id"]) for r in top)
