"""Case-report jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from epipulse.plans import cases, cases_sql
from tests.oracle import assert_same

CASES = [
    ("report_layouts", cases.report_layouts, cases_sql.REPORT_LAYOUTS_SQL),
    ("conform_report_rows", cases.conform_report_rows, cases_sql.CONFORM_REPORT_ROWS_SQL),
    ("resolve_country_names", cases.resolve_country_names, cases_sql.RESOLVE_COUNTRY_NAMES_SQL),
    ("case_detail", cases.case_detail, cases_sql.CASE_DETAIL_SQL),
    ("country_daily_totals", cases.country_daily_totals, cases_sql.COUNTRY_DAILY_TOTALS_SQL),
    ("state_daily_totals", cases.state_daily_totals, cases_sql.STATE_DAILY_TOTALS_SQL),
    ("case_trend", cases.case_trend, cases_sql.CASE_TREND_SQL),
    ("global_daily_trend", cases.global_daily_trend, cases_sql.GLOBAL_DAILY_TREND_SQL),
    ("weekly_new_cases", cases.weekly_new_cases, cases_sql.WEEKLY_NEW_CASES_SQL),
    ("country_latest", cases.country_latest, cases_sql.COUNTRY_LATEST_SQL),
    ("state_trend", cases.state_trend, cases_sql.STATE_TREND_SQL),
    ("case_corrections", cases.case_corrections, cases_sql.CASE_CORRECTIONS_SQL),
    ("first_report_dates", cases.first_report_dates, cases_sql.FIRST_REPORT_DATES_SQL),
    ("map_snapshot", cases.map_snapshot, cases_sql.MAP_SNAPSHOT_SQL),
    ("map_history", cases.map_history, cases_sql.MAP_HISTORY_SQL),
    ("cases_nearby", cases.cases_nearby, cases_sql.CASES_NEARBY_SQL),
    ("late_report_audit", cases.late_report_audit, cases_sql.LATE_REPORT_AUDIT_SQL),
    ("country_name_history", cases.country_name_history, cases_sql.COUNTRY_NAME_HISTORY_SQL),
    ("feed_overlap_daily", cases.feed_overlap_daily, cases_sql.FEED_OVERLAP_DAILY_SQL),
    ("reporting_coverage_daily", cases.reporting_coverage_daily, cases_sql.REPORTING_COVERAGE_DAILY_SQL),
    ("cases_per_100k", cases.cases_per_100k, cases_sql.CASES_PER_100K_SQL),
    ("country_trend_by_alias_tier", cases.country_trend_by_alias_tier, cases_sql.COUNTRY_TREND_BY_ALIAS_TIER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_case_query_matches_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), root, sql) or folder == "odd"


def test_case_report_load_stores_detail_and_reruns_cleanly(spark, sf001, scratch):
    first = cases.case_report_load(spark, sf001, out=scratch)
    n = assert_same(first, sf001, cases_sql.CASE_DETAIL_SQL)
    assert n > 0
    again = cases.case_report_load(spark, sf001, out=scratch)
    assert again.count() == n


def test_report_quality_matches_sql_and_quarantines(spark, sf001, scratch):
    q = scratch + "/quarantine"
    assert_same(cases.report_quality(spark, sf001, quarantine=q), sf001, cases_sql.REPORT_QUALITY_SQL)
    stored = spark.read.parquet(q)
    rejected = {r["path"] for r in cases.report_layouts(spark, sf001).filter("NOT accepted").collect()}
    assert {r["path"] for r in stored.select("path").distinct().collect()} == rejected
    assert set(stored.columns) >= {"path", "line_no", "line", "reason"}
