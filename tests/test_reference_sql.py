"""Jobs with a stated result match their reference SQL over the source folders."""

from __future__ import annotations

import pytest

from ledgerline.plans import accounts, accounts_sql, detail, history, history_sql, layout, mart, mart_sql, quality, quality_sql, views, views_sql
from ledgerline.sources import extract
from tests.helpers import assert_same_rows

CASES = {
    "global_metrics": (mart.global_metrics, mart_sql.GLOBAL_METRICS),
    "rate_join": (mart.rate_join, mart_sql.RATE_PAIRS),
    "convert_amount": (mart.convert_amount, mart_sql.CONVERTED_AMOUNTS),
    "daily_totals": (mart.daily_totals, mart_sql.DAILY_TOTALS),
    "daily_senders": (mart.daily_senders, mart_sql.DAILY_SENDERS),
    "tx_per_account": (mart.tx_per_account, mart_sql.TX_PER_ACCOUNT),
    "unconverted_operations": (mart.unconverted_operations, mart_sql.UNCONVERTED_OPERATIONS),
    "multi_rate_days": (mart.multi_rate_days, mart_sql.MULTI_RATE_DAYS),
    "top_senders": (mart.top_senders, mart_sql.TOP_SENDERS),
    "merge_match": (mart.merge_match, mart_sql.MERGE_MATCH),
    "mart_changes": (mart.mart_changes, mart_sql.MART_CHANGES),
    "mart_by_date": (mart.mart_by_date, views_sql.MART_BY_DATE),
    "dq_rate_coverage": (quality.dq_rate_coverage, quality_sql.RATE_COVERAGE),
    "dq_negative_senders": (quality.dq_negative_senders, quality_sql.NEGATIVE_SENDERS),
    "dq_type_frequency": (quality.dq_type_frequency, quality_sql.TYPE_FREQUENCY),
    "check_types": (quality.check_types, quality_sql.CHECK_TYPES),
    "check_not_null": (quality.check_not_null, quality_sql.CHECK_NOT_NULL),
    "check_primary_key": (quality.check_primary_key, quality_sql.CHECK_PRIMARY_KEY),
    "duplicate_keys_report": (quality.duplicate_keys_report, quality_sql.DUPLICATE_KEYS),
    "dq_daily_profile": (quality.dq_daily_profile, quality_sql.DAILY_PROFILE),
    "load_reconciliation": (quality.load_reconciliation, quality_sql.RECONCILIATION),
    "filter_day": (views.filter_day, views_sql.FILTER_DAY),
    "filter_complete": (views.filter_complete, views_sql.FILTER_COMPLETE),
    "filter_sender": (views.filter_sender, views_sql.FILTER_SENDER),
    "filter_done": (views.filter_done, views_sql.FILTER_DONE),
    "project_columns": (views.project_columns, views_sql.PROJECT_COLUMNS),
    "extract_day": (views.extract_day, views_sql.EXTRACT_DAY),
    "table_scan": (views.table_scan, views_sql.TABLE_SCAN),
    "extract_counts": (extract.extract_counts, views_sql.EXTRACT_COUNTS),
    "dedup_transactions": (detail.dedup_transactions, views_sql.DEDUP_TRANSACTIONS),
    "dedup_rates": (detail.dedup_rates, views_sql.DEDUP_RATES),
    "age_tier": (layout.age_tier, views_sql.AGE_TIER),
    "account_flows": (accounts.account_flows, accounts_sql.ACCOUNT_FLOWS),
    "operation_lifecycle": (accounts.operation_lifecycle, accounts_sql.OPERATION_LIFECYCLE),
    "mart_history": (history.mart_history, history_sql.MART_HISTORY),
    "align_columns": (views.align_columns, views_sql.ALIGN_COLUMNS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, source), sql, source)
