"""Jobs that a DuckDB statement can state exactly, compared with it over whole tables."""

from __future__ import annotations

import pytest

from payledger.plans import audit_jobs, charge_jobs, ledger_jobs, reconciliation_jobs
from tests.compare import assert_same, duck_rows, spark_rows

CASES = [
    (audit_jobs.charge_audit, audit_jobs.CHARGE_AUDIT_SQL),
    (audit_jobs.charge_audit_by_merchant_currency, audit_jobs.CHARGE_AUDIT_BY_MERCHANT_CURRENCY_SQL),
    (audit_jobs.duplicate_charges_by_merchant, audit_jobs.DUPLICATE_CHARGES_BY_MERCHANT_SQL),
    (audit_jobs.outcome_counts, audit_jobs.OUTCOME_COUNTS_SQL),
    (audit_jobs.latency_summary, audit_jobs.LATENCY_SUMMARY_SQL),
    (audit_jobs.service_checks, audit_jobs.SERVICE_CHECKS_SQL),
    (audit_jobs.load_test_report, audit_jobs.LOAD_TEST_REPORT_SQL),
    (audit_jobs.load_test_audit, audit_jobs.LOAD_TEST_AUDIT_SQL),
    (audit_jobs.merchant_daily_totals, audit_jobs.MERCHANT_DAILY_TOTALS_SQL),
    (audit_jobs.status_counts_by_day, audit_jobs.STATUS_COUNTS_BY_DAY_SQL),
    (audit_jobs.top_merchants_by_charged, audit_jobs.TOP_MERCHANTS_BY_CHARGED_SQL),
    (ledger_jobs.check_constraints, ledger_jobs.CHECK_CONSTRAINTS_SQL),
    (ledger_jobs.check_unique, ledger_jobs.CHECK_UNIQUE_SQL),
    (ledger_jobs.ledger_integrity_audit, ledger_jobs.LEDGER_INTEGRITY_AUDIT_SQL),
    (ledger_jobs.purge_merchants, ledger_jobs.PURGE_MERCHANTS_SQL),
    (ledger_jobs.find_orders_by_merchant, ledger_jobs.FIND_ORDERS_BY_MERCHANT_SQL),
    (ledger_jobs.find_orders_by_example, ledger_jobs.FIND_ORDERS_BY_EXAMPLE_SQL),
    (ledger_jobs.lookup_orders_by_order_no, ledger_jobs.LOOKUP_ORDERS_BY_ORDER_NO_SQL),
    (ledger_jobs.lookup_orders_by_id, ledger_jobs.LOOKUP_ORDERS_BY_ID_SQL),
    (ledger_jobs.delete_orders, ledger_jobs.DELETE_ORDERS_SQL),
    (ledger_jobs.page_orders, ledger_jobs.PAGE_ORDERS_SQL),
    (ledger_jobs.scan_business_day, ledger_jobs.SCAN_BUSINESS_DAY_SQL),
    (ledger_jobs.assign_business_day, ledger_jobs.ASSIGN_BUSINESS_DAY_SQL),
    (ledger_jobs.compact_ledger, ledger_jobs.LEDGER_ROWS_SQL),
    (ledger_jobs.ledger_startup_check, ledger_jobs.LEDGER_ROWS_SQL),
    (reconciliation_jobs.shared_channel_refs, reconciliation_jobs.SHARED_CHANNEL_REFS_SQL),
    (audit_jobs.compare_load_tests, audit_jobs.COMPARE_LOAD_TESTS_SQL),
    (charge_jobs.suspected_duplicate_charges, charge_jobs.SUSPECTED_DUPLICATE_CHARGES_SQL),
    (charge_jobs.merchant_payout_statement, charge_jobs.MERCHANT_PAYOUT_STATEMENT_SQL),
    (charge_jobs.over_refunded_orders, charge_jobs.OVER_REFUNDED_ORDERS_SQL),
    (ledger_jobs.import_ledger, ledger_jobs.IMPORT_LEDGER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, scale, job, sql):
    tables_dir = tables[scale]
    assert_same(spark_rows(job(spark, tables_dir)), duck_rows(sql, tables_dir), job.__name__)
