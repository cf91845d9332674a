"""Audit and load-test report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import audit, ledger
from payledger.session import run_folder, use_utc
from payledger.sources.ledger_store import write_orders
from payledger.sources.tables import read_table
from payledger.schemas import LEDGER, LEDGER_COLUMNS

TEST_MERCHANT = "M-BURST-0001"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "payment_order")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "request_log")


def charge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct orders and money charged across the whole ledger."""
    return audit.charge_audit(_orders(spark, tables_dir))


CHARGE_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_written,
       count(DISTINCT order_no)::BIGINT AS distinct_orders,
       CAST(sum(amount) AS DECIMAL(38,4)) AS total_charged,
       min(created_at) AT TIME ZONE 'UTC' AS first_insert,
       max(created_at) AT TIME ZONE 'UTC' AS last_insert
FROM payment_order
"""


def charge_audit_by_merchant_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge audit per merchant and currency, so currencies are never added together."""
    return audit.charge_audit(_orders(spark, tables_dir), by=["merchant_id", "currency"])


CHARGE_AUDIT_BY_MERCHANT_CURRENCY_SQL = """
SELECT merchant_id, currency,
       count(*)::BIGINT AS rows_written,
       count(DISTINCT order_no)::BIGINT AS distinct_orders,
       CAST(sum(amount) AS DECIMAL(38,4)) AS total_charged,
       min(created_at) AT TIME ZONE 'UTC' AS first_insert,
       max(created_at) AT TIME ZONE 'UTC' AS last_insert
FROM payment_order
GROUP BY merchant_id, currency
"""


def duplicate_charges_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant taken as one logical payment: how many times it was charged."""
    return audit.duplicate_charges(_orders(spark, tables_dir), on="merchant_id")


DUPLICATE_CHARGES_BY_MERCHANT_SQL = """
SELECT merchant_id, count(*)::BIGINT AS orders,
       CAST(sum(amount) AS DECIMAL(38,4)) AS charged,
       (count(*) - 1)::BIGINT AS duplicates,
       count(*) = 1 AS idempotent
FROM payment_order WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
"""


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-test responses per run and phase by outcome class."""
    return audit.outcome_counts(_log(spark, tables_dir))


OUTCOME_COUNTS_SQL = """
SELECT run_id, phase,
       count(*) FILTER (WHERE http_status = 201)::BIGINT AS created,
       count(*) FILTER (WHERE http_status = 200)::BIGINT AS replayed,
       count(*) FILTER (WHERE http_status = 409)::BIGINT AS in_progress,
       count(*) FILTER (WHERE http_status = 422)::BIGINT AS key_reused,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT IN (201, 200, 409, 422))::BIGINT AS unexpected
FROM request_log GROUP BY run_id, phase
"""


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact latency statistics per run and phase, warm-up kept apart."""
    return audit.latency_summary(_log(spark, tables_dir))


LATENCY_SUMMARY_SQL = """
SELECT run_id, phase, count(*)::BIGINT AS samples,
       avg(duration_ms) AS mean_ms, min(duration_ms) AS min_ms,
       quantile_cont(duration_ms, 0.5) AS median_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       max(duration_ms) AS max_ms
FROM request_log GROUP BY run_id, phase
"""


def latency_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency percentiles per run and phase with rank error at most n / 10,000."""
    return audit.latency_quantiles_approx(_log(spark, tables_dir))


def service_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load test's checks and thresholds for the herd phase of each run."""
    return audit.service_checks(_log(spark, tables_dir), phase="herd")


SERVICE_CHECKS_SQL = """
SELECT run_id, count(*)::BIGINT AS samples,
       count(*) FILTER (WHERE http_status <> 0)::BIGINT AS answered,
       count(*) FILTER (WHERE http_status < 500)::BIGINT AS not_5xx,
       count(*) FILTER (WHERE http_status < 200 OR http_status > 399)::BIGINT AS failed,
       (count(*) FILTER (WHERE http_status < 200 OR http_status > 399))::DOUBLE / count(*) AS fail_rate,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       (count(*) FILTER (WHERE http_status < 200 OR http_status > 399))::DOUBLE / count(*) < 0.01 AS fail_rate_ok,
       quantile_cont(duration_ms, 0.99) < 60000 AS p99_ok
FROM request_log WHERE phase = 'herd' GROUP BY run_id
"""


def load_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters, latency statistics and thresholds per run and phase in one pass."""
    return audit.load_test_report(_log(spark, tables_dir))


LOAD_TEST_REPORT_SQL = """
SELECT run_id, phase, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE http_status = 201)::BIGINT AS created,
       count(*) FILTER (WHERE http_status = 200)::BIGINT AS replayed,
       count(*) FILTER (WHERE http_status = 409)::BIGINT AS in_progress,
       count(*) FILTER (WHERE http_status = 422)::BIGINT AS key_reused,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT IN (201, 200, 409, 422))::BIGINT AS unexpected,
       count(*) FILTER (WHERE http_status <> 0)::BIGINT AS answered,
       count(*) FILTER (WHERE http_status < 500)::BIGINT AS not_5xx,
       count(*) FILTER (WHERE http_status < 200 OR http_status > 399)::BIGINT AS failed,
       (count(*) FILTER (WHERE http_status < 200 OR http_status > 399))::DOUBLE / count(*) AS fail_rate,
       avg(duration_ms) AS mean_ms, min(duration_ms) AS min_ms,
       quantile_cont(duration_ms, 0.5) AS median_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       max(duration_ms) AS max_ms,
       (count(*) FILTER (WHERE http_status < 200 OR http_status > 399))::DOUBLE / count(*) < 0.01 AS fail_rate_ok,
       quantile_cont(duration_ms, 0.99) < 60000 AS p99_ok
FROM request_log GROUP BY run_id, phase
"""


def compare_load_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load-test run compared with the run before it."""
    return audit.compare_runs(_log(spark, tables_dir))


COMPARE_LOAD_TESTS_SQL = """
WITH runs AS (
  SELECT run_id, min(sent_at) AT TIME ZONE 'UTC' AS started_at, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE http_status = 201)::BIGINT AS created,
         count(*) FILTER (WHERE http_status < 200 OR http_status > 399)::BIGINT AS failed,
         quantile_cont(duration_ms, 0.5) AS median_ms, quantile_cont(duration_ms, 0.99) AS p99_ms
  FROM request_log WHERE phase = 'herd' GROUP BY run_id
)
SELECT *, lag(run_id) OVER runs AS previous_run_id, lag(created) OVER runs AS previous_created, lag(failed) OVER runs AS previous_failed,
       lag(median_ms) OVER runs AS previous_median_ms, lag(p99_ms) OVER runs AS previous_p99_ms,
       median_ms / nullif(lag(median_ms) OVER runs, 0) AS median_ratio, p99_ms / nullif(lag(p99_ms) OVER runs, 0) AS p99_ratio
FROM runs WINDOW runs AS (ORDER BY started_at NULLS FIRST, run_id NULLS FIRST)
"""


def load_test_audit(spark: SparkSession, tables_dir: str, merchant: str = TEST_MERCHANT) -> DataFrame:
    """Purges the listed merchants into a new ledger folder, then audits one merchant's orders."""
    orders = _orders(spark, tables_dir)
    purge = read_table(spark, tables_dir, "merchant_purge")
    out = f"{run_folder(spark, 'load_test_audit')}/ledger"
    write_orders(ledger.purge_merchants(orders, purge), out)
    purged = spark.read.schema(LEDGER).parquet(out).select(*LEDGER_COLUMNS)
    return audit.payment_audit(ledger.find_orders(purged, merchant_id=merchant))


LOAD_TEST_AUDIT_SQL = """
WITH kept AS (
  SELECT * FROM payment_order o
  WHERE NOT EXISTS (SELECT 1 FROM merchant_purge p WHERE p.merchant_id = o.merchant_id)
), m AS (SELECT * FROM kept WHERE merchant_id = 'M-BURST-0001')
SELECT count(*)::BIGINT AS rows_written,
       count(DISTINCT order_no)::BIGINT AS distinct_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total_charged,
       min(created_at) AT TIME ZONE 'UTC' AS first_insert,
       max(created_at) AT TIME ZONE 'UTC' AS last_insert,
       greatest(count(*) - 1, 0)::BIGINT AS duplicates,
       count(*) = 1 AS idempotent
FROM m
"""


def merchant_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful charges per merchant, Toronto business day and currency."""
    return audit.merchant_daily_totals(_orders(spark, tables_dir), "America/Toronto")


MERCHANT_DAILY_TOTALS_SQL = """
SELECT merchant_id, CAST(timezone('America/Toronto', created_at) AS DATE) AS business_date, currency,
       count(*)::BIGINT AS orders, CAST(sum(amount) AS DECIMAL(38,4)) AS total
FROM payment_order WHERE status = 'SUCCESS'
GROUP BY ALL
"""


def status_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and money per UTC day, status and currency."""
    return audit.status_counts_by_day(_orders(spark, tables_dir), "UTC")


STATUS_COUNTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS business_date, status, currency,
       count(*)::BIGINT AS orders, CAST(sum(amount) AS DECIMAL(38,4)) AS total
FROM payment_order GROUP BY ALL
"""


def top_merchants_by_charged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten merchants with the most successful charges in each currency."""
    return audit.top_merchants_by_charged(_orders(spark, tables_dir), 10)


TOP_MERCHANTS_BY_CHARGED_SQL = """
WITH per AS (
  SELECT currency, merchant_id, CAST(sum(amount) AS DECIMAL(38,4)) AS total, count(*)::BIGINT AS orders
  FROM payment_order WHERE status = 'SUCCESS' AND merchant_id IS NOT NULL
  GROUP BY currency, merchant_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY total DESC, merchant_id ASC) AS INTEGER) AS rank
  FROM per
)
SELECT currency, rank, merchant_id, total, orders FROM ranked WHERE rank <= 10
"""


def approx_amount_quantiles_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amount quantiles per currency with bounded rank error."""
    return audit.approx_amount_quantiles(_orders(spark, tables_dir))


def approx_distinct_merchants_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and estimated distinct merchants per UTC day."""
    return audit.approx_distinct_merchants_by_day(_orders(spark, tables_dir), "UTC")


def sample_orders_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of ledger rows."""
    return audit.sample_orders(_orders(spark, tables_dir), 0.01, seed=42).select(*LEDGER_COLUMNS)
