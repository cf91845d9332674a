"""Charge jobs: probable double charges, what merchants are owed, and refunds beyond the charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.operators import charges
from payledger.session import run_folder, use_utc
from payledger.sources.tables import read_table

PAYOUT_ZONE = "America/Toronto"
#: The load test allows a request this long, so a retry comes within it.
RETRY_SECONDS = 60.0


def suspected_duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments charged more than once, each time within a minute of the charge before, for review and refund."""
    use_utc(spark)
    return charges.repeated_charges(read_table(spark, tables_dir, "payment_order"), RETRY_SECONDS)


SUSPECTED_DUPLICATE_CHARGES_SQL = """
WITH charges AS (
  SELECT *, CASE WHEN created_at <= lag(created_at) OVER payment + INTERVAL 60 SECOND THEN 0 ELSE 1 END AS new
  FROM payment_order WHERE status = 'SUCCESS' AND merchant_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW payment AS (PARTITION BY merchant_id, currency, amount ORDER BY created_at, id NULLS FIRST)
), payments AS (
  SELECT *, sum(new) OVER (PARTITION BY merchant_id, currency, amount ORDER BY created_at, id NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS payment
  FROM charges
)
SELECT first(id ORDER BY created_at, id NULLS FIRST) AS first_id, merchant_id, currency, amount, count(*)::BIGINT AS charges,
       min(created_at) AT TIME ZONE 'UTC' AS first_charged_at, max(created_at) AT TIME ZONE 'UTC' AS last_charged_at,
       ((count(*) - 1) * amount)::DECIMAL(38,4) AS overcharged
FROM payments GROUP BY merchant_id, currency, amount, payment HAVING count(*) > 1
"""


def _refunds(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The ledger and the refunds that count; the others are written to the job's folder with their reasons."""
    use_utc(spark)
    orders = read_table(spark, tables_dir, "payment_order")
    refunds = charges.assign_refunds(orders, read_table(spark, tables_dir, "refund_event"))
    refunds.aside.write.parquet(f"{run_folder(spark, job)}/refunds_set_aside")
    return orders, refunds.counted


def merchant_payout_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each merchant is owed per business day and currency: successful charges less money given back."""
    orders, counted = _refunds(spark, tables_dir, "merchant_payout_statement")
    return charges.payout_statement(orders, counted, PAYOUT_ZONE)


_COUNTED_SQL = """
WITH charges AS (SELECT * FROM payment_order WHERE status = 'SUCCESS'),
named AS (SELECT order_no FROM charges WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(*) = 1),
counted AS (
  SELECT r.*, c.id, c.merchant_id, c.amount AS charged
  FROM (SELECT DISTINCT * FROM refund_event) r JOIN charges c ON c.order_no = r.order_no AND c.currency = r.currency
  WHERE r.amount > 0 AND r.order_no IN (SELECT order_no FROM named)
)"""

MERCHANT_PAYOUT_STATEMENT_SQL = _COUNTED_SQL + """, money AS (
  SELECT merchant_id, CAST(timezone('America/Toronto', created_at) AS DATE) AS business_date, currency, amount AS charge, NULL AS refund
  FROM charges
  UNION ALL
  SELECT merchant_id, CAST(timezone('America/Toronto', refunded_at) AS DATE), currency, NULL, amount FROM counted
)
SELECT merchant_id, business_date, currency,
       count(charge)::BIGINT AS charges, coalesce(sum(charge), 0)::DECIMAL(38,4) AS charged,
       count(refund)::BIGINT AS refunds, coalesce(sum(refund), 0)::DECIMAL(38,4) AS refunded,
       (coalesce(sum(charge), 0) - coalesce(sum(refund), 0))::DECIMAL(38,4) AS payout
FROM money GROUP BY merchant_id, business_date, currency
"""


def over_refunded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that gave back more than they took, such as a refund followed by a chargeback."""
    return charges.over_refunded(_refunds(spark, tables_dir, "over_refunded_orders")[1])


OVER_REFUNDED_ORDERS_SQL = _COUNTED_SQL + """, running AS (
  SELECT *, sum(amount) OVER (PARTITION BY order_no ORDER BY refunded_at, refund_id ROWS UNBOUNDED PRECEDING) AS upto FROM counted
)
SELECT id, order_no, merchant_id, currency, charged,
       coalesce(sum(amount) FILTER (kind IS DISTINCT FROM 'chargeback'), 0)::DECIMAL(38,4) AS refunded,
       coalesce(sum(amount) FILTER (kind = 'chargeback'), 0)::DECIMAL(38,4) AS charged_back,
       (sum(amount) - charged)::DECIMAL(38,4) AS excess,
       first(refund_id ORDER BY refunded_at, refund_id) FILTER (upto > charged) AS exceeded_by
FROM running GROUP BY id, order_no, merchant_id, currency, charged HAVING sum(amount) > charged
"""
