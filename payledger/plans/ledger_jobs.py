"""Ledger jobs: schema check, integrity audit, appends, purges, lookups, paging and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.time import assign_business_day as _assign_business_day
from payledger.operators import intake, ledger
from payledger.schemas import LEDGER, LEDGER_COLUMNS
from payledger.session import run_folder, use_utc
from payledger.sources.ledger_store import (
    append_orders as _append_orders,
    compact_ledger as _compact_ledger,
    read_ledger,
    write_orders,
)
from payledger.sources.tables import read_table, scan_orders, table_path

LEDGER_ZONE = "America/Toronto"
# Ledger columns as the DuckDB statements below return them: instants as zone-less UTC.
_FULL_ROW = ("id, order_no, merchant_id, amount, currency, status, channel_ref, "
             "created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "payment_order")


def _read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path).select(*LEDGER_COLUMNS)


def ledger_startup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger, read only after its stored schema matched the fixed layout."""
    use_utc(spark)
    return scan_orders(spark, table_path(tables_dir, "payment_order"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (ledger row, broken row constraint)."""
    return ledger.check_constraints(_orders(spark, tables_dir))


CHECK_CONSTRAINTS_SQL = """
WITH rules AS (
  SELECT id, unnest([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN order_no IS NULL THEN 'null_order_no' END,
    CASE WHEN merchant_id IS NULL THEN 'null_merchant_id' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN currency IS NULL THEN 'null_currency' END,
    CASE WHEN status IS NULL THEN 'null_status' END,
    CASE WHEN created_at IS NULL THEN 'null_created_at' END,
    CASE WHEN updated_at IS NULL THEN 'null_updated_at' END,
    CASE WHEN length(order_no) > 64 THEN 'too_long_order_no' END,
    CASE WHEN length(merchant_id) > 64 THEN 'too_long_merchant_id' END,
    CASE WHEN length(currency) > 3 THEN 'too_long_currency' END,
    CASE WHEN length(status) > 16 THEN 'too_long_status' END,
    CASE WHEN length(channel_ref) > 64 THEN 'too_long_channel_ref' END,
    CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
    CASE WHEN NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'currency_format' END,
    CASE WHEN status NOT IN ('INIT', 'PROCESSING', 'SUCCESS', 'FAILED') THEN 'status_unknown' END
  ]) AS rule
  FROM payment_order
)
SELECT id, rule FROM rules WHERE rule IS NOT NULL
"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and order_no values held by more than one ledger row."""
    return ledger.check_unique(_orders(spark, tables_dir))


CHECK_UNIQUE_SQL = """
SELECT 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences
FROM payment_order WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'order_no', order_no, count(*)::BIGINT
FROM payment_order WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(*) > 1
"""


def ledger_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each constraint or holding a repeated id or order_no.

    The offending rows and their codes are written to a report folder; the
    summary is computed from that report.
    """
    orders = _orders(spark, tables_dir)
    # Repeated keys are counted first and are few, so no full row is sorted by its keys.
    repeated = ledger.check_unique(orders).checkpoint()
    keys = lambda column: repeated.where(F.col("key_column") == column).select(
        F.col("key_value").cast(orders.schema[column].dataType).alias(column), F.lit(True).alias(f"_{column}"))
    flagged = orders.join(keys("id"), "id", "left").join(keys("order_no"), "order_no", "left")
    rules = F.array_compact(F.concat(
        ledger.broken_rules(flagged),
        F.array(F.when(F.col("_id"), F.lit("id_repeated")), F.when(F.col("_order_no"), F.lit("order_no_repeated"))),
    ))
    offending = flagged.select(*LEDGER_COLUMNS, F.explode(rules).alias("rule"))
    report = f"{run_folder(spark, 'ledger_integrity_audit')}/report"
    offending.write.mode("overwrite").parquet(report)
    return spark.read.parquet(report).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


LEDGER_INTEGRITY_AUDIT_SQL = """
WITH base AS (""" + CHECK_CONSTRAINTS_SQL + """), rep AS (
  SELECT 'id_repeated' AS rule, count(*) AS n FROM payment_order GROUP BY id HAVING count(*) > 1 AND id IS NOT NULL
  UNION ALL
  SELECT 'order_no_repeated', count(*) FROM payment_order WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(*) > 1
)
SELECT rule, count(*)::BIGINT AS rows FROM base GROUP BY rule
UNION ALL
SELECT rule, sum(n)::BIGINT FROM rep GROUP BY rule
"""


def append_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends a checked intake batch after the existing ledger's largest id and reads the ledger back.

    The existing ledger is never rewritten: the batch goes into its own
    folder, and only if it passes the constraint checks and none of its ids
    or order numbers repeats within it or in the existing ledger.
    """
    orders = _orders(spark, tables_dir)
    batches = f"{run_folder(spark, 'append_orders')}/ledger"
    last_id = orders.agg(F.max("id")).first()[0] or 0
    requests = read_table(spark, tables_dir, "payment_requests")
    batch = intake.create_orders(requests, start_after=int(last_id)).orders
    _append_orders(batch, batches, "feed", LEDGER_ZONE, ledger=orders)
    return orders.unionByName(read_ledger(spark, batches))


def import_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a damaged ledger into a clean one: the rows that the constrained table would take, by ascending id.

    The clean ledger and the refused rows, with the rules they break, go to a new folder.
    """
    admission = ledger.admit_orders(_orders(spark, tables_dir))
    root = run_folder(spark, "import_ledger")
    admission.refused.write.parquet(f"{root}/refused")
    write_orders(admission.admitted, f"{root}/ledger", LEDGER_ZONE, regroup=True)
    return _read_written(spark, f"{root}/ledger")


IMPORT_LEDGER_SQL = """
WITH broken AS (""" + CHECK_CONSTRAINTS_SQL + f"""), valid AS (
  SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY id) AS turn
  FROM payment_order WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM broken WHERE id IS NOT NULL)
)
SELECT {_FULL_ROW} FROM valid WHERE turn = 1
"""


def purge_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without the listed merchants' orders, written to a new folder."""
    orders = _orders(spark, tables_dir)
    purge = read_table(spark, tables_dir, "merchant_purge")
    out = f"{run_folder(spark, 'purge_merchants')}/ledger"
    write_orders(ledger.purge_merchants(orders, purge), out, LEDGER_ZONE)
    return _read_written(spark, out)


PURGE_MERCHANTS_SQL = f"""
SELECT {_FULL_ROW} FROM payment_order o
WHERE NOT EXISTS (SELECT 1 FROM merchant_purge p WHERE p.merchant_id = o.merchant_id)
"""


def find_orders_by_merchant(spark: SparkSession, tables_dir: str, merchant_id: str = "M-BURST-0001") -> DataFrame:
    """Every order of one merchant."""
    return ledger.find_orders(_orders(spark, tables_dir), merchant_id=merchant_id)


FIND_ORDERS_BY_MERCHANT_SQL = f"SELECT {_FULL_ROW} FROM payment_order WHERE merchant_id = 'M-BURST-0001'"


def find_orders_by_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders equal to an example on several columns: PROCESSING in EUR."""
    return ledger.find_orders(_orders(spark, tables_dir), status="PROCESSING", currency="EUR")


FIND_ORDERS_BY_EXAMPLE_SQL = f"SELECT {_FULL_ROW} FROM payment_order WHERE status = 'PROCESSING' AND currency = 'EUR'"


def lookup_orders_by_order_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders named by a list of order numbers, each once."""
    keys = read_table(spark, tables_dir, "order_lookup")
    return ledger.lookup_orders(_orders(spark, tables_dir), keys, on="order_no")


LOOKUP_ORDERS_BY_ORDER_NO_SQL = f"""
SELECT {_FULL_ROW} FROM payment_order o
WHERE EXISTS (SELECT 1 FROM order_lookup k WHERE k.order_no = o.order_no)
"""


def lookup_orders_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders named by a list of internal ids, each once."""
    keys = read_table(spark, tables_dir, "order_lookup")
    return ledger.lookup_orders(_orders(spark, tables_dir), keys, on="id")


LOOKUP_ORDERS_BY_ID_SQL = f"""
SELECT {_FULL_ROW} FROM payment_order o
WHERE EXISTS (SELECT 1 FROM order_lookup k WHERE k.order_id = o.id)
"""


def delete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without the orders named by id, written to a new folder."""
    orders = _orders(spark, tables_dir)
    keys = read_table(spark, tables_dir, "order_lookup")
    out = f"{run_folder(spark, 'delete_orders')}/ledger"
    write_orders(ledger.delete_orders(orders, keys, on="id"), out, LEDGER_ZONE, regroup=True)
    return _read_written(spark, out)


DELETE_ORDERS_SQL = f"""
SELECT {_FULL_ROW} FROM payment_order o
WHERE NOT EXISTS (SELECT 1 FROM order_lookup k WHERE k.order_id = o.id)
"""


def page_orders(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 50) -> DataFrame:
    """Page 3 (zero-based) of 50 orders, largest amount first."""
    return ledger.page_orders(_orders(spark, tables_dir), [("amount", "desc")], page, size)


PAGE_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT {_FULL_ROW}, row_number() OVER (ORDER BY amount DESC NULLS FIRST, id ASC)::BIGINT AS position
  FROM payment_order
) WHERE position BETWEEN 151 AND 200
"""


def scan_business_day(spark: SparkSession, tables_dir: str, day: str = "2026-04-15",
                      tz: str = "America/Toronto") -> DataFrame:
    """Orders of one Toronto business day, by local midnight."""
    return ledger.scan_business_day(_orders(spark, tables_dir), day, tz)


SCAN_BUSINESS_DAY_SQL = f"""
SELECT {_FULL_ROW} FROM payment_order
WHERE created_at >= TIMESTAMPTZ '2026-04-15 00:00:00 America/Toronto'
  AND created_at < TIMESTAMPTZ '2026-04-16 00:00:00 America/Toronto'
"""


def assign_business_day(spark: SparkSession, tables_dir: str, tz: str = "America/Toronto") -> DataFrame:
    """Each order's Toronto business day."""
    orders = _orders(spark, tables_dir).select("id", "created_at")
    return _assign_business_day(orders, "created_at", tz)


ASSIGN_BUSINESS_DAY_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at,
       CAST(timezone('America/Toronto', created_at) AS DATE) AS business_date
FROM payment_order
"""


def compact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rewritten as one partition per Toronto business day, read back."""
    orders = _orders(spark, tables_dir)
    out = f"{run_folder(spark, 'compact_ledger')}/ledger"
    return _compact_ledger(orders, out, LEDGER_ZONE)


LEDGER_ROWS_SQL = f"SELECT {_FULL_ROW} FROM payment_order"
