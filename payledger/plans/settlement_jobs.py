"""Settlement jobs: complete settled orders, list each order's settlements, carry the clearing balance forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.operators import settlement, status
from payledger.schemas import LEDGER, LEDGER_COLUMNS
from payledger.session import run_folder, use_utc
from payledger.sources.ledger_store import LEDGER_ZONE, write_orders
from payledger.sources.statement import read_statement
from payledger.sources.tables import read_table, table_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_statement(spark, table_path(tables_dir, "channel_statement")).lines


def write_settled_ledger(updated: DataFrame, lines: DataFrame, ledger_path: str, completed_path: str) -> DataFrame:
    """Completes the orders that ``lines`` settle, writes them with their lines, and the new ledger; returns the latter."""
    spark = updated.sparkSession
    settlement.completed_orders(updated, lines).write.mode("overwrite").parquet(completed_path)
    completed = spark.read.parquet(completed_path)
    write_orders(settlement.complete_orders(updated, completed), ledger_path, LEDGER_ZONE, regroup=True)
    return spark.read.schema(LEDGER).parquet(ledger_path).select(*LEDGER_COLUMNS)


def settle_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after all status events, with orders completed that the channel has settled although no event said so.

    Writes the new ledger and, for each completed order, the statement line
    that settled it to a new folder; the old ledger stays.
    """
    use_utc(spark)
    updated = status.updated_ledger(read_table(spark, tables_dir, "payment_order"), read_table(spark, tables_dir, "status_event")).checkpoint()
    root = run_folder(spark, "settle_open_orders")
    return write_settled_ledger(updated, _lines(spark, tables_dir), f"{root}/ledger", f"{root}/completed")


def order_settlement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line that settled an order, as evidence in disputes."""
    use_utc(spark)
    return settlement.settlement_history(read_table(spark, tables_dir, "payment_order"), _lines(spark, tables_dir))


def clearing_balance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money charged but not settled yet, per currency, carried forward from day to day."""
    use_utc(spark)
    return settlement.clearing_balance(read_table(spark, tables_dir, "payment_order"), _lines(spark, tables_dir))


def allocate_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every settled line with the one order it pays; unpaid orders and surplus lines are left over."""
    use_utc(spark)
    return settlement.allocate_lines(read_table(spark, tables_dir, "payment_order"), _lines(spark, tables_dir))


def reconcile_channel_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payout comes to its settled lines less fees; good lines that no payout paid are written to a new folder."""
    use_utc(spark)
    payouts, entries, lines = read_table(spark, tables_dir, "channel_payout"), read_table(spark, tables_dir, "payout_entry"), _lines(spark, tables_dir)
    matched = settlement.matched_entries(payouts, entries, lines)
    paid = matched.where("gross is not null").select("line_id")
    lines.join(paid, "line_id", "left_anti").write.parquet(f"{run_folder(spark, 'reconcile_channel_payouts')}/never_paid")
    return settlement.payout_differences(payouts, matched)


def merchant_net_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the channels settled for each merchant, kept as fees, and left."""
    use_utc(spark)
    lines = _lines(spark, tables_dir)
    matched = settlement.matched_entries(read_table(spark, tables_dir, "channel_payout"), read_table(spark, tables_dir, "payout_entry"), lines)
    return settlement.net_settlements(settlement.allocate_lines(read_table(spark, tables_dir, "payment_order"), lines), matched)


def match_unreferenced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order behind each settled line without a known reference, proposed by money and time within three days."""
    use_utc(spark)
    return settlement.propose_orders(read_table(spark, tables_dir, "payment_order"), _lines(spark, tables_dir), hours=72)
