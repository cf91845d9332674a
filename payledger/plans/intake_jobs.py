"""Intake jobs over a folder of tables: decoding, validation, ids, new orders and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions import amounts
from payledger.functions.ids import assign_ids as _assign_ids
from payledger.functions.ids import assign_order_no as _assign_order_no
from payledger.functions.time import business_date, seconds_between
from payledger.operators import intake
from payledger.schemas import LEDGER_COLUMNS, TOTAL
from payledger.session import run_folder, use_utc
from payledger.sources.ledger_store import append_orders, read_ledger, write_quarantine
from payledger.sources.tables import read_table

UTC = "UTC"
LEDGER_ZONE = "America/Toronto"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "payment_requests")


def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row decoded into merchant, exact amount text and currency."""
    return intake.decode_requests(_requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row with the list of validation rules it breaks."""
    return intake.validate_requests(_requests(spark, tables_dir))


def drop_redelivered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request feed with exact redeliveries removed."""
    return intake.drop_redelivered(_requests(spark, tables_dir))


def _statement_amounts(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    use_utc(spark)
    lines = read_table(spark, tables_dir, "channel_statement").select("line_id", "amount")
    return amounts.parse_amounts(lines, "amount", mode).select("line_id", "amount_text", "amount", "reason")


def parse_amounts_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement amount text to exact money, refusing anything that would need rounding."""
    return _statement_amounts(spark, tables_dir, "strict")


def parse_amounts_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement amount text to money rounded half away from zero to four places."""
    return _statement_amounts(spark, tables_dir, "round")


def assign_order_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public order number of every distinct request."""
    distinct = intake.drop_redelivered(_requests(spark, tables_dir)).select("request_id")
    return _assign_order_no(distinct)


def assign_ids(spark: SparkSession, tables_dir: str, start_after: int = 1000) -> DataFrame:
    """Gap-free ledger ids in arrival order for every distinct request, after ``start_after``."""
    distinct = intake.drop_redelivered(_requests(spark, tables_dir)).select("request_id", "received_at")
    return _assign_ids(distinct, start_after).select("request_id", "received_at", "id")


def open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INIT order rows for every distinct accepted request, clocked by its arrival time."""
    attempts = intake.checked_attempts(_requests(spark, tables_dir))
    return intake.open_orders(attempts.where(F.col("valid"))).drop("received_at")


def rejections_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected distinct requests per UTC day and broken rule."""
    attempts = intake.checked_attempts(_requests(spark, tables_dir))
    exploded = attempts.select(
        business_date(F.col("received_at"), UTC).alias("business_date"), F.explode("violations").alias("rule")
    )
    return exploded.groupBy("business_date", "rule").agg(F.count(F.lit(1)).alias("requests"))


def accepted_totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and decoded currency: requests, accepted, rejected and accepted money."""
    attempts = intake.checked_attempts(_requests(spark, tables_dir))
    return attempts.groupBy(business_date(F.col("received_at"), UTC).alias("business_date"), "currency").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("valid")).alias("accepted"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.coalesce(F.sum("amount_value").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("accepted_amount"),
    )


def late_request_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day: distinct requests, how many landed over an hour late, and the worst delay."""
    distinct = intake.drop_redelivered(_requests(spark, tables_dir))
    delay = seconds_between(F.col("ingested_at"), F.col("received_at"))
    return distinct.groupBy(business_date(F.col("received_at"), UTC).alias("business_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(delay > late_after_seconds).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def approx_distinct_keys_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct requests and a HyperLogLog++ estimate of distinct keys."""
    distinct = intake.drop_redelivered(_requests(spark, tables_dir))
    return distinct.groupBy(business_date(F.col("received_at"), UTC).alias("business_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("idempotency_key", rsd).alias("keys_estimate"),
    )


def heavy_idempotency_keys(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Keys carrying more than ``share`` of all keyed distinct attempts.

    Counts are exact (a map-side combined count per key), so they meet any
    error bound; the threshold is applied to the exact share.
    """
    keyed = intake.drop_redelivered(_requests(spark, tables_dir)).where(F.col("idempotency_key").isNotNull())
    per_key = keyed.groupBy("idempotency_key").agg(F.count(F.lit(1)).alias("attempts_estimate"))
    total = keyed.count()
    return per_key.where(F.col("attempts_estimate") > F.lit(total * share)).select(
        "idempotency_key", "attempts_estimate",
        (F.col("attempts_estimate") / F.lit(float(max(total, 1)))).alias("share"),
    )


def retry_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant, among valid distinct requests: keyed requests, distinct keys and the retry share."""
    valid = intake.checked_attempts(_requests(spark, tables_dir)).where(F.col("valid"))
    per = valid.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("idempotency_key").alias("keyed"),
        F.count_distinct("idempotency_key").alias("keys"),
    )
    retries = F.col("keyed") - F.col("keys")
    return per.select("merchant_id", "requests", "keyed", "keys", retries.alias("retries"),
                      (retries / F.col("requests")).cast("double").alias("retry_share"))


def write_intake(result: intake.Intake, root: str, batch_key: str, ledger: DataFrame | None = None) -> None:
    """Quarantines rejects, then appends the orders; raises when they fail the ledger checks."""
    write_quarantine(result.rejects, f"{root}/quarantine", batch_key)
    appended = append_orders(result.orders, f"{root}/ledger", batch_key, LEDGER_ZONE, ledger)
    if not appended.written:
        appended.problems.write.mode("overwrite").parquet(f"{root}/problems/batch={batch_key}")
        raise RuntimeError(f"batch {batch_key} failed the ledger checks; see {root}/problems")


def create_orders_batch(spark: SparkSession, tables_dir: str, start_after: int = 0) -> DataFrame:
    """One non-idempotent intake batch over the whole feed, appended to a fresh ledger folder.

    Every valid distinct request makes an order, retries included. Returns
    the orders written, read back from the ledger folder.
    """
    requests = _requests(spark, tables_dir)
    root = run_folder(spark, "create_orders_batch")
    result = intake.create_orders(requests, start_after=start_after)
    write_intake(result, root, "feed")
    return read_ledger(spark, f"{root}/ledger").select(*LEDGER_COLUMNS)


def to_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public response fields of every ledger row."""
    use_utc(spark)
    return intake.to_response(read_table(spark, tables_dir, "payment_order"))


def to_response_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact JSON response body of every ledger row."""
    use_utc(spark)
    return intake.to_response_json(read_table(spark, tables_dir, "payment_order"))
