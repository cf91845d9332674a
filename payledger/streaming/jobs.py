"""Streaming jobs over a folder of tables: each reads one table as a stream until it is drained.

The table is the stream's source folder (any folder of Parquet files
arriving over time works the same way); ``availableNow`` processes what is
there and stops, and the job returns the state the stream left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.session import run_folder, use_utc
from payledger.sources.ledger_store import read_or_empty
from payledger.sources.tables import read_table
from payledger.streaming import intake as stream_intake
from payledger.streaming import monitors, reconciliation, status
from payledger.schemas import LEDGER_COLUMNS, REQUEST_LOG, STATUS_EVENTS


#: Files that a micro-batch reads at most, as Spark has it; pass fewer where files are large.
FILES_PER_BATCH = 1000


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly the table ``name``, file or folder, usable as a stream source."""
    return f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_orders(spark: SparkSession, tables_dir: str, idempotent: bool = False, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Non-idempotent continuous intake over the request feed; returns the ledger it wrote."""
    use_utc(spark)
    root = run_folder(spark, "stream_orders_idempotent" if idempotent else "stream_orders")
    store = read_table(spark, tables_dir, "idempotency_record") if idempotent else None
    settings = stream_intake.StreamSettings(root=root, idempotent=idempotent, base_store=store)
    source = stream_intake.read_requests_stream(spark, table_glob(tables_dir, "payment_requests"), files_per_batch)
    _run(stream_intake.stream_orders(source, settings))
    return stream_intake.ledger_of(spark, root).select(*LEDGER_COLUMNS)


def stream_orders_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idempotent continuous intake, the durable store its only memory of keys."""
    return stream_orders(spark, tables_dir, idempotent=True)


def stream_quarantine_rejects(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rejected requests with their violations, written continuously to a quarantine folder."""
    use_utc(spark)
    root = run_folder(spark, "stream_quarantine_rejects")
    source = stream_intake.read_requests_stream(spark, table_glob(tables_dir, "payment_requests"), files_per_batch)
    _run(monitors.start_quarantine(source, root))
    rejects = read_or_empty(spark, monitors.QUARANTINE, f"{root}/quarantine")
    return rejects.select("request_id", "received_at", "idempotency_key", "body", "violations")


def stream_outcome_counts_by_minute(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load-test outcome counts per run and minute, maintained by a streaming aggregation."""
    use_utc(spark)
    root = run_folder(spark, "stream_outcome_counts_by_minute")
    source = spark.readStream.schema(REQUEST_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(
        table_glob(tables_dir, "request_log")
    )
    _run(monitors.start_outcome_counts(source, root))
    return monitors.latest_per_group(spark, root, monitors.OUTCOMES_BY_MINUTE, ["run_id", "window_start"])


def stream_accepted_totals_by_window(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Accepted request money per five-minute window and currency, late rows included."""
    use_utc(spark)
    root = run_folder(spark, "stream_accepted_totals_by_window")
    source = stream_intake.read_requests_stream(spark, table_glob(tables_dir, "payment_requests"), files_per_batch)
    _run(monitors.start_accepted_totals(source, root))
    return monitors.latest_per_group(spark, root, monitors.ACCEPTED_BY_WINDOW, ["window_start", "currency"])


def stream_status_events(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ledger after the status-event stream, applied per order across micro-batches."""
    use_utc(spark)
    root = run_folder(spark, "stream_status_events")
    ledger = read_table(spark, tables_dir, "payment_order")
    source = spark.readStream.schema(STATUS_EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(
        table_glob(tables_dir, "status_event")
    )
    _run(status.start_status_stream(source, ledger, root))
    return status.current_ledger(spark, ledger, root)


def stream_reconciliation(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Reconciliation maintained as statement lines stream in; ends equal to the batch result."""
    use_utc(spark)
    root = run_folder(spark, "stream_reconciliation")
    orders = read_table(spark, tables_dir, "payment_order")
    source = reconciliation.read_statement_stream(spark, table_glob(tables_dir, "channel_statement"), files_per_batch)
    _run(reconciliation.start_reconciliation_stream(source, orders, root))
    return reconciliation.current_results(spark, orders, root)
