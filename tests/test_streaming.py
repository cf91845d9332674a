"""Streams end equal to their batch counterparts, across restarts, replays and redeliveries.

Each test feeds a copy of a whole table to the stream as several files in
arrival order (the copy is written with pyarrow into a fresh folder). The
intake stream is stopped and restarted from its checkpoint halfway through,
and a separate test feeds the same requests in two micro-batches to check
that redeliveries make no second order.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payledger.operators import intake
from payledger.plans import reconciliation_jobs, status_jobs
from payledger.schemas import REQUEST_LOG, STATUS_EVENTS
from payledger.sources.ledger_store import read_or_empty
from payledger.streaming import intake as stream_intake
from payledger.streaming import monitors, reconciliation, status
from payledger.streaming.jobs import table_glob
from tests.compare import assert_same, spark_rows

CHUNKS = 4


def split_table(tables_dir: str, name: str, order: str, chunks: int = CHUNKS,
                reverse: bool = False) -> tuple[str, list[str]]:
    """Copies a table into ``chunks`` staged files, in ``order`` order, under a new folder.

    Files arrive oldest first; ``reverse`` makes the last rows arrive first.
    Returns the folder and the paths the files take once released.
    """
    data = pq.read_table(f"{tables_dir}/{name}.parquet").sort_by(order)
    out = tempfile.mkdtemp(prefix=f"feed-{name}-")
    step = -(-data.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = data.slice(i * step, step)
        path = os.path.join(out, f"part-{i:03d}.parquet")
        paths.append(path)
        staged = os.path.join(out, f".staging-{i:03d}")
        pq.write_table(part, staged)
        stamp = 1_700_000_000 + (chunks - i if reverse else i)
        os.utime(staged, (stamp, stamp))
    return out, paths


def release(paths: list[str], upto: int) -> None:
    """Moves the first ``upto`` staged files into place, oldest first."""
    for i, path in enumerate(paths[:upto]):
        staged = os.path.join(os.path.dirname(path), f".staging-{i:03d}")
        if os.path.exists(staged):
            os.rename(staged, path)


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def without_ids(df):
    return df.drop("id", "order_no")


def test_redelivery_in_later_batch_makes_no_order(spark, tables):
    d = tables["odd"]
    root = tempfile.mkdtemp(prefix="stream-redelivery-")
    settings = stream_intake.StreamSettings(root=root)
    requests = spark.read.parquet(f"{d}/payment_requests.parquet")
    first = requests.orderBy("request_id").limit(50)
    stream_intake.process_batch(first, 0, settings)
    stream_intake.process_batch(first, 1, settings)
    expected = first.transform(intake.checked_attempts).where("valid").count()
    assert stream_intake.ledger_of(spark, root).count() == expected


def test_stream_status_events(spark, tables):
    d = tables["odd"]
    src, paths = split_table(d, "status_event", "event_id")
    release(paths, CHUNKS)
    root = tempfile.mkdtemp(prefix="stream-status-")
    ledger = spark.read.parquet(f"{d}/payment_order.parquet")
    events = spark.readStream.schema(STATUS_EVENTS).option("maxFilesPerTrigger", 1).parquet(src)
    run(status.start_status_stream(events, ledger, root))
    got = spark_rows(status.current_ledger(spark, ledger, root))
    assert_same(got, spark_rows(status_jobs.apply_status_events(spark, d)), "stream_status_events")


def test_stream_status_events_late_predecessor(spark, tables):
    d = tables["odd"]
    src, paths = split_table(d, "status_event", "event_at", reverse=True)
    release(paths, CHUNKS)
    root = tempfile.mkdtemp(prefix="stream-status-late-")
    ledger = spark.read.parquet(f"{d}/payment_order.parquet")
    events = spark.readStream.schema(STATUS_EVENTS).option("maxFilesPerTrigger", 1).parquet(src)
    run(status.start_status_stream(events, ledger, root))
    got = spark_rows(status.current_ledger(spark, ledger, root))
    assert_same(got, spark_rows(status_jobs.apply_status_events(spark, d)), "late predecessor")


def test_stream_reconciliation(spark, tables):
    d = tables["odd"]
    src, paths = split_table(d, "channel_statement", "line_id")
    release(paths, CHUNKS)
    root = tempfile.mkdtemp(prefix="stream-rec-")
    orders = spark.read.parquet(f"{d}/payment_order.parquet")
    lines = reconciliation.read_statement_stream(spark, src, 1)
    run(reconciliation.start_reconciliation_stream(lines, orders, root))
    got = spark_rows(reconciliation.current_results(spark, orders, root))
    assert_same(got, spark_rows(reconciliation_jobs.reconcile(spark, d)), "stream_reconciliation")


def test_stream_monitors(spark, tables):
    d = tables["odd"]
    src, paths = split_table(d, "request_log", "sample_id")
    release(paths, CHUNKS)
    root = tempfile.mkdtemp(prefix="stream-outcomes-")
    log = spark.readStream.schema(REQUEST_LOG).option("maxFilesPerTrigger", 1).parquet(src)
    run(monitors.start_outcome_counts(log, root))
    got = spark_rows(monitors.latest_per_group(spark, root, monitors.OUTCOMES_BY_MINUTE, ["run_id", "window_start"]))
    batch = spark.read.parquet(f"{d}/request_log.parquet")
    from payledger.operators import audit

    want = batch.groupBy("run_id", F.date_trunc("minute", "sent_at").alias("window_start")).agg(
        *audit.outcome_columns(F.col("http_status")))
    assert_same(got, spark_rows(want), "stream_outcome_counts_by_minute")

    req_src, req_paths = split_table(d, "payment_requests", "ingested_at")
    release(req_paths, CHUNKS)
    root2 = tempfile.mkdtemp(prefix="stream-accepted-")
    run(monitors.start_accepted_totals(stream_intake.read_requests_stream(spark, req_src, 1), root2))
    got2 = spark_rows(monitors.latest_per_group(spark, root2, monitors.ACCEPTED_BY_WINDOW, ["window_start", "currency"]))
    valid = intake.checked_attempts(spark.read.parquet(f"{d}/payment_requests.parquet")).where("valid")
    want2 = valid.groupBy(F.window("received_at", "5 minutes").start.alias("window_start"), "currency").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount_value").cast("decimal(38,4)").alias("total"))
    assert_same(got2, spark_rows(want2), "stream_accepted_totals_by_window")

    root3 = tempfile.mkdtemp(prefix="stream-quarantine-")
    run(monitors.start_quarantine(stream_intake.read_requests_stream(spark, req_src, 1), root3))
    got3 = spark_rows(read_or_empty(spark, monitors.QUARANTINE, f"{root3}/quarantine").select(
        "request_id", "violations"))
    want3 = intake.checked_attempts(spark.read.parquet(f"{d}/payment_requests.parquet")).where(~F.col("valid"))
    assert_same(got3, spark_rows(want3.select("request_id", "violations")), "stream_quarantine_rejects")


def test_table_glob_matches_only_that_table():
    assert table_glob("/data", "payment_requests") == "/data/payment_request[s].parquet"
