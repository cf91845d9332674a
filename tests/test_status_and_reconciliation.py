"""Status events and reconciliation against plain-Python loops over whole tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter, defaultdict

import pytest

from payledger.plans import reconciliation_jobs, status_jobs
from tests import plain
from tests.compare import assert_same, rows_of, spark_rows

LEDGER_FIELDS = ("id", "order_no", "merchant_id", "amount", "currency", "status", "channel_ref", "created_at", "updated_at")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_fold(spark, tables, scale):
    d = tables[scale]
    updated, skipped, applied = plain.fold_status(plain.table(d, "payment_order"), plain.table(d, "status_event"))
    want = rows_of(tuple(r[f] for f in LEDGER_FIELDS) for r in updated.values())
    assert_same(spark_rows(status_jobs.apply_status_events(spark, d)), want, "apply_status_events")
    assert_same(spark_rows(status_jobs.apply_status_updates(spark, d)), want, "apply_status_updates")
    assert_same(spark_rows(status_jobs.rejected_status_events(spark, d)), rows_of(skipped), "rejected_status_events")

    counts = Counter((at.astimezone(dt.timezone.utc).date(), frm, to) for _, _, at, frm, to in applied)
    got = spark_rows(status_jobs.status_transition_counts(spark, d))
    assert_same(got, rows_of((*k, n) for k, n in counts.items()), "status_transition_counts")

    last = {}
    for rid, _, at, _, to in applied:
        last[rid] = (to, at)
    rows = {r["id"]: r for r in plain.table(d, "payment_order")}
    finals = [(rid, rows[rid]["order_no"], to, at, (at - rows[rid]["created_at"]).total_seconds())
              for rid, (to, at) in last.items() if to in ("SUCCESS", "FAILED")]
    assert_same(spark_rows(status_jobs.order_lifecycle_durations(spark, d)), rows_of(finals), "lifecycle")

    as_of = dt.datetime(2026, 4, 29, tzinfo=dt.timezone.utc)
    stuck = [(r["id"], r["order_no"], r["merchant_id"], r["status"], r["updated_at"],
              (as_of - r["updated_at"]).total_seconds() / 3600)
             for r in updated.values()
             if r["status"] in ("INIT", "PROCESSING") and r["updated_at"] < as_of - dt.timedelta(hours=24)]
    assert_same(spark_rows(status_jobs.stuck_orders(spark, d)), rows_of(stuck), "stuck_orders")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation(spark, tables, scale):
    d = tables[scale]
    lines = plain.statement_lines(d)
    got_lines = spark_rows(reconciliation_jobs.read_statement(spark, d))
    want_lines = rows_of((ln["line_id"], ln["channel"], ln["channel_ref"], ln["amount"], ln["currency"],
                          ln["settled_at"]) for ln in lines)
    assert_same(got_lines, want_lines, "read_statement")

    rows = plain.reconcile(plain.table(d, "payment_order"), lines)
    assert_same(spark_rows(reconciliation_jobs.reconcile(spark, d)), rows_of(rows), "reconcile")
    resolved = plain.resolve(rows)
    assert_same(spark_rows(reconciliation_jobs.resolve_cutoff(spark, d)), rows_of(resolved), "resolve_cutoff")
    assert sum((r[7] for r in rows if r[7] is not None), decimal.Decimal(0)) == sum(
        (ln["amount"] for ln in lines), decimal.Decimal(0))

    summary = defaultdict(lambda: [0, decimal.Decimal(0), decimal.Decimal(0)])
    for r in resolved:
        day, cls = r[0], r[2]
        if r[3] > 0:
            summary[(day, cls, r[6])][1] += r[5]
        if r[4] > 0:
            summary[(day, cls, r[8])][2] += r[7]
        summary[(day, cls, r[6] if r[6] is not None else r[8])][0] += 1
    want = [(*k, n, lt, ct, ct - lt) for k, (n, lt, ct) in summary.items()]
    assert_same(spark_rows(reconciliation_jobs.reconciliation_summary(spark, d)), rows_of(want), "summary")

    day = dt.date(2026, 4, 15)
    daily = spark_rows(reconciliation_jobs.daily_reconciliation(spark, d))
    assert_same(daily, rows_of(r for r in resolved if r[0] == day), "daily_reconciliation")


def test_backfill_equals_all_days(spark, tables):
    d = tables["sf0.001"]
    assert_same(spark_rows(reconciliation_jobs.reconciliation_backfill(spark, d)),
                spark_rows(reconciliation_jobs.resolve_cutoff(spark, d)), "reconciliation_backfill")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reference_reports(spark, tables, scale):
    d = tables[scale]
    lines = plain.statement_lines(d)
    by_ref = defaultdict(list)
    for ln in lines:
        if ln["channel_ref"] is not None:
            by_ref[ln["channel_ref"]].append(ln)
    dups = [(ref, len(ls), min(x["settled_at"] for x in ls), max(x["settled_at"] for x in ls),
             sum((x["amount"] for x in ls), decimal.Decimal(0))) for ref, ls in by_ref.items() if len(ls) > 1]
    assert_same(spark_rows(reconciliation_jobs.statement_duplicate_refs(spark, d)), rows_of(dups), "dup refs")

    orders = plain.table(d, "payment_order")
    per_ref = defaultdict(list)
    for o in orders:
        if o["channel_ref"] is not None:
            per_ref[o["channel_ref"]].append(o)
    lags = defaultdict(list)
    for ln in lines:
        os_ = per_ref.get(ln["channel_ref"], [])
        if len(os_) == 1:
            lags[(ln["channel"], ln["settled_at"].astimezone(dt.timezone.utc).date())].append(
                (ln["settled_at"] - os_[0]["updated_at"]).total_seconds())

    def pct(xs, p):
        xs = sorted(xs)
        h = (len(xs) - 1) * p
        lo = int(h)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (h - lo) * (xs[hi] - xs[lo])

    want = [(*k, len(v), sum(v) / len(v), pct(v, 0.5), pct(v, 0.95), max(v)) for k, v in lags.items()]
    got = spark_rows(reconciliation_jobs.settlement_lag_by_channel(spark, d))
    assert_same(got, rows_of(want), "settlement_lag_by_channel")

    resolved = plain.resolve(plain.reconcile(orders, lines))
    merchants = {}
    for o in orders:
        day = o["created_at"].astimezone(dt.timezone.utc).date()
        merchants.setdefault((day, o["channel_ref"]), []).append(o["merchant_id"])
    breaks = defaultdict(lambda: [0, decimal.Decimal(0)])
    for r in resolved:
        if r[2] in ("MATCHED", "TIMING") or (r[1] is None and r[3] == 1):
            continue
        m = merchants[(r[0], r[1])][0] if r[3] == 1 else None
        breaks[(m, r[2])][0] += 1
        breaks[(m, r[2])][1] += r[5] or 0
    for o in orders:
        if o["channel_ref"] is None and o["status"] == "SUCCESS":
            breaks[(o["merchant_id"], "MISSING_IN_CHANNEL")][0] += 1
            breaks[(o["merchant_id"], "MISSING_IN_CHANNEL")][1] += o["amount"]
    got = spark_rows(reconciliation_jobs.reconciliation_exceptions_by_merchant(spark, d))
    assert_same(got, rows_of((m, c, n, t) for (m, c), (n, t) in breaks.items()), "exceptions_by_merchant")
