"""Feed reports, approximate statistics, sampling, response JSON and ledger write laws."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payledger.operators import intake, ledger
from payledger.plans import audit_jobs, intake_jobs, ledger_jobs
from payledger.schemas import LEDGER
from payledger.sources.ledger_store import append_orders, compact_ledger, read_ledger
from payledger.sources.tables import SchemaDrift, scan_orders
from tests import plain
from tests.compare import assert_same, rows_of, spark_rows


def utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_reports(spark, tables, scale):
    d = tables[scale]
    atts = plain.attempts(d)
    rules = defaultdict(int)
    totals = defaultdict(lambda: [0, 0, 0, decimal.Decimal(0)])
    late = defaultdict(lambda: [0, 0, None])
    merchants = defaultdict(lambda: [0, 0, set()])
    for a in atts:
        day = utc_day(a["received_at"])
        for rule in a["violations"]:
            rules[(day, rule)] += 1
        t = totals[(day, a["currency"])]
        t[0] += 1
        t[1 if a["valid"] else 2] += 1
        if a["valid"]:
            t[3] += a["amount_value"]
            m = merchants[a["merchant_id"]]
            m[0] += 1
            if a["idempotency_key"] is not None:
                m[1] += 1
                m[2].add(a["idempotency_key"])
        delay = (a["ingested_at"] - a["received_at"]).total_seconds()
        x = late[day]
        x[0] += 1
        x[1] += delay > 3600
        x[2] = delay if x[2] is None else max(x[2], delay)
    assert_same(spark_rows(intake_jobs.rejections_by_rule(spark, d)),
                rows_of((*k, n) for k, n in rules.items()), "rejections_by_rule")
    assert_same(spark_rows(intake_jobs.accepted_totals_by_day(spark, d)),
                rows_of((*k, *v) for k, v in totals.items()), "accepted_totals_by_day")
    assert_same(spark_rows(intake_jobs.late_request_report(spark, d)),
                rows_of((k, *v) for k, v in late.items()), "late_request_report")
    want = [(m, n, k, len(s), k - len(s), (k - len(s)) / n) for m, (n, k, s) in merchants.items()]
    assert_same(spark_rows(intake_jobs.retry_rate_by_merchant(spark, d)), rows_of(want), "retry_rate_by_merchant")


def rank_ok(values, got, p, tolerance=0.01):
    """True when ``got`` is a value whose rank (any rank among ties) lies within tolerance*n of p*n."""
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < got)
    hi = sum(1 for x in xs if x <= got)
    return got in xs and lo - tolerance * n <= p * n <= hi + tolerance * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_statistics(spark, tables, scale):
    d = tables[scale]
    log = defaultdict(list)
    for r in plain.table(d, "request_log"):
        log[(r["run_id"], r["phase"])].append(r["duration_ms"])
    for r in audit_jobs.latency_summary_approx(spark, d).collect():
        values = log[(r.run_id, r.phase)]
        assert r.samples == len(values)
        for p, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert rank_ok(values, got, p)

    amounts = defaultdict(list)
    orders = plain.table(d, "payment_order")
    for o in orders:
        if o["amount"] > 0:
            amounts[o["currency"]].append(o["amount"])
    for r in audit_jobs.approx_amount_quantiles_by_currency(spark, d).collect():
        assert r.orders == len(amounts[r.currency])
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(amounts[r.currency], got, p)

    merchants, count = defaultdict(set), defaultdict(int)
    for o in orders:
        day = utc_day(o["created_at"])
        count[day] += 1
        if o["merchant_id"] is not None:
            merchants[day].add(o["merchant_id"])
    for r in audit_jobs.approx_distinct_merchants_by_day(spark, d).collect():
        assert r.orders == count[r.business_date]
        assert abs(r.merchants_estimate - len(merchants[r.business_date])) <= 0.05 * len(merchants[r.business_date])

    keys, requests = defaultdict(set), defaultdict(set)
    for a in plain.attempts(d):
        day = utc_day(a["received_at"])
        requests[day].add(a["request_id"])
        if a["idempotency_key"] is not None:
            keys[day].add(a["idempotency_key"])
    for r in intake_jobs.approx_distinct_keys_by_day(spark, d).collect():
        assert r.requests == len(requests[r.business_date])
        assert abs(r.keys_estimate - len(keys[r.business_date])) <= 0.05 * len(keys[r.business_date])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_keys(spark, tables, scale):
    d = tables[scale]
    per_key = defaultdict(int)
    for a in plain.attempts(d):
        if a["idempotency_key"] is not None:
            per_key[a["idempotency_key"]] += 1
    n = sum(per_key.values())
    got = {r.idempotency_key: r for r in intake_jobs.heavy_idempotency_keys(spark, d).collect()}
    for key, c in per_key.items():
        if c > 0.001 * n:
            assert key in got
        if c <= 0.0005 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r.attempts_estimate - per_key[key]) <= 0.0005 * n
        assert math.isclose(r.share, r.attempts_estimate / n)


def test_sample_is_proportional_and_reproducible(spark, tables):
    d = tables["sf0.1"]
    first = audit_jobs.sample_orders_for_review(spark, d)
    rows = first.collect()
    again = audit_jobs.sample_orders_for_review(spark, d).repartition(5)
    assert rows_of(rows) == spark_rows(again)
    assert len({r.id for r in rows}) == len(rows)
    everything = spark.read.parquet(f"{d}/payment_order.parquet")
    per_status = {r.status: r["count"] for r in everything.groupBy("status").count().collect()}
    sampled = defaultdict(int)
    for r in rows:
        sampled[r.status] += 1
    for status, n in per_status.items():
        expected = 0.01 * n
        assert abs(sampled[status] - expected) <= 4 * math.sqrt(expected) + 1
    assert rows_of(rows) <= spark_rows(everything)


def test_response_json_format(spark, tables):
    d = tables["odd"]
    got = {r.id: r.response_json for r in intake_jobs.to_response_json(spark, d).collect()}
    for o in plain.table(d, "payment_order"):
        amount = f"{o['amount']:.4f}"
        created = o["created_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        fields = [("orderNo", json.dumps(o["order_no"], ensure_ascii=False)),
                  ("merchantId", json.dumps(o["merchant_id"], ensure_ascii=False)),
                  ("amount", amount), ("currency", json.dumps(o["currency"], ensure_ascii=False)),
                  ("status", json.dumps(o["status"], ensure_ascii=False)), ("createdAt", json.dumps(created))]
        want = "{" + ",".join(f'"{k}":{v}' for k, v in fields) + "}"
        assert got[o["id"]] == want


def test_stored_responses_have_the_same_shape(spark, tables):
    from payledger.functions.json import response_json

    store = spark.read.parquet(f"{tables['sf0.01']}/idempotency_record.parquet")
    mine = store.select("response_json", response_json(
        F.col("order_no"), F.col("merchant_id"), F.col("amount"), F.col("currency"), F.lit("INIT"),
        F.col("first_seen_at")).alias("mine"))
    assert mine.where(F.col("response_json") != F.col("mine")).count() == 0


def test_startup_check_fails_on_drift(spark, tables):
    d = tables["sf0.001"]
    orders = spark.read.parquet(f"{d}/payment_order.parquet")
    folder = tempfile.mkdtemp(prefix="drift-")
    orders.select(*[c for c in orders.columns if c != "channel_ref"], "channel_ref").write.parquet(f"{folder}/moved")
    orders.withColumn("amount", F.col("amount").cast("double")).write.parquet(f"{folder}/retyped")
    orders.write.partitionBy("currency").parquet(f"{folder}/partitioned")
    for mixed, part in (("lacking", orders.drop("merchant_id")), ("lacking-first", orders)):  # one drifted file among good ones
        part.coalesce(1).write.parquet(f"{folder}/{mixed}")
        (orders if mixed == "lacking" else orders.drop("channel_ref")).coalesce(1).write.mode("append").parquet(f"{folder}/{mixed}")
    for bad in ("moved", "retyped", "lacking", "lacking-first"):
        with pytest.raises(SchemaDrift):
            scan_orders(spark, f"{folder}/{bad}")
    with pytest.raises(SchemaDrift):
        scan_orders(spark, f"{folder}/partitioned")
    assert scan_orders(spark, f"{d}/payment_order.parquet").count() == orders.count()


def test_bad_batch_writes_nothing(spark, tables):
    d = tables["sf0.001"]
    existing = spark.read.schema(LEDGER).parquet(f"{d}/payment_order.parquet")
    root = tempfile.mkdtemp(prefix="append-")
    clash = existing.limit(3)
    result = append_orders(clash, root, "b1", ledger=existing)
    assert not result.written
    assert read_ledger(spark, root).count() == 0
    broken = existing.where(F.col("id") == existing.agg(F.min("id")).first()[0]).withColumn(
        "id", F.lit(10**12)).withColumn("order_no", F.lit("PO_x")).withColumn("amount", F.lit(0).cast("decimal(19,4)"))
    assert not append_orders(broken, root, "b2", ledger=existing).written
    fine = broken.withColumn("amount", F.lit(1).cast("decimal(19,4)"))
    assert append_orders(fine, root, "b3", ledger=existing).written
    assert append_orders(fine, root, "b3", ledger=existing).written
    assert read_ledger(spark, root).count() == 1


def test_compaction_law(spark, tables):
    d = tables["odd"]
    once = ledger_jobs.compact_ledger(spark, d)
    twice = compact_ledger(once, tempfile.mkdtemp(prefix="compact-") + "/ledger")
    original = spark_rows(spark.read.parquet(f"{d}/payment_order.parquet").select(*[f.name for f in LEDGER.fields]))
    assert_same(spark_rows(once), original, "compact once")
    assert_same(spark_rows(twice), original, "compact twice")


def test_purge_near_misses_and_empty_day(spark):
    base = dt.datetime(2026, 4, 15, 12, tzinfo=dt.timezone.utc)
    rows = [
        (1, "PO_1", "M-WARMUP-01", decimal.Decimal("10"), "CAD", "INIT", None, base, base),
        (2, "PO_2", "m-warmup-01", decimal.Decimal("10"), "CAD", "INIT", None, base, base),
        (3, "PO_3", "M-WARMUP-02 ", decimal.Decimal("10"), "CAD", "INIT", None, base, base),
        (4, "PO_4", None, decimal.Decimal("10"), "CAD", "INIT", None, base, base),
        (5, "PO_5", "M-WARMUP-01", decimal.Decimal("10"), "CAD", "INIT", None,
         base + dt.timedelta(days=1), base + dt.timedelta(days=1)),
    ]
    orders = spark.createDataFrame(rows, LEDGER)
    purge = spark.createDataFrame([("M-WARMUP-01",), ("M-WARMUP-01",), ("M-WARMUP-02",)], "merchant_id string")
    kept = ledger.purge_merchants(orders, purge)
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4]


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_exact_percentiles_with_hot_and_null_groups(spark, merge_partitions):
    """One group has most rows and many distinct values, so it lies in several partitions unless small ones are merged."""
    import random

    from payledger.operators.quantiles import exact_percentiles

    rng = random.Random(7)
    rows = [("hot", rng.choice((float(rng.randint(0, 50)), rng.random() * 500))) for _ in range(3000)]
    rows += [(g, rng.random() * 100) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    rows += [("one", 5.0), ("hot", None), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    ps = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, merge_partitions)
    try:
        found = {r.g: r for r in exact_percentiles(df, ["g"], "v", ps).collect()}
    finally:
        spark.conf.unset(setting)
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, values in groups.items():
        xs = sorted(values)
        for name, p in ps.items():
            h = (len(xs) - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            want = xs[lo] + (h - lo) * (xs[hi] - xs[lo])
            assert math.isclose(found[g][name], want, rel_tol=1e-12, abs_tol=1e-9), (g, name)
    assert set(found) == set(groups)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_settlement_match_rate_by_merchant(spark, tables, scale):
    from payledger.plans import reconciliation_jobs

    d = tables[scale]
    orders = plain.table(d, "payment_order")
    resolved = plain.resolve(plain.reconcile(orders, plain.statement_lines(d)))
    by_key = defaultdict(list)
    for o in orders:
        by_key[(utc_day(o["created_at"]), o["channel_ref"])].append(o["merchant_id"])
    per = defaultdict(lambda: [0, 0])
    for r in resolved:
        if r[3] != 1 or r[1] is None:
            continue
        m = by_key[(r[0], r[1])][0]
        per[(m, r[0])][0] += 1
        per[(m, r[0])][1] += r[2] in ("MATCHED", "TIMING")
    for o in orders:
        if o["channel_ref"] is None and o["status"] == "SUCCESS":
            per[(o["merchant_id"], utc_day(o["created_at"]))][0] += 1
    want = [(m, day, n, s, n - s, s / n) for (m, day), (n, s) in per.items()]
    got = spark_rows(reconciliation_jobs.settlement_match_rate_by_merchant(spark, d))
    assert_same(got, rows_of(want), "settlement_match_rate_by_merchant")


@pytest.mark.parametrize("session_zone", ["UTC", "America/Toronto", "Asia/Tokyo"])
def test_business_day_ignores_session_zone(spark, session_zone):
    from payledger.functions.time import assign_business_day, day_bounds

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        utc = dt.timezone.utc
        rows = [(1, dt.datetime(2024, 1, 2, 4, 59, 59, tzinfo=utc)), (2, dt.datetime(2024, 1, 2, 5, 0, 0, tzinfo=utc)),
                (3, dt.datetime(2026, 4, 2, 3, 59, 59, tzinfo=utc)), (4, dt.datetime(2026, 4, 2, 4, 0, 0, tzinfo=utc))]
        df = spark.createDataFrame(rows, "id long, created_at timestamp")
        days = {r.id: r.business_date for r in assign_business_day(df, "created_at", "America/Toronto").collect()}
        assert days == {1: dt.date(2024, 1, 1), 2: dt.date(2024, 1, 2), 3: dt.date(2026, 4, 1), 4: dt.date(2026, 4, 2)}
        start, end = day_bounds("2026-03-08", "America/Toronto")
        assert (end - start) == dt.timedelta(hours=23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_charge_audit_of_nothing(spark):
    from payledger.operators import audit

    empty = spark.createDataFrame([], LEDGER)
    row = audit.charge_audit(empty).first()
    assert (row.rows_written, row.distinct_orders, row.total_charged, row.first_insert, row.last_insert) == (
        0, 0, None, None, None)
    refused = spark.createDataFrame([("M-1", None, False)], "merchant_id string, amount decimal(19,4), valid boolean")
    none = audit.duplicate_charges(refused, on="merchant_id", charged=F.col("valid")).first()
    assert (none.orders, none.charged, none.duplicates, none.idempotent) == (0, decimal.Decimal("0.0000"), 0, False)


def test_purging_a_whole_day_removes_its_folder(spark, tmp_path):
    from payledger.sources.ledger_store import write_orders

    base = dt.datetime(2026, 4, 15, 16, tzinfo=dt.timezone.utc)
    rows = [(i, f"PO_{i}", "M-A" if i < 3 else "M-B", decimal.Decimal("1"), "CAD", "INIT", None,
             base + dt.timedelta(days=i // 3), base + dt.timedelta(days=i // 3)) for i in range(6)]
    orders = spark.createDataFrame(rows, LEDGER)
    out = str(tmp_path / "ledger")
    write_orders(ledger.purge_merchants(orders, spark.createDataFrame([("M-A",)], "merchant_id string")), out)
    days = sorted(p.name for p in (tmp_path / "ledger").iterdir() if p.name.startswith("business_date="))
    assert days == ["business_date=2026-04-16"]


def test_orders_that_are_fixed_are_not_stored_twice(spark, tmp_path):
    """Numbered orders come from written rows; an append checks and writes them without another copy, and still finds clashes."""
    from payledger.session import checkpoint_dir

    def copies():
        runs = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "payledger-runs")
        return len([name for name in os.listdir(runs) if name.startswith("orders-")]) if os.path.isdir(runs) else 0

    at = dt.datetime(2026, 4, 2, 12)
    orders = spark.createDataFrame([(n, f"PO_{n:032x}", "M", decimal.Decimal(5), "USD", "INIT", None, at, at) for n in (7, 8)], LEDGER)
    before = copies()
    assert append_orders(orders, str(tmp_path), "a", fixed=True).written and copies() == before
    again = append_orders(orders, str(tmp_path), "b", fixed=True)
    assert not again.written and again.problems.count() == 4
