"""The daily close against a plain-Python run of the same day."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from payledger.plans import daily_close
from payledger.sources.tables import read_table

from tests import plain

DAY = dt.date(2026, 4, 15)


def on_day(instant) -> bool:
    return instant is not None and instant.astimezone(dt.timezone.utc).date() == DAY


def closed_plainly(tables_dir: str) -> dict:
    attempts = plain.attempts(tables_dir)
    outcome = plain.classify(attempts, plain.table(tables_dir, "idempotency_record"))
    taken = [{"id": f"new-{a['request_id']}", "order_no": f"new-{a['request_id']}", "amount": a["amount_value"],
              "currency": a["currency"], "status": "INIT", "channel_ref": None, "created_at": a["received_at"],
              "updated_at": a["received_at"]}
             for a in attempts if outcome[a["request_id"]][0] == 201 and on_day(a["received_at"])]
    events, lines = plain.table(tables_dir, "status_event"), plain.statement_lines(tables_dir)
    ledger = list(plain.fold_status(plain.table(tables_dir, "payment_order") + taken, events)[0].values())
    orders_of, lines_of = (Counter(r["channel_ref"] for r in rows) for rows in (ledger, lines))
    line_of = {r["channel_ref"]: r for r in lines}
    for row in ledger:
        ref = row["channel_ref"]
        if ref is not None and row["status"] == "PROCESSING" and orders_of[ref] == lines_of[ref] == 1 and (
                row["amount"], row["currency"]) == (line_of[ref]["amount"], line_of[ref]["currency"]):
            row["status"] = "SUCCESS"
    report = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0, Decimal(0), 0])
    for row in taken:
        report[row["currency"]][0] += 1
        report[row["currency"]][1] += row["amount"]
    for row in ledger:
        if on_day(row["created_at"]) and row["status"] == "SUCCESS":
            report[row["currency"]][2] += row["amount"] or 0
        elif on_day(row["created_at"]) and row["status"] in ("INIT", "PROCESSING"):
            report[row["currency"]][3] += 1
    for row in lines:
        if on_day(row["settled_at"]):
            report[row["currency"]][4] += row["amount"]
    for row in plain.resolve(plain.reconcile(ledger, lines)):
        if row[0] == DAY and row[2] not in ("MATCHED", "TIMING"):
            report[row[6] if row[6] is not None else row[8]][5] += 1
    return dict(report)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_of_a_day(spark, tables, scale):
    report = daily_close.close_business_day(spark, tables[scale]).collect()
    assert len(report) == len({r["currency"] for r in report})
    assert {r["currency"]: list(r)[1:] for r in report} == closed_plainly(tables[scale])


def test_a_rerun_replaces_its_own_output_and_the_next_day_goes_on(spark, tables, tmp_path):
    requests, store, ledger, events, lines = (read_table(spark, tables["sf0.001"], name) for name in (
        "payment_requests", "idempotency_record", "payment_order", "status_event", "channel_statement"))
    out = str(tmp_path)
    folders = ["attempts", "bad_lines", "store", "ledger", "completed", "results", "summary", "report"]

    def written():
        return {name: Counter(map(str, spark.read.parquet(f"{out}/{name}").collect())) for name in folders}

    first = Counter(daily_close.close_day(requests, store, ledger, events, lines, DAY, out).collect())
    before = written()
    assert Counter(daily_close.close_day(requests, store, ledger, events, lines, DAY, out).collect()) == first
    assert written() == before
    refused = spark.read.parquet(f"{out}/attempts").where("outcome = 400")
    assert refused.count() > 0 and refused.where("size(violations) = 0").isEmpty()
    assert spark.read.parquet(f"{out}/bad_lines").where("reason is null").isEmpty()

    closed = spark.read.schema(ledger.schema).parquet(f"{out}/ledger/batch={DAY}")
    known = store.unionByName(spark.read.parquet(f"{out}/store").drop("batch"))
    daily_close.close_day(requests, known, closed, events, lines, DAY + dt.timedelta(days=1), out)
    after = spark.read.schema(ledger.schema).parquet(f"{out}/ledger/batch={DAY + dt.timedelta(days=1)}")
    assert after.count() > closed.count() > ledger.count()
    assert after.select("id").distinct().count() == after.count()
    keys = spark.read.parquet(f"{out}/store").select("idempotency_key")
    assert keys.distinct().count() == keys.count()
