"""Double charges, refunds, settlement and imports against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.functions import ids
from payledger.operators import charges, intake, ledger, settlement
from payledger.plans import settlement_jobs, status_jobs
from payledger.schemas import LEDGER, REFUND_EVENTS, STATUS_EVENTS
from payledger.sources.statement import read_statement
from payledger.sources.tables import read_table

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
LINES = "line_id long, channel string, channel_ref string, amount decimal(19,4), currency string, settled_at timestamp"


def order(number, at=0.0, merchant="m", amount="10", currency="CAD", status="SUCCESS", ref=None, order_no=None):
    when = START + dt.timedelta(seconds=at)
    return (number, order_no or f"PO_{number}", merchant, amount and Decimal(amount), currency, status, ref, when, when)


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_double_charges_across_tasks(spark, partitions):
    """One busy merchant holds most rows; its payments go on from task to task."""
    rng = random.Random(4)
    made, at = [], 0.0
    for number in range(6000):
        at += rng.choice((0, 1, 30, 60, 60.000001, 61, 500) if number % 1500 < 700 else (1, 2))
        made.append(order(number, at, rng.choice(["busy"] * 9 + ["m", "n", None]), rng.choice(["25"] * 9 + ["5"])))
    wanted, groups = {}, defaultdict(list)
    for row in made:
        if row[2]:
            groups[row[2:5]].append((row[7], row[0]))
    for (merchant, amount, currency), some in groups.items():
        payment = []
        for one in [*sorted(some), (dt.datetime.max.replace(tzinfo=dt.timezone.utc), 0)]:
            if payment and one[0] - payment[-1][0] > dt.timedelta(seconds=60):
                if len(payment) > 1:
                    wanted[payment[0][1]] = (merchant, currency, amount, len(payment), (len(payment) - 1) * amount)
                payment = []
            payment.append(one)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = charges.repeated_charges(spark.createDataFrame(made, LEDGER)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["first_id"]: (r["merchant_id"], r["currency"], r["amount"], r["charges"], r["overcharged"]) for r in found} == wanted
    assert max(r["charges"] for r in found) > 500


def test_refunds_are_counted_or_set_aside_with_a_reason(spark):
    orders = spark.createDataFrame([
        order(1), order(2, order_no="twice"), order(3, order_no="twice"), order(4, status="FAILED"), order(5, amount="7", merchant=None),
    ], LEDGER)
    made = [(1, "PO_1", "refund", "4", "CAD"), (1, "PO_1", "refund", "4", "CAD"), (2, "PO_1", "chargeback", "8", "CAD"), (3, "PO_1", "refund", "1", "USD"),
            (4, "twice", "refund", "1", "CAD"), (5, "PO_4", "refund", "1", "CAD"), (6, "PO_1 ", "refund", "1", "CAD"),
            (7, "PO_1", "refund", "0", "CAD"), (8, "PO_1", "refund", "-1", "CAD"), (9, None, "refund", "1", "CAD"), (10, "PO_5", None, "7", "CAD")]
    refunds = spark.createDataFrame([(n, no, kind, Decimal(a), c, START + dt.timedelta(hours=n)) for n, no, kind, a, c in made], REFUND_EVENTS)
    found = charges.assign_refunds(orders, refunds)
    assert sorted(r["refund_id"] for r in found.counted.collect()) == [1, 2, 10]
    assert {r["refund_id"]: r["reason"] for r in found.aside.collect()} == {
        3: "other_currency", 4: "several_charges", 5: "no_charge", 6: "no_charge", 7: "not_positive", 8: "not_positive", 9: "no_charge"}
    day = dt.date(2026, 3, 31)  # midnight UTC is the evening before in Toronto
    assert sorted(rows(charges.payout_statement(orders, found.counted, "America/Toronto")), key=str) == sorted([
        ("m", day, "CAD", 3, Decimal(30), 2, Decimal(12), Decimal(18)), (None, day, "CAD", 1, Decimal(7), 0, Decimal(0), Decimal(7)),
        (None, dt.date(2026, 4, 1), "CAD", 0, Decimal(0), 1, Decimal(7), Decimal(-7)),
    ], key=str)
    assert sum(r["payout"] for r in charges.payout_statement(orders, found.counted, "UTC").collect()) == 37 - 19
    assert rows(charges.over_refunded(found.counted)) == [(1, "PO_1", "m", "CAD", Decimal(10), Decimal(4), Decimal(8), Decimal(2), 2)]


def inserted_one_by_one(made, broken):
    taken, admitted = (set(), set()), []
    for row in sorted(made, key=lambda row: (row[0], row[1])):
        if row[0] not in broken and row[0] not in taken[0] and row[1] not in taken[1]:
            taken[0].add(row[0])
            taken[1].add(row[1])
            admitted.append(row)
    return admitted


def test_imported_rows_are_those_a_constrained_table_takes(spark):
    rng = random.Random(9)
    made = [order(rng.randint(1, 90), order_no=f"PO_{rng.randint(1, 90)}") for _ in range(150)]  # keys that clash in chains
    made += [order(1000 + n, order_no="hot", currency="cad" if n < 3 else "CAD") for n in range(300)] + [order(2000, merchant=None)]
    found = ledger.admit_orders(spark.createDataFrame(made, LEDGER))
    admitted, refused = rows(found.admitted.select("id", "order_no")), found.refused.collect()
    assert sorted(admitted) == [row[:2] for row in inserted_one_by_one(made, {1000, 1001, 1002, 2000})]
    assert Counter(admitted) + Counter((r["id"], r["order_no"]) for r in refused) == Counter(row[:2] for row in made)
    assert all(r["rules"] for r in refused) and ledger.check_unique(found.admitted).count() == 0
    again = ledger.admit_orders(found.admitted)
    assert again.refused.count() == 0 and again.admitted.count() == len(admitted)


def test_only_sure_settlements_complete_orders(spark):
    made = [order(1, status="PROCESSING", ref="a"), order(2, status="PROCESSING", ref="shared"), order(3, status="FAILED", ref="shared"),
            order(4, status="PROCESSING", ref="twice"), order(5, status="PROCESSING", ref="money"), order(6, status="PROCESSING"),
            order(7, status="INIT", ref="init"), order(8, status="PROCESSING", ref="A")]
    settled = [(1, "a", "10"), (2, "shared", "10"), (3, "twice", "10"), (4, "twice", "10"), (5, "money", "10.01"), (6, None, "10"), (7, "init", "10")]
    later = START + dt.timedelta(days=40)
    lines = spark.createDataFrame([(n, "card", ref, Decimal(a), "CAD", later) for n, ref, a in settled], LINES)
    orders = spark.createDataFrame(made, LEDGER)
    completed = settlement.completed_orders(orders, lines)
    assert [(r["id"], r["line_id"]) for r in completed.collect()] == [(1, 1)]
    after = {r["id"]: r for r in settlement.complete_orders(orders, completed).collect()}
    assert len(after) == len(made)
    assert (after[1]["status"], after[1]["updated_at"]) == ("SUCCESS", later.replace(tzinfo=None))
    assert all(after[row[0]]["status"] == row[5] for row in made[1:])
    history = settlement.settlement_history(orders, lines).collect()
    assert sorted((r["id"], r["line_id"], r["orders_sharing"]) for r in history) == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 3, 1), (4, 4, 1), (5, 5, 1), (7, 7, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_settlement_jobs_on_whole_tables(spark, tables, scale):
    orders = read_table(spark, tables[scale], "payment_order").collect()
    lines = read_statement(spark, f"{tables[scale]}/channel_statement.parquet").lines.collect()
    balance = sorted(settlement_jobs.clearing_balance_by_day(spark, tables[scale]).collect(), key=lambda r: (str(r["currency"]), str(r["business_date"])))
    money = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in orders:
        if r["status"] == "SUCCESS":
            money[r["currency"], r["created_at"] and r["created_at"].date()][0] += r["amount"] or 0
    for r in lines:
        money[r["currency"], r["settled_at"] and r["settled_at"].date()][1] += r["amount"]
    assert {(r["currency"], r["business_date"]): [r["charged"], r["settled"]] for r in balance} == money
    for currency in {r["currency"] for r in balance}:
        own = [r for r in balance if r["currency"] == currency and r["business_date"]]
        assert all(b["opening"] == a["closing"] for a, b in zip(own, own[1:]))
        assert all(r["closing"] == r["opening"] + r["charged"] - r["settled"] for r in own)
    refs = Counter(r["channel_ref"] for r in orders if r["channel_ref"] is not None)
    history = settlement_jobs.order_settlement_history(spark, tables[scale]).collect()
    assert len(history) == sum(refs[r["channel_ref"]] for r in lines)
    before = Counter(r["status"] for r in orders)
    after = Counter(r["status"] for r in settlement_jobs.settle_open_orders(spark, tables[scale]).collect())
    assert after.total() == before.total() and after["SUCCESS"] >= before["SUCCESS"] and after["FAILED"] >= before["FAILED"]


def test_status_updates_run_again_change_nothing(spark, tables, tmp_path):
    orders, events = (read_table(spark, tables["sf0.01"], name) for name in ("payment_order", "status_event"))
    first = status_jobs.update_ledger(orders, events, f"{tmp_path}/first")
    handled = spark.read.parquet(f"{tmp_path}/first/handled")
    again = status_jobs.update_ledger(first, events, f"{tmp_path}/again", handled)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert first.exceptAll(orders).count() > 0
    assert spark.read.parquet(f"{tmp_path}/again/skipped").count() == 0
    assert spark.read.parquet(f"{tmp_path}/again/handled").count() == events.select("event_id").distinct().count()
    new = spark.createDataFrame([(-1, first.where("status = 'PROCESSING'").first()["order_no"], 99, START + dt.timedelta(days=90), "FAILED", None)], STATUS_EVENTS)
    third = status_jobs.update_ledger(first, events.unionByName(new), f"{tmp_path}/third", handled)
    assert third.exceptAll(first).count() == 1


def test_opened_orders_and_their_public_fields(spark):
    accepted = spark.createDataFrame([(7, "m", Decimal("1.5"), "CAD", START)], "request_id long, merchant_id string, amount_value decimal(19,4), currency string, received_at timestamp")
    opened = intake.number_orders(intake.open_orders(accepted), 41, "s")
    when, number = START.replace(tzinfo=None), opened.first()["order_no"]
    assert rows(opened) == [(42, number, "m", Decimal("1.5000"), "CAD", "INIT", None, when, when)]
    shown = intake.to_response(opened)
    assert shown.columns == ["orderNo", "merchantId", "amount", "currency", "status", "createdAt"]
    assert rows(shown) == [(number, "m", Decimal("1.5000"), "CAD", "INIT", when)]


def test_order_numbers_depend_on_the_deployments_key(spark, monkeypatch):
    one = lambda: spark.range(1).select(ids.order_no(F.col("id"))).first()[0]
    first = one()
    assert one() == first
    monkeypatch.setenv(ids.KEY_VARIABLE, "another")
    assert one() != first
    monkeypatch.delenv(ids.KEY_VARIABLE)
    with pytest.raises(RuntimeError):
        one()
    spark.conf.set(ids.KEY_SETTING, "set in Spark")
    try:
        assert one() not in (first, None)
    finally:
        spark.conf.unset(ids.KEY_SETTING)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_are_allocated_and_payouts_add_up(spark, tables, scale):
    orders = [r for r in read_table(spark, tables[scale], "payment_order").collect() if r["status"] == "SUCCESS"]
    lines = read_statement(spark, f"{tables[scale]}/channel_statement.parquet").lines.collect()
    sides = defaultdict(lambda: ([], []))
    early = lambda value: (value is not None, value)  # nulls first
    for side, some, when, number in ((0, orders, "created_at", "id"), (1, lines, "settled_at", "line_id")):
        for r in sorted(some, key=lambda r: (early(r[when]), early(r[number]))):
            sides[(r["channel_ref"], r["currency"], r["amount"]) if r["channel_ref"] is not None else (side, r[number])][side].append(r[number])
    wanted = Counter()
    for mine, theirs in sides.values():
        for n in range(max(len(mine), len(theirs))):
            wanted[(mine[n] if n < len(mine) else None, theirs[n] if n < len(theirs) else None)] += 1
    found = settlement_jobs.allocate_settlements(spark, tables[scale]).collect()
    assert Counter((r["id"], r["line_id"]) for r in found) == wanted
    assert all(r["class"] == {(True, True): "PAID", (True, False): "UNPAID"}.get((r["order_no"] is not None or r["id"] is not None, r["line_id"] is not None), "SURPLUS")
               for r in found)

    once = lambda name, key: {r[key]: r for r in read_table(spark, tables[scale], name).collect()}
    payouts, entries, good = once("channel_payout", "payout_id"), once("payout_entry", "entry_id"), {r["line_id"]: r for r in lines}
    naming = Counter(e["line_id"] for e in entries.values() if e["line_id"] is not None)
    figures = {n: [0, 0, 0, Decimal(0), Decimal(0)] for n in payouts}
    fees = defaultdict(list)
    for e in entries.values():
        if e["payout_id"] in payouts:
            own, line = figures[e["payout_id"]], good.get(e["line_id"])
            matched = line is not None and line["currency"] == payouts[e["payout_id"]]["currency"]
            own[0] += 1
            own[1] += e["line_id"] is not None and not matched
            own[2] += naming[e["line_id"]] > 1
            own[3] += line["amount"] if matched else 0
            own[4] += e["fee"] or 0
            if matched:
                fees[e["line_id"]].append(e["fee"] or 0)
    got = settlement_jobs.reconcile_channel_payouts(spark, tables[scale]).collect()
    assert {r["payout_id"]: [r["entries"], r["unmatched_lines"], r["repeated_lines"], r["gross"], r["fees"]] for r in got} == figures
    assert all(r["paid"] is None or r["difference"] == r["paid"] - r["gross"] + r["fees"] for r in got)

    paid = [r for r in found if r["class"] == "PAID"]
    net = settlement_jobs.merchant_net_settlements(spark, tables[scale]).collect()
    assert sum(r["lines"] for r in net) == len(paid) and sum(r["settled"] for r in net) == sum(r["amount"] for r in paid)
    assert sum(r["fees"] for r in net) == sum(sum(fees.get(r["line_id"], [])) for r in paid)
    assert sum(r["awaiting_payout"] for r in net) == sum(r["line_id"] not in fees for r in paid)
    assert all(r["net"] == r["settled"] - r["fees"] for r in net)


def proposals_plainly(orders, lines):
    carried, settled = {r["channel_ref"] for r in orders} - {None}, {r["channel_ref"] for r in lines} - {None}
    stray = [r for r in lines if r["channel_ref"] not in carried]
    unpaid = [r for r in orders if r["status"] == "SUCCESS" and r["updated_at"] and r["channel_ref"] not in settled]
    fits = lambda line, one: (line["currency"], line["amount"]) == (one["currency"], one["amount"]) and (
        dt.timedelta(0) <= line["settled_at"] - one["updated_at"] <= dt.timedelta(hours=72))
    of_line = {line["line_id"]: [one for one in unpaid if fits(line, one)] for line in stray}
    wanted = Counter(one["id"] for some in of_line.values() for one in some)
    return {n: (len(some), some[0]["id"] if len(some) == 1 and wanted[some[0]["id"]] == 1 else None) for n, some in of_line.items()}


def test_orders_are_proposed_only_when_certain(spark, tables):
    rng = random.Random(12)
    made = [order(n, rng.randint(0, 400) * 3600, amount=rng.choice(["5", "10", "20.5", str(n)])) for n in range(300)]
    settled = [(n, "card", rng.choice([None, "unknown"]), Decimal(rng.choice(["5", "10", "20.5", str(rng.randint(0, 300))])), "CAD",
                START + dt.timedelta(hours=rng.randint(0, 480))) for n in range(1, 200)]
    cases = [(spark.createDataFrame(made, LEDGER), spark.createDataFrame(settled, LINES))]
    for scale in ("sf0.01", "odd"):
        cases.append((read_table(spark, tables[scale], "payment_order"), read_statement(spark, f"{tables[scale]}/channel_statement.parquet").lines))
    for orders, lines in cases:
        found = settlement.propose_orders(orders, lines).collect()
        assert {r["line_id"]: (r["candidates"], r["id"]) for r in found} == proposals_plainly(orders.collect(), lines.collect())
        assert len({r["line_id"] for r in found}) == len(found)
