"""Decoding, validation, money parsing, ids and batch intake, checked against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from payledger.functions import amounts
from payledger.operators import intake
from payledger.plans import intake_jobs
from payledger.schemas import REQUESTS
from tests import plain
from tests.compare import assert_same, rows_of, spark_rows

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def requests_df(spark, bodies, keys=None):
    keys = keys or [None] * len(bodies)
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i), k, b)
            for i, (b, k) in enumerate(zip(bodies, keys))]
    return spark.createDataFrame(rows, REQUESTS)


def body(merchant="M-1", amount='"10.00"', currency="CAD"):
    """A request body; ``merchant`` and ``currency`` are JSON string contents, None meaning null."""
    def text(v):
        return "null" if v is None else f'"{v}"'

    return f'{{"merchantId":{text(merchant)},"amount":{amount},"currency":{text(currency)}}}'


def verdicts(spark, bodies):
    out = intake.validate_requests(requests_df(spark, bodies)).orderBy("request_id").collect()
    return [r.violations for r in out]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_strict_json(spark, tables, scale):
    d = tables[scale]
    got = spark_rows(intake_jobs.decode_requests(spark, d).select(
        "request_id", "merchant_id", "amount", "currency", "malformed"))
    want = rows_of(
        (r["request_id"], *plain.decode(r["body"])) for r in plain.table(d, "payment_requests")
    )
    assert_same(got, want, "decode_requests")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_matches_rules(spark, tables, scale):
    d = tables[scale]
    got = spark_rows(intake_jobs.validate_requests(spark, d).select("request_id", "violations"))
    want = rows_of(
        (r["request_id"], plain.violations(*plain.decode(r["body"]))) for r in plain.table(d, "payment_requests")
    )
    assert_same(got, want, "validate_requests")


def test_amount_edge_cases(spark):
    cases = {
        '"0.0001"': [], '"10.00"': [], '"1e3"': [], '"999999999999999.9999"': [],
        "999999999999999.9999": [], "10.00000": ["amount_digits"],
        '"0"': ["amount_not_positive"], '"-1"': ["amount_not_positive"],
        '"10.00005"': ["amount_digits"], '"0.00004"': ["amount_digits"],
        '"10.00000"': ["amount_digits"], '"1000000000000000"': ["amount_digits"],
        "null": ["amount_missing"], '"ten"': ["malformed"], '"NaN"': ["malformed"],
    }
    bodies = [body(amount=a) for a in cases]
    assert verdicts(spark, bodies) == list(cases.values())


def test_bare_number_amount_kept_exactly(spark):
    df = intake.decode_requests(requests_df(spark, ['{"merchantId":"M","amount":999999999999999.9999,"currency":"CAD"}',
                                                    '{"amount" : 10.00000 ,"merchantId":"M","currency":"CAD"}']))
    assert [r.amount for r in df.orderBy("request_id").collect()] == ["999999999999999.9999", "10.00000"]


def test_body_edge_cases(spark):
    bodies = ["", "null", "[]", '{"amount":', "{'merchantId':'M','amount':'1','currency':'CAD'}",
              "merchantId=M&amount=1&currency=CAD", '{"merchantId":"M","amount":"1","currency":"CAD"} x',
              '{"merchantId":"M","amount":NaN,"currency":"CAD"}']
    assert verdicts(spark, bodies) == [["malformed"]] * len(bodies)


def test_merchant_and_currency_rules(spark):
    emoji33 = "\U0001F6D2" * 33
    cases = [
        (body(merchant=None), ["merchant_blank"]),
        (body(merchant=""), ["merchant_blank"]),
        (body(merchant=" "), ["merchant_blank"]),
        (body(merchant="\\t"), ["merchant_blank"]),
        (body(merchant="M" * 64), []),
        (body(merchant="M" * 65), ["merchant_too_long"]),
        (body(merchant=emoji33), ["merchant_too_long"]),
        (body(currency="ZZZ"), []),
        (body(currency="cad"), ["currency_format"]),
        (body(currency="CA"), ["currency_format"]),
        (body(currency="CADX"), ["currency_format"]),
        (body(currency="CAD\\n"), ["currency_format"]),
        (body(currency=""), ["currency_blank", "currency_format"]),
        (body(currency=None), ["currency_blank"]),
    ]
    assert verdicts(spark, [b for b, _ in cases]) == [v for _, v in cases]


def parse(spark, texts, mode):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, amount string")
    return [(r.amount, r.reason) for r in amounts.parse_amounts(df, "amount", mode).orderBy("line_id").collect()]


def test_parse_amounts_strict_and_round(spark):
    D = decimal.Decimal
    texts = ["25", "25.00", "25.0000", "12.345678", "10.00005", "0.00004", "-5.00", "", "n/a", "1,234.00",
             " 12.00", None, "1e3", "999999999999999.99995", ".5", "5."]
    strict = parse(spark, texts, "strict")
    assert strict == [
        (D("25.0000"), None), (D("25.0000"), None), (D("25.0000"), None), (None, "too_many_digits"),
        (None, "too_many_digits"), (None, "too_many_digits"), (D("-5.0000"), None), (None, "not_a_number"),
        (None, "not_a_number"), (None, "not_a_number"), (None, "not_a_number"), (None, "missing"),
        (D("1000.0000"), None), (None, "too_many_digits"), (D("0.5000"), None), (D("5.0000"), None),
    ]
    rounded = parse(spark, texts, "round")
    assert rounded[3] == (D("12.3457"), None)
    assert rounded[4] == (D("10.0001"), None)
    assert rounded[5] == (D("0.0000"), None)
    assert rounded[13] == (None, "too_many_digits")
    assert parse(spark, ["-10.00005"], "round") == [(D("-10.0001"), None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_amounts_strict_matches_decimal(spark, tables, scale):
    d = tables[scale]
    got = spark_rows(intake_jobs.parse_amounts_strict(spark, d))

    def expect(t):
        if t is None:
            return None, "missing"
        if not plain.NUMBER.fullmatch(t):
            return None, "not_a_number"
        ints, fracs, _ = plain.digits(t)
        if ints > 15 or fracs > 4:
            return None, "too_many_digits"
        return decimal.Decimal(t).quantize(plain.Q4), None

    want = rows_of((r["line_id"], r["amount"], *expect(r["amount"])) for r in plain.table(d, "channel_statement"))
    assert_same(got, want, "parse_amounts_strict")


def test_order_numbers_are_stable_and_unique(spark, tables):
    d = tables["sf0.01"]
    first = {r.request_id: r.order_no for r in intake_jobs.assign_order_no(spark, d).collect()}
    second = {r.request_id: r.order_no for r in
              intake_jobs.assign_order_no(spark, d).repartition(3).collect()}
    assert first == second
    assert len(set(first.values())) == len(first)
    assert all(re.fullmatch(r"PO_[0-9a-f]{32}", v) for v in first.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assign_ids_are_gap_free_in_arrival_order(spark, tables, scale):
    d = tables[scale]
    got = {r.request_id: r.id for r in intake_jobs.assign_ids(spark, d, start_after=1000).collect()}
    distinct = {r["request_id"]: r["received_at"] for r in plain.table(d, "payment_requests")}
    order = sorted(distinct, key=lambda rid: (distinct[rid], rid))
    assert got == {rid: 1000 + i + 1 for i, rid in enumerate(order)}


def test_create_orders_batch_laws(spark, tables):
    d = tables["odd"]
    orders = intake_jobs.create_orders_batch(spark, d).collect()
    valid = [a for a in plain.attempts(d) if a["valid"]]
    assert sorted(o.id for o in orders) == list(range(1, len(valid) + 1))
    assert len({o.order_no for o in orders}) == len(orders)
    got = rows_of((o.merchant_id, o.amount, o.currency, o.status, o.channel_ref, o.created_at) for o in orders)
    want = rows_of((a["merchant_id"], a["amount_value"], a["currency"], "INIT", None, a["received_at"]) for a in valid)
    assert_same(got, want, "create_orders_batch")
    again = intake_jobs.create_orders_batch(spark, d)
    assert_same(spark_rows(again), rows_of(orders), "rerun")


def test_herd_scenario_non_idempotent(spark):
    herd = ['{"merchantId":"M-LOADTEST","amount":"10.00","currency":"CAD"}'] * 200
    reqs = requests_df(spark, herd, keys=["herd-key"] * 200)
    from payledger.operators import audit

    orders = intake.create_orders(reqs).orders
    a = audit.payment_audit(orders).first()
    assert (a.rows_written, a.distinct_orders, a.total_charged, a.duplicates) == (200, 200, decimal.Decimal("2000.0000"), 199)
    assert orders.agg(F.count_distinct("order_no")).first()[0] == 200


def test_attempts_do_not_depend_on_input_splits(spark, tables):
    requests = spark.read.parquet(f"{tables['odd']}/payment_requests.parquet")
    cols = ["request_id", "merchant_id", "amount", "currency", "violations", "valid", "amount_value", "body"]
    few = intake.checked_attempts(requests.coalesce(1)).select(*cols)
    many = intake.checked_attempts(requests.repartition(spark.sparkContext.defaultParallelism * 2)).select(*cols)
    assert_same(spark_rows(many), spark_rows(few), "checked_attempts by input splits")
