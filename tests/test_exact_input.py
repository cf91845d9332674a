"""Bodies that are nearly JSON objects, amounts with large exponents, and answers to retries within one feed.

All request bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from payledger.functions.amounts import parse_amounts
from payledger.operators import intake

GOOD = '{"merchantId":"M","amount":"1.00","currency":"CAD"}'
T0 = dt.datetime(2026, 4, 1, 12)


def requests(spark, bodies, key=None):
    rows = [(n, T0 + dt.timedelta(seconds=n), T0 + dt.timedelta(seconds=n), key, body) for n, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, ingested_at timestamp, idempotency_key string, body string")


@pytest.mark.parametrize("after", [" junk}", " }", '{"x":1}', "],[{}", "]}", "}]}", "," + GOOD, '],"seal":"x"}'])
def test_text_after_the_object_is_malformed(spark, after):
    rows = intake.decode_requests(requests(spark, [GOOD + after, GOOD, f" {GOOD}\n"])).orderBy("request_id").collect()
    assert [r["malformed"] for r in rows] == [True, False, False]
    assert rows[0]["merchant_id"] is None and rows[1]["merchant_id"] == "M"


def test_bare_amounts_keep_their_text_however_the_key_is_spelled(spark):
    bodies = ['{"merchantId":"M","%s":999999999999999.9999,"currency":"CAD"}' % key
              for key in ("amount", "\\u0061mount", "a\\u006Dou\\u006et")]
    assert {r["amount"] for r in intake.decode_requests(requests(spark, bodies)).collect()} == {"999999999999999.9999"}


@pytest.mark.parametrize("mode", ["strict", "round"])
def test_digits_and_exponent_are_judged_together(spark, mode):
    texts = ["1" + "0" * 100 + "e-100", "0." + "0" * 100 + "1e101", "1e999999999999999999999", "1e-5000"]
    got = {r["amount_text"]: r["amount"] for r in
           parse_amounts(spark.createDataFrame([(t,) for t in texts], "amount string"), "amount", mode).collect()}
    assert got[texts[1]] == Decimal("1.0000") and got[texts[2]] is None
    assert got[texts[3]] == (None if mode == "strict" else Decimal("0.0000"))
    if mode == "round":
        assert got[texts[0]] == Decimal("1.0000")
