"""Attempt outcomes, winners, replays, store merges and idempotent intake against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payledger.operators import intake
from payledger.schemas import STORE
from tests import plain
from tests.test_intake import requests_df


def test_herd_scenario_idempotent(spark):
    herd = ['{"merchantId":"M-LOADTEST","amount":"10.00","currency":"CAD"}'] * 200
    reqs = requests_df(spark, herd, keys=["herd-key"] * 200)
    empty = spark.createDataFrame([], STORE)
    result = intake.create_orders(reqs, idempotent=True, store=empty)
    orders = result.orders.collect()
    assert len(orders) == 1 and orders[0].amount == decimal.Decimal("10.0000")
    outcomes = Counter(r.outcome for r in result.attempts.collect())
    assert outcomes == {201: 1, 200: 199}


def test_attempts_of_a_day_lie_in_a_folder_of_their_own(spark):
    """A job that takes in one day after the other reads each attempt once, not once a day."""
    days = ["2026-04-01", "2026-04-02", "2026-04-03"]
    rows = [(n, days[n % 3], True, "x") for n in range(30)]
    attempts = intake.slim_attempts(spark.createDataFrame(rows, "request_id long, _day string, valid boolean, body string"), by="_day")
    one = [set(attempts.where(F.col("_day") == day).select(F.input_file_name()).distinct().toPandas().iloc[:, 0]) for day in days]
    assert all(one) and not (one[0] & one[1] or one[1] & one[2] or one[0] & one[2])
    assert sorted(tuple(r) for r in attempts.select("request_id", "_day").collect()) == [(n, days[n % 3]) for n in range(30)]
