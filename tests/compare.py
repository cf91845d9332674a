"""Result comparison helpers: Spark rows against DuckDB rows or plain Python rows, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLE_NAMES = (
    "payment_requests", "payment_order", "idempotency_record", "channel_statement",
    "status_event", "refund_event", "request_log", "order_lookup", "merchant_purge",
)


def normal(value):
    """One comparable form per value: naive UTC instants, 4-place decimals, rounded floats."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.0001"))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of(df.collect())


def duck_rows(sql: str, tables_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def _split(row):
    fixed = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return fixed, floats


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def _fuzzy_equal(actual: Counter, expected: Counter) -> bool:
    """Equal up to float rounding: rows agree on every other field and floats agree closely."""
    if sum(actual.values()) != sum(expected.values()):
        return False
    groups: dict = {}
    for row, n in expected.items():
        fixed, floats = _split(row)
        groups.setdefault(fixed, []).extend([floats] * n)
    for row, n in actual.items():
        fixed, floats = _split(row)
        pool = groups.get(fixed)
        for _ in range(n):
            match = next((i for i, f in enumerate(pool or []) if _close(f, floats)), None)
            if match is None:
                return False
            pool.pop(match)
    return True


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected or _fuzzy_equal(actual, expected):
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
