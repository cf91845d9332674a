"""Plain-Python versions of the rules, written independently of the Spark code, used as oracles.

They work row by row on small tables read with pyarrow, so they are slow but
simple enough to trust: strict JSON through ``json.loads``, digits through
``decimal``, and the idempotency, status and reconciliation rules as loops.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
LETTERS3 = re.compile(r"[A-Z]{3}")
Q4 = decimal.Decimal("0.0001")


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


class _Number(str):
    """A JSON number kept as its literal text."""


def _reject_constant(name):
    raise ValueError(name)


def decode(body):
    """(merchant_id, amount text, currency, malformed)."""
    if body is None:
        return None, None, None, True
    try:
        obj = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except ValueError:
        return None, None, None, True
    if not isinstance(obj, dict):
        return None, None, None, True

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return str(v)

    return text(obj.get("merchantId")), text(obj.get("amount")), text(obj.get("currency")), False


def digits(text: str) -> tuple[int, int, bool]:
    """(integer digits, fraction digits, is zero) as BigDecimal counts them."""
    d = decimal.Decimal(text)
    sign, coeff, exp = d.as_tuple()
    precision = len(coeff)
    return precision + exp, max(-exp, 0), d == 0


def blank(s) -> bool:
    return s is None or all(ord(c) <= 0x20 for c in s)


def violations(merchant, amount, currency, malformed) -> list[str]:
    if malformed or (amount is not None and not NUMBER.fullmatch(amount)):
        return ["malformed"]
    out = []
    if amount is not None:
        ints, fracs, zero = digits(amount)
        if ints > 15 or fracs > 4:
            out.append("amount_digits")
    else:
        out.append("amount_missing")
    if amount is not None and (zero or amount.startswith("-")):
        out.append("amount_not_positive")
    if blank(currency):
        out.append("currency_blank")
    if currency is not None and not LETTERS3.fullmatch(currency):
        out.append("currency_format")
    if blank(merchant):
        out.append("merchant_blank")
    if merchant is not None and len(merchant.encode("utf-16-be")) // 2 > 64:
        out.append("merchant_too_long")
    return sorted(out)


def attempts(tables_dir: str) -> list[dict]:
    """Distinct requests, decoded and validated."""
    seen = {}
    for r in table(tables_dir, "payment_requests"):
        seen.setdefault(r["request_id"], r)
    out = []
    for r in seen.values():
        m, a, c, bad = decode(r["body"])
        v = violations(m, a, c, bad)
        value = decimal.Decimal(a).quantize(Q4) if not v else None
        out.append({**r, "merchant_id": m, "amount": a, "currency": c, "malformed": bad,
                    "violations": v, "valid": not v, "amount_value": value})
    return out


def classify(rows: list[dict], store: list[dict], in_flight: dt.timedelta = dt.timedelta(0)) -> dict[int, tuple]:
    """request_id -> (outcome, winner_request_id)."""
    stored = {s["idempotency_key"]: s for s in store}
    first: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["request_id"])):
        if r["valid"] and r["idempotency_key"] is not None:
            first.setdefault(r["idempotency_key"], r)
    out = {}
    for r in rows:
        key = r["idempotency_key"]
        if not r["valid"]:
            out[r["request_id"]] = (400, None)
            continue
        if key is None:
            out[r["request_id"]] = (201, None)
            continue
        if key in stored:
            s = stored[key]
            w = (s["request_id"], s["first_seen_at"], s["merchant_id"], s["amount"], s["currency"], True)
        else:
            f = first[key]
            w = (f["request_id"], f["received_at"], f["merchant_id"], f["amount_value"], f["currency"], False)
        if not w[5] and r["request_id"] == w[0]:
            out[r["request_id"]] = (201, w[0])
        elif (r["merchant_id"], r["amount_value"], r["currency"]) != (w[2], w[3], w[4]):
            out[r["request_id"]] = (422, w[0])
        elif in_flight and r["received_at"] < w[1] + in_flight:
            out[r["request_id"]] = (409, w[0])
        else:
            out[r["request_id"]] = (200, w[0])
    return out


LEGAL = {("INIT", "PROCESSING"), ("INIT", "FAILED"), ("PROCESSING", "SUCCESS"), ("PROCESSING", "FAILED")}


def fold_status(ledger: list[dict], events: list[dict]):
    """(updated rows by id, skipped events as (event_id, id, from_status, reason))."""
    distinct = {}
    for e in events:
        distinct.setdefault(e["event_id"], e)
    by_order = defaultdict(list)
    for e in distinct.values():
        by_order[e["order_no"]].append(e)
    for evs in by_order.values():
        evs.sort(key=lambda e: (e["event_at"], e["seq"], e["event_id"]))
    known = {r["order_no"] for r in ledger}
    updated, skipped, applied = {}, [], []
    for row in ledger:
        state, ref, at = row["status"], row["channel_ref"], row["updated_at"]
        for e in by_order.get(row["order_no"], []):
            to = e["to_status"]
            if to == state:
                continue
            if (state, to) in LEGAL:
                applied.append((row["id"], e["event_id"], e["event_at"], state, to))
                state, at = to, e["event_at"]
                if ref is None and e["channel_ref"] is not None:
                    ref = e["channel_ref"]
            else:
                skipped.append((e["event_id"], e["order_no"], to, row["id"], state, "illegal_transition"))
        updated[row["id"]] = {**row, "status": state, "channel_ref": ref, "updated_at": at}
    for order_no, evs in by_order.items():
        if order_no not in known:
            skipped += [(e["event_id"], order_no, e["to_status"], None, None, "unknown_order") for e in evs]
    return updated, skipped, applied


def statement_lines(tables_dir: str) -> list[dict]:
    """Good statement lines, distinct by line_id, with exact amounts."""
    seen = {}
    for r in table(tables_dir, "channel_statement"):
        seen.setdefault(r["line_id"], r)
    out = []
    for r in seen.values():
        t = r["amount"]
        if t is None or not NUMBER.fullmatch(t):
            continue
        ints, fracs, _ = digits(t)
        if ints > 15 or fracs > 4:
            continue
        value = decimal.Decimal(t)
        if value <= 0:
            continue
        out.append({**r, "amount": value.quantize(Q4)})
    return out


def reconcile(orders: list[dict], lines: list[dict]) -> list[tuple]:
    """Rows (date, ref, class, order_count, line_count, local_amt, local_cur, chan_amt, chan_cur)."""
    def day(ts):
        return ts.astimezone(dt.timezone.utc).date()

    o_groups, l_groups, rows = defaultdict(list), defaultdict(list), []
    for o in orders:
        if o["channel_ref"] is None:
            if o["status"] == "SUCCESS":
                rows.append((day(o["created_at"]), None, "MISSING_IN_CHANNEL", 1, 0, o["amount"], o["currency"], None, None))
        else:
            o_groups[(day(o["created_at"]), o["channel_ref"])].append(o)
    for ln in lines:
        if ln["channel_ref"] is None:
            rows.append((day(ln["settled_at"]), None, "MISSING_LOCALLY", 0, 1, None, None, ln["amount"], ln["currency"]))
        else:
            l_groups[(day(ln["settled_at"]), ln["channel_ref"])].append(ln)
    for key in set(o_groups) | set(l_groups):
        os_, ls = o_groups.get(key, []), l_groups.get(key, [])
        la = sum((o["amount"] for o in os_), decimal.Decimal(0)) if os_ else None
        ca = sum((x["amount"] for x in ls), decimal.Decimal(0)) if ls else None
        lc = os_[0]["currency"] if os_ and len({o["currency"] for o in os_}) == 1 else None
        cc = ls[0]["currency"] if ls and len({x["currency"] for x in ls}) == 1 else None
        if len(os_) > 1 or len(ls) > 1:
            cls = "DUPLICATE_REF"
        elif not os_:
            cls = "MISSING_LOCALLY"
        elif not ls:
            cls = "MISSING_IN_CHANNEL" if os_[0]["status"] == "SUCCESS" else None
        elif lc != cc:
            cls = "CURRENCY_MISMATCH"
        elif la != ca:
            cls = "AMOUNT_MISMATCH"
        elif os_[0]["status"] != "SUCCESS":
            cls = "STATUS_MISMATCH"
        else:
            cls = "MATCHED"
        if cls:
            rows.append((key[0], key[1], cls, len(os_), len(ls), la, lc, ca, cc))
    return rows


def resolve(rows: list[tuple]) -> list[tuple]:
    mic = [r for r in rows if r[2] == "MISSING_IN_CHANNEL" and r[1] is not None]
    ml = [r for r in rows if r[2] == "MISSING_LOCALLY" and r[1] is not None]
    cand = defaultdict(list)
    for a in mic:
        for b in ml:
            if a[1] == b[1] and a[5] == b[7] and a[6] == b[8] and abs((b[0] - a[0]).days) == 1:
                cand[a].append(b)
                cand[b].append(a)
    timing = {r for r in cand if len(cand[r]) == 1 and len(cand[cand[r][0]]) == 1}
    return [r[:2] + ("TIMING",) + r[3:] if r in timing else r for r in rows]
