"""Fixed schemas, status names and column lists shared by every job.

Every reader in the library applies one of these schemas instead of
inferring one, so a drifted file fails loudly or reads as nulls in a known
place rather than silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
"""Exact ledger money: 15 integer and 4 fraction digits."""

TOTAL = T.DecimalType(38, 4)
"""Type of every money sum, wide enough that no realistic total overflows."""

# Order states, stored by name.
INIT = "INIT"
PROCESSING = "PROCESSING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
STATUSES = (INIT, PROCESSING, SUCCESS, FAILED)

# Legal status moves; every other move is rejected.
LEGAL_MOVES = {
    INIT: (PROCESSING, FAILED),
    PROCESSING: (SUCCESS, FAILED),
}

LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel_ref", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

STORE = T.StructType(
    [
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("response_json", T.StringType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE.fields]

STATEMENT_RAW = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("channel_ref", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("settled_at", T.TimestampType()),
    ]
)

STATUS_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("to_status", T.StringType()),
        T.StructField("channel_ref", T.StringType()),
    ]
)

REFUND_EVENTS = T.StructType(
    [
        T.StructField("refund_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("refunded_at", T.TimestampType()),
    ]
)

PAYOUTS = T.StructType(
    [
        T.StructField("payout_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("paid_at", T.TimestampType()),
    ]
)

PAYOUT_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("payout_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("fee", MONEY),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

ORDER_LOOKUP = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("order_id", T.LongType()),
    ]
)

MERCHANT_PURGE = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

RECONCILIATION = T.StructType(
    [
        T.StructField("business_date", T.DateType()),
        T.StructField("channel_ref", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("local_amount", TOTAL),
        T.StructField("local_currency", T.StringType()),
        T.StructField("channel_amount", TOTAL),
        T.StructField("channel_currency", T.StringType()),
    ]
)
RECONCILIATION_COLUMNS = [f.name for f in RECONCILIATION.fields]

TABLES = {
    "payment_requests": REQUESTS,
    "payment_order": LEDGER,
    "idempotency_record": STORE,
    "channel_statement": STATEMENT_RAW,
    "status_event": STATUS_EVENTS,
    "refund_event": REFUND_EVENTS,
    "channel_payout": PAYOUTS,
    "payout_entry": PAYOUT_ENTRIES,
    "request_log": REQUEST_LOG,
    "order_lookup": ORDER_LOOKUP,
    "merchant_purge": MERCHANT_PURGE,
}
