"""Intake: raw create requests to validated attempts and new INIT orders.

The path is: drop redeliveries -> decode the JSON body -> validate -> (for
idempotent intake, classify attempts against the store) -> open INIT orders
-> assign ids and order numbers. Everything up to the id assignment is
narrow (no shuffle) apart from the redelivery drop, which shuffles on the
unique ``request_id`` and so cannot skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.amounts import (
    MAX_FRACTION_DIGITS,
    MAX_INTEGER_DIGITS,
    is_decimal_text,
    is_not_positive,
    too_many_digits,
    with_amount_tests,
)
from payledger.functions.ids import assign_ids, order_no
from payledger.functions.json import body_fields, is_object_shaped, parse_body, response_json
from payledger.functions.text import is_blank, is_three_letters, utf16_length
from payledger.schemas import INIT, LEDGER_COLUMNS, MONEY
from payledger.session import stored

MAX_MERCHANT_UNITS = 64

DECODED_COLUMNS = ["request_id", "received_at", "idempotency_key", "merchant_id", "amount", "currency", "malformed"]
VALIDATED_COLUMNS = ["request_id", "received_at", "idempotency_key", "merchant_id", "amount", "currency", "violations"]


def drop_redelivered(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; redeliveries are exact copies, so any copy will do.

    Requests that share an idempotency key are retries and are all kept.
    """
    return requests.dropDuplicates(["request_id"])


def decode(requests: DataFrame) -> DataFrame:
    """Adds ``merchant_id``, ``amount`` (exact text), ``currency`` and ``malformed``, keeping every column.

    The parse runs inside a one-element ``inline`` generator. Filters on
    derived columns (say ``valid``) cannot be pushed below a generator's
    output, so they never inline the JSON parse, and each body is parsed
    exactly once.
    """
    parsed_pair = F.struct(
        parse_body(F.col("body")).alias("_parsed"), is_object_shaped(F.col("body")).alias("_shaped")
    )
    parsed = requests.select("*", F.inline(F.array(parsed_pair)))
    merchant, amount, currency, malformed = body_fields(F.col("body"), F.col("_parsed"), F.col("_shaped"))
    return parsed.select(
        *requests.columns,
        merchant.alias("merchant_id"),
        amount.alias("amount"),
        currency.alias("currency"),
        malformed.alias("malformed"),
    )


def decode_requests(raw: DataFrame) -> DataFrame:
    """Decodes each body into merchant, exact amount text and currency; flags non-objects."""
    return decode(raw).select(*DECODED_COLUMNS)


def violations(merchant: Column, amount: Column, currency: Column, malformed: Column,
               number: Column | None = None, wide: Column | None = None,
               not_positive: Column | None = None) -> Column:
    """Every failed validation rule, codes in ascending order; empty means accepted.

    ``malformed`` (no JSON object, or an amount that is not a decimal number)
    is reported alone. A null breaks only the blank or missing rule.
    ``number``, ``wide`` and ``not_positive`` may pass precomputed amount tests.
    """
    number = is_decimal_text(amount) if number is None else number
    wide = too_many_digits(amount) if wide is None else wide
    not_positive = is_not_positive(amount) if not_positive is None else not_positive
    not_a_number = amount.isNotNull() & ~number
    present = amount.isNotNull()
    # Listed in ascending code order, so the result needs no sort.
    rules = [
        F.when(present & wide, F.lit("amount_digits")),
        F.when(amount.isNull(), F.lit("amount_missing")),
        F.when(present & not_positive, F.lit("amount_not_positive")),
        F.when(is_blank(currency), F.lit("currency_blank")),
        F.when(currency.isNotNull() & ~is_three_letters(currency), F.lit("currency_format")),
        F.when(is_blank(merchant), F.lit("merchant_blank")),
        F.when(merchant.isNotNull() & (utf16_length(merchant) > MAX_MERCHANT_UNITS), F.lit("merchant_too_long")),
    ]
    return F.when(malformed | not_a_number, F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(*rules))
    )


def validate(decoded: DataFrame) -> DataFrame:
    """Adds ``violations``, ``valid`` and ``amount_value`` (exact decimal for valid rows)."""
    amount = F.col("amount")
    tested = with_amount_tests(decoded, "amount")
    t = F.col("_tests")
    wide = (t["integer_digits"] > MAX_INTEGER_DIGITS) | (t["fraction_digits"] > MAX_FRACTION_DIGITS)
    not_positive = t["zero"] | amount.startswith("-")
    v = violations(F.col("merchant_id"), amount, F.col("currency"), F.col("malformed"), t["number"], wide, not_positive)
    checked = tested.withColumn("violations", v).withColumn("valid", F.size("violations") == 0)
    value = F.when(F.col("valid"), amount.try_cast(MONEY))
    return checked.withColumn("amount_value", value).drop("_tests")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Decodes and checks every request; ``violations`` lists each failed rule."""
    return validate(decode(requests)).select(*VALIDATED_COLUMNS)


def checked_attempts(requests: DataFrame) -> DataFrame:
    """Distinct requests, decoded and validated; the raw body is kept for rejected ones only.

    Decoding runs before the shuffle that drops redeliveries, so that shuffle
    moves decoded fields instead of raw bodies of up to several kilobytes. A
    feed in fewer files than the cluster has cores can be repartitioned by the
    caller first.
    """
    checked = validate(decode(requests))
    return drop_redelivered(checked.withColumn("body", F.when(~F.col("valid"), F.col("body"))))


def open_orders(accepted: DataFrame, clock: Column | None = None) -> DataFrame:
    """New-order rows for accepted attempts: INIT, no channel reference, both timestamps from ``clock``.

    ``clock`` defaults to each request's ``received_at``, which makes reruns
    and replays reproduce the same rows; pass ``F.current_timestamp()`` for
    wall-clock intake.
    """
    clock = F.col("received_at") if clock is None else clock
    return accepted.select(
        "request_id",
        "merchant_id",
        F.col("amount_value").alias("amount"),
        "currency",
        F.lit(INIT).alias("status"),
        F.lit(None).cast("string").alias("channel_ref"),
        clock.alias("created_at"),
        clock.alias("updated_at"),
        "received_at",
    )


def number_orders(opened: DataFrame, start_after: int = 0, secret: str | None = None) -> DataFrame:
    """Gives opened orders gap-free ids in arrival order and keyed order numbers; ledger columns only."""
    with_ids = assign_ids(opened, start_after, ("received_at", "request_id"))
    return with_ids.withColumn("order_no", order_no(F.col("request_id"), secret)).select(*LEDGER_COLUMNS)


def to_response(orders: DataFrame) -> DataFrame:
    """The six public response fields; id, channel reference and update time stay hidden."""
    return orders.select(
        F.col("order_no").alias("orderNo"),
        F.col("merchant_id").alias("merchantId"),
        "amount",
        "currency",
        "status",
        F.col("created_at").alias("createdAt"),
    )


def to_response_json(orders: DataFrame) -> DataFrame:
    """``id`` and the exact JSON response body of each order."""
    body = response_json(
        F.col("order_no"), F.col("merchant_id"), F.col("amount"), F.col("currency"),
        F.col("status"), F.col("created_at"),
    )
    return orders.select("id", body.alias("response_json"))


@dataclass
class Intake:
    """What one intake run produces."""

    orders: DataFrame
    """New orders, ledger columns."""
    rejects: DataFrame
    """Rejected attempts: request_id, received_at, idempotency_key, body, violations."""
    attempts: DataFrame
    """Every distinct attempt with its outcome (idempotent runs) or validity."""
    store_records: DataFrame | None = None
    """New idempotency records (idempotent runs only)."""


def rejects_of(attempts: DataFrame) -> DataFrame:
    """Rejected attempts with the raw body, for the quarantine folder."""
    return attempts.where(~F.col("valid")).select(
        "request_id", "received_at", "idempotency_key", "body", "violations"
    )


def slim_attempts(attempts: DataFrame, by: str | None = None) -> DataFrame:
    """Validated attempts without the raw body of accepted ones, written once.

    Intake reads its attempts several times (ids, quarantine, store
    records); writing them to the shared folder once means the body is
    decoded once and the lineage is cut. Only rejected rows keep their body,
    for the quarantine. With ``by``, each value of that column has a folder
    of its own, so that a job can read one after the other.
    """
    cols = [c for c in attempts.columns if c != "body"]
    slim = attempts.select(*cols, F.when(~F.col("valid"), F.col("body")).alias("body"))
    return stored(slim, "attempts", by)


def create_orders(requests: DataFrame, secret: str | None = None, start_after: int = 0,
                  idempotent: bool = False, store: DataFrame | None = None,
                  in_flight_seconds: float = 0.0) -> Intake:
    """Turns raw create requests into new orders.

    By default every valid request makes an order, retries included, as the
    service does. With ``idempotent=True`` only attempts classified 201
    against ``store`` make orders, and new store records come back with
    them. The validated attempts are written once (see ``slim_attempts``).
    """
    attempts = slim_attempts(checked_attempts(requests))
    if not idempotent:
        accepted = attempts.where(F.col("valid"))
        orders = number_orders(open_orders(accepted), start_after, secret)
        return Intake(orders=orders, rejects=rejects_of(attempts), attempts=attempts)

    from payledger.operators.idempotency import classify, new_store_records

    if store is None:
        raise ValueError("idempotent intake needs the idempotency store")
    classified = classify(attempts, store, in_flight_seconds).checkpoint(eager=True)
    created = classified.where(F.col("outcome") == 201)
    orders = number_orders(open_orders(created), start_after, secret)
    records = new_store_records(classified, secret)
    return Intake(orders=orders, rejects=rejects_of(classified), attempts=classified, store_records=records)
