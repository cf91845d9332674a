"""Status changes: apply legal moves in time order and report the rest.

Legal moves are INIT -> PROCESSING, INIT -> FAILED, PROCESSING -> SUCCESS
and PROCESSING -> FAILED; an event to the current state does nothing, and
any other event is skipped and reported. Events apply per ledger row in
(event_at, seq, event_id) order.

Because every legal move leads forward, at most two events can apply to an
order: the first event that is legal from its starting state, and from
PROCESSING the first later event that is legal from there. So the fold over
an order's history reduces to two ``min`` aggregations, which combine
map-side. No order's events are ever collected into one list, however many
it has. Every other event's fate then follows from where it falls relative
to the applied ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.schemas import FAILED, INIT, LEDGER_COLUMNS, PROCESSING, SUCCESS


def _position() -> Column:
    return F.struct(F.col("event_at").alias("at"), F.col("seq").alias("seq"), F.col("event_id").alias("id"))


def _event() -> Column:
    return F.struct(
        _position().alias("pos"),
        F.col("to_status").alias("to_status"),
        F.col("channel_ref").alias("channel_ref"),
        F.col("event_at").alias("event_at"),
        F.col("event_id").alias("event_id"),
    )


def _first_where(cond: Column) -> Column:
    return F.min(F.when(cond, _event()))


def applied_events(events: DataFrame) -> DataFrame:
    """Per order_no, the events that would apply from each possible starting state.

    ``from_init``: first move to PROCESSING or FAILED; ``after_processing``:
    the first move to SUCCESS or FAILED after ``from_init`` when that was
    PROCESSING; ``from_processing``: first move to SUCCESS or FAILED overall.
    Redelivered events are exact copies and ``min`` ignores copies, so the
    feed needs no de-duplication (and no shuffle on event_id) here.
    """
    to = F.col("to_status")
    first = events.groupBy("order_no").agg(
        _first_where(to.isin(PROCESSING, FAILED)).alias("from_init"),
        _first_where(to.isin(SUCCESS, FAILED)).alias("from_processing"),
    )
    needs_second = first.where(F.col("from_init.to_status") == PROCESSING).select(
        "order_no", F.col("from_init.pos").alias("_after")
    )
    second = (
        events.join(needs_second, "order_no")
        .where(to.isin(SUCCESS, FAILED) & (_position() > F.col("_after")))
        .groupBy("order_no")
        .agg(F.min(_event()).alias("after_processing"))
    )
    return first.join(second, "order_no", "left")


def _plan(ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Ledger rows with ``e1`` and ``e2``, the events applied to them (null when none)."""
    joined = ledger.join(summary, "order_no", "left")
    start = F.col("status")
    e1 = (
        F.when(start == INIT, F.col("from_init"))
        .when(start == PROCESSING, F.col("from_processing"))
    )
    e2 = F.when((start == INIT) & (F.col("from_init.to_status") == PROCESSING), F.col("after_processing"))
    return joined.withColumn("e1", e1).withColumn("e2", e2).drop("from_init", "from_processing", "after_processing")


def distinct_events(events: DataFrame) -> DataFrame:
    """Redelivered events (same event_id) count once."""
    return events.dropDuplicates(["event_id"])


def apply_status_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """The ledger after every legal event; one row per ledger row, other columns unchanged."""
    planned = _plan(ledger, applied_events(events))
    last = F.coalesce(F.col("e2"), F.col("e1"))
    updated = planned.select(
        *[c for c in LEDGER_COLUMNS if c not in ("status", "channel_ref", "updated_at")],
        F.coalesce(last["to_status"], F.col("status")).alias("status"),
        F.coalesce(F.col("channel_ref"), F.col("e1.channel_ref"), F.col("e2.channel_ref")).alias("channel_ref"),
        F.coalesce(last["event_at"], F.col("updated_at")).alias("updated_at"),
        F.col("status").alias("start_status"),
        F.col("e1"),
        F.col("e2"),
    )
    return updated


def updated_ledger(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """``apply_status_events`` with the nine ledger columns only."""
    return apply_status_events(ledger, events).select(*LEDGER_COLUMNS)


def event_outcomes(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Every (event, ledger row it was tried on) with ``from_status`` and ``fate``.

    ``fate`` is 'applied', 'no_op', 'illegal_transition' or 'unknown_order'
    (then ``id`` and ``from_status`` are null).
    """
    plan = _plan(ledger, applied_events(events)).select(
        "order_no", "id", F.col("status").alias("start"), "e1", "e2"
    )
    events = distinct_events(events)
    tried = events.join(plan, "order_no", "inner")
    pos = _position()
    before_e1 = F.col("e1").isNull() | (pos < F.col("e1.pos"))
    before_e2 = F.col("e2").isNull() | (pos < F.col("e2.pos"))
    state = (
        F.when(before_e1, F.col("start"))
        .when(before_e2, F.col("e1.to_status"))
        .otherwise(F.col("e2.to_status"))
    )
    is_applied = (F.col("event_id") == F.col("e1.event_id")) | (F.col("event_id") == F.col("e2.event_id"))
    fate = (
        F.when(F.coalesce(is_applied, F.lit(False)), F.lit("applied"))
        .when(F.col("to_status").eqNullSafe(state), F.lit("no_op"))
        .otherwise(F.lit("illegal_transition"))
    )
    known = tried.select(
        "event_id", "order_no", "seq", "event_at", "to_status", "id", state.alias("from_status"), fate.alias("fate")
    )
    unknown = events.join(ledger.select("order_no"), "order_no", "left_anti").select(
        "event_id", "order_no", "seq", "event_at", "to_status",
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("from_status"),
        F.lit("unknown_order").alias("fate"),
    )
    return known.unionByName(unknown)


def rejected_status_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Skipped events: event_id, order_no, to_status, id, from_status, reason."""
    outcomes = event_outcomes(ledger, events)
    skipped = outcomes.where(F.col("fate").isin("illegal_transition", "unknown_order"))
    return skipped.select("event_id", "order_no", "to_status", "id", "from_status", F.col("fate").alias("reason"))


def transitions(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Applied moves: id, event_id, event_at, from_status, to_status."""
    applied = apply_status_events(ledger, events)
    first = applied.where(F.col("e1").isNotNull()).select(
        "id", F.col("e1.event_id").alias("event_id"), F.col("e1.event_at").alias("event_at"),
        F.col("start_status").alias("from_status"), F.col("e1.to_status").alias("to_status"),
    )
    second = applied.where(F.col("e2").isNotNull()).select(
        "id", F.col("e2.event_id").alias("event_id"), F.col("e2.event_at").alias("event_at"),
        F.col("e1.to_status").alias("from_status"), F.col("e2.to_status").alias("to_status"),
    )
    return first.unionByName(second)
