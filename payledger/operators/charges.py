"""Charges and the money given back on them: probable double charges, payouts, excess refunds.

A charge is a ledger row with status SUCCESS. A refund counts when its amount is
positive, exactly one charge carries its order number, and the currencies agree;
every other refund is set aside with the reason. Refunds and chargebacks count alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.time import business_date
from payledger.schemas import SUCCESS, TOTAL
from payledger.session import checkpoint_dir

PAYMENT = ["merchant_id", "currency", "amount"]


def charges(orders: DataFrame) -> DataFrame:
    """The ledger rows that charged money."""
    return orders.where(F.col("status") == SUCCESS)


def repeated_charges(orders: DataFrame, gap_seconds: float = 60.0) -> DataFrame:
    """Payments that were probably charged more than once, as retries make it look.

    Charges of one merchant, currency and amount belong to one payment as long
    as each follows the one before within ``gap_seconds``. Rows without a
    merchant or an instant are left out.

    A busy merchant may hold any part of the ledger, so no task gets a whole
    group. Charges are sorted over many tasks, each links its own, and only
    the first and last payment of a group in each task, which may go on in the
    next, meet in a second step.
    """
    checkpoint_dir(orders.sparkSession)
    order = [*PAYMENT, "created_at", "id"]
    rows = charges(orders).where("merchant_id is not null and created_at is not null").select(*order)
    laid = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    micros = int(round(gap_seconds * 1_000_000))
    apart = lambda at, before: (before.isNull() | (F.unix_micros(at) - F.unix_micros(before) > micros)).cast("int")

    here = ["part", *PAYMENT]
    inside = Window.partitionBy(*here).orderBy("created_at", "id")
    linked = laid.withColumn("part", F.spark_partition_id()).withColumn(
        "new", apart(F.col("created_at"), F.lag("created_at").over(inside))
    ).withColumn("piece", F.sum("new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = linked.groupBy(*here, "piece").agg(
        F.min(F.struct("created_at", "id")).alias("first"), F.max("created_at").alias("last"), F.count("*").alias("charges")
    ).withColumn("pieces", F.max("piece").over(Window.partitionBy(*here)))
    open_ended = (F.col("piece") == 1) | (F.col("piece") == F.col("pieces"))

    across = Window.partitionBy(*PAYMENT).orderBy("first")
    ends = pieces.where(open_ended).withColumn("new", apart(F.col("first.created_at"), F.lag("last").over(across))).withColumn(
        "payment", F.sum("new").over(across.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(*PAYMENT, "payment").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("charges").alias("charges"))
    found = ends.drop("payment").unionByName(pieces.where(~open_ended).select(*PAYMENT, "first", "last", "charges"))
    return found.where("charges > 1").select(
        F.col("first.id").alias("first_id"), *PAYMENT, F.col("charges").cast("long").alias("charges"),
        F.col("first.created_at").alias("first_charged_at"), F.col("last").alias("last_charged_at"),
        ((F.col("charges") - 1).cast("decimal(18,0)") * F.col("amount")).cast(TOTAL).alias("overcharged"),
    )


@dataclass
class Refunds:
    counted: DataFrame
    """Refunds that count, with ``id``, ``merchant_id`` and ``charged`` (the amount) of their charge."""
    aside: DataFrame
    """All others, with ``reason``: not_positive, no_charge, several_charges or other_currency."""


def assign_refunds(orders: DataFrame, refunds: DataFrame) -> Refunds:
    """Give each refund to the one charge it pays back; redeliveries (same refund_id) count once."""
    by_number = charges(orders).where("order_no is not null").groupBy("order_no").agg(
        F.count("*").alias("charges"), F.max(F.struct("id", "merchant_id", "amount", "currency")).alias("charge")
    )
    reason = (
        F.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "not_positive")
        .when(F.col("charges").isNull(), "no_charge").when(F.col("charges") > 1, "several_charges")
        .when(~F.col("currency").eqNullSafe(F.col("charge.currency")), "other_currency")
    )
    judged = refunds.dropDuplicates(["refund_id"]).join(by_number, "order_no", "left").withColumn("reason", reason)
    return Refunds(
        counted=judged.where("reason is null").select(
            *refunds.columns, "charge.id", "charge.merchant_id", F.col("charge.amount").alias("charged")
        ),
        aside=judged.where("reason is not null").select(*refunds.columns, "reason"),
    )


def payout_statement(orders: DataFrame, counted: DataFrame, tz: str) -> DataFrame:
    """What each merchant is owed per business day and currency: charges less counted refunds."""
    money = lambda column: F.col(column).cast(TOTAL)
    none = F.lit(None).cast(TOTAL)
    took = charges(orders).select("merchant_id", business_date(F.col("created_at"), tz).alias("business_date"), "currency",
                                  money("amount").alias("charge"), none.alias("refund"))
    gave = counted.select("merchant_id", business_date(F.col("refunded_at"), tz).alias("business_date"), "currency",
                          none.alias("charge"), money("amount").alias("refund"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)
    return took.unionByName(gave).groupBy("merchant_id", "business_date", "currency").agg(
        F.count("charge").alias("charges"), total("charge").alias("charged"),
        F.count("refund").alias("refunds"), total("refund").alias("refunded"),
    ).withColumn("payout", (F.col("charged") - F.col("refunded")).cast(TOTAL))


def over_refunded(counted: DataFrame) -> DataFrame:
    """Charges that gave back more than they took, and the refund that first went beyond."""
    keys = ["id", "order_no", "merchant_id", "currency", "charged"]
    back = F.col("kind") == "chargeback"
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0)).cast(TOTAL)
    sums = counted.groupBy(*keys).agg(total(~F.coalesce(back, F.lit(False))).alias("refunded"), total(back).alias("charged_back"))
    excess = sums.withColumn("excess", (F.col("refunded") + F.col("charged_back") - F.col("charged")).cast(TOTAL)).where("excess > 0")
    # Only the few charges beyond their amount need their refunds in order.
    over = counted.join(excess.select(F.col("order_no").alias("o")), F.col("order_no") == F.col("o"), "left_semi")
    running = Window.partitionBy("order_no").orderBy("refunded_at", "refund_id").rowsBetween(Window.unboundedPreceding, 0)
    first = over.withColumn("upto", F.sum("amount").over(running)).where(F.col("upto") > F.col("charged")).groupBy("order_no").agg(
        F.min(F.struct("refunded_at", "refund_id"))["refund_id"].alias("exceeded_by")
    )
    return excess.join(first, "order_no").select(*keys, "refunded", "charged_back", "excess", "exceeded_by")
