"""What channels settled, order by order and day by day.

Statement lines are the good ones of ``payledger.sources.statement``. A line
belongs to the orders that carry its channel reference, byte for byte; nulls
match nothing. References are reduced to one row before they meet, so a
reference that many rows share multiplies nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.time import business_date
from payledger.operators.ordinals import positions
from payledger.schemas import LEDGER_COLUMNS, PROCESSING, SUCCESS, TOTAL


def completed_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """PROCESSING orders that the channel has settled without doubt: ``id``, ``channel_ref``, ``line_id``, ``settled_at``.

    The reference must belong to this order alone and to one line alone, and
    amount and currency must agree.
    """
    one = lambda rows, columns: rows.where("channel_ref is not null").groupBy("channel_ref").agg(
        F.count("*").alias("n"), F.max(F.struct(*columns)).alias("row")
    ).where("n = 1").select("channel_ref", "row.*")
    order = one(orders, ["id", "amount", "currency", "status"]).where(F.col("status") == PROCESSING)
    line = one(lines, ["line_id", "amount", "currency", "settled_at"])
    return order.join(line, ["channel_ref", "amount", "currency"]).select("id", "channel_ref", "line_id", "settled_at")


def complete_orders(orders: DataFrame, completed: DataFrame) -> DataFrame:
    """The ledger with the ``completed`` orders set to SUCCESS at the instant of their settlement."""
    done = completed.select("id", F.col("channel_ref").alias("ref"), "settled_at")
    both = orders.join(done, (orders["id"] == done["id"]) & (orders["channel_ref"] == done["ref"]), "left").drop(done["id"])
    settled = F.col("settled_at").isNotNull()
    return both.withColumn("status", F.when(settled, SUCCESS).otherwise(F.col("status"))).withColumn(
        "updated_at", F.coalesce("settled_at", "updated_at")
    ).select(*LEDGER_COLUMNS)


def allocate_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each successful order and each statement line once: PAID pairs, UNPAID orders and SURPLUS lines.

    Orders and lines of one reference, currency and amount are paired in order
    of time, the first with the first. Both sides are numbered over many tasks
    and meet on that number too, so no reference is too large for one task.
    """
    together = ["channel_ref", "currency", "amount"]
    order = orders.where(F.col("status") == SUCCESS).select(*together, "id", "order_no", "merchant_id", "created_at")
    line = lines.select(*together, "line_id", "channel", "settled_at")
    keyed = lambda rows, by: positions(rows.where("channel_ref is not null"), by, together, out="turn")
    paired = keyed(order, ["created_at", "id"]).withColumn("has_order", F.lit(True)).join(
        keyed(line, ["settled_at", "line_id"]).withColumn("has_line", F.lit(True)), [*together, "turn"], "full_outer")
    loose = order.where("channel_ref is null").withColumn("has_order", F.lit(True)).unionByName(
        line.where("channel_ref is null").withColumn("has_line", F.lit(True)), allowMissingColumns=True)
    kind = F.when(F.col("has_line").isNull(), "UNPAID").when(F.col("has_order").isNull(), "SURPLUS").otherwise("PAID")
    return paired.unionByName(loose, allowMissingColumns=True).select(
        kind.alias("class"), "id", "order_no", "merchant_id", "line_id", "channel", "settled_at", *together)


def matched_entries(payouts: DataFrame, entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every entry of a known payout, once: ``payout_id``, ``line_id``, ``fee``, ``gross`` (null unless matched) and ``repeated``.

    An entry is matched when its line is a good one in the payout's currency;
    it is repeated when another entry, of any payout, names the same line.
    """
    distinct = entries.dropDuplicates(["entry_id"])
    again = distinct.where("line_id is not null").groupBy("line_id").agg((F.count("*") > 1).alias("repeated"))
    named = again.join(lines.select("line_id", F.col("amount").alias("gross"), F.col("currency").alias("settled_in")), "line_id", "left")
    known = payouts.dropDuplicates(["payout_id"]).select("payout_id", "currency")
    return distinct.join(known, "payout_id").join(named, "line_id", "left").select(
        "payout_id", "line_id", "fee", F.when(F.col("currency") == F.col("settled_in"), F.col("gross")).alias("gross"), "repeated")


def payout_differences(payouts: DataFrame, matched: DataFrame) -> DataFrame:
    """Per payout: what its lines come to less fees, against what was paid."""
    total = lambda column: F.coalesce(F.col(column), F.lit(0)).cast(TOTAL)
    count = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)
    sums = matched.groupBy("payout_id").agg(
        F.count("*").alias("entries"), F.count_if(F.col("line_id").isNotNull() & F.col("gross").isNull()).alias("unmatched_lines"),
        F.count_if("repeated").alias("repeated_lines"), F.sum("gross").alias("gross"), F.sum("fee").alias("fees"))
    return payouts.dropDuplicates(["payout_id"]).join(sums, "payout_id", "left").select(
        "payout_id", "channel", "currency", "paid_at", count("entries"), count("unmatched_lines"), count("repeated_lines"),
        total("gross").alias("gross"), total("fees").alias("fees"), F.col("amount").alias("paid"),
        (F.col("amount") - (total("gross") - total("fees"))).cast(TOTAL).alias("difference"))


def net_settlements(allocated: DataFrame, matched: DataFrame) -> DataFrame:
    """Per merchant, channel and currency: settled money of paid orders, fees kept by the channels, and what was left."""
    fees = matched.where("gross is not null").groupBy("line_id").agg(F.sum("fee").cast(TOTAL).alias("fee"), F.lit(True).alias("paid_out"))
    none = F.lit(0).cast(TOTAL)
    return allocated.where(F.col("class") == "PAID").join(fees, "line_id", "left").groupBy("merchant_id", "channel", "currency").agg(
        F.count("*").alias("lines"), F.sum("amount").cast(TOTAL).alias("settled"), F.coalesce(F.sum("fee").cast(TOTAL), none).alias("fees"),
        F.count_if(F.col("paid_out").isNull()).alias("awaiting_payout"),
    ).select("merchant_id", "channel", "currency", "lines", "settled", "fees", (F.col("settled") - F.col("fees")).cast(TOTAL).alias("net"), "awaiting_payout")


def _points_before(points: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` with ``before``: how many ``points`` of their currency and amount lie earlier (``side`` 0) or not later (``side`` 2).

    A probe's place among both, less its place among the probes, is that
    number. Places come from sorts over many tasks, so no pair is formed and a
    common amount is no burden.
    """
    money = ["currency", "amount"]
    both = points.select(*money, "at", F.lit(1).alias("side")).unionByName(probes, allowMissingColumns=True)
    placed = positions(both, ["at", "side"], money, out="place").where("side != 1")
    return positions(placed, ["place"], money, out="own").withColumn("before", F.col("place") - F.col("own")).drop("place", "own")


def _near(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """(``key``, ``n``, ``last``): points between ``low`` and ``high`` of each range, and the number of the last among all."""
    probe = lambda at, side: ranges.select("currency", "amount", "key", F.col(at).alias("at"), F.lit(side).alias("side"))
    found = _points_before(points, probe("low", 0).unionByName(probe("high", 2)))
    return found.groupBy("key").agg(F.max("before").alias("last"), (F.max("before") - F.min("before")).alias("n"))


def propose_orders(orders: DataFrame, lines: DataFrame, hours: int = 72) -> DataFrame:
    """For each line whose reference no order carries: how many unpaid orders it may settle, and which, if that is certain.

    An unpaid order is a charge without a line. Both fit when money and
    currency are equal and the line was settled at most ``hours`` after the
    order's last change. An order is proposed where each is all the other fits.
    """
    money, span = ["currency", "amount"], F.expr(f"interval {int(hours)} hours")
    carried, settled = orders.select("channel_ref").distinct(), lines.select("channel_ref").distinct()
    stray = lines.join(carried, "channel_ref", "left_anti").checkpoint()  # a null reference joins nothing, so it stays
    unpaid = orders.where((F.col("status") == SUCCESS) & F.col("updated_at").isNotNull()).join(settled, "channel_ref", "left_anti")
    unpaid = positions(unpaid.select(*money, "id", "order_no", F.col("updated_at").alias("at")), ["at", "id"], money, out="last").checkpoint()
    counts = _near(stray.select(*money, F.col("line_id").alias("key"), (F.col("settled_at") - span).alias("low"), F.col("settled_at").alias("high")), unpaid)
    single = stray.join(counts.where("n = 1").select(F.col("key").alias("line_id"), "last"), "line_id").join(unpaid, [*money, "last"])
    single = single.select("line_id", "id", "order_no", *money, "at").checkpoint()
    back = _near(single.select(*money, F.col("line_id").alias("key"), F.col("at").alias("low"), (F.col("at") + span).alias("high")),
                 stray.select(*money, F.col("settled_at").alias("at")))
    sure = single.join(back.where("n = 1").select(F.col("key").alias("line_id")), "line_id").select("line_id", "id", "order_no")
    return stray.join(counts.select(F.col("key").alias("line_id"), "n"), "line_id", "left").join(sure, "line_id", "left").select(
        "line_id", "channel", "channel_ref", "amount", "currency", "settled_at", F.coalesce("n", F.lit(0)).cast("long").alias("candidates"), "id", "order_no")


def settlement_history(orders: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row for each order and statement line with its reference; ``orders_sharing`` counts the orders that carry it."""
    keyed = orders.where("channel_ref is not null").select("id", "order_no", "channel_ref")
    sharing = keyed.groupBy("channel_ref").agg(F.count("*").alias("orders_sharing"))
    return lines.join(sharing, "channel_ref").join(keyed, "channel_ref").select(
        "id", "order_no", "line_id", "channel", "amount", "currency", "settled_at",
        business_date(F.col("settled_at"), tz).alias("settle_date"), "orders_sharing",
    )


def clearing_balance(orders: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per currency and day the money charged but not settled yet, carried forward from day to day.

    Money is summed by day first; only these sums, a row for each day, are put in order.
    """
    none = F.lit(None).cast(TOTAL)
    charged = orders.where(F.col("status") == SUCCESS).select(
        "currency", business_date(F.col("created_at"), tz).alias("business_date"), F.col("amount").cast(TOTAL).alias("charged"), none.alias("settled"))
    settled = lines.select(
        "currency", business_date(F.col("settled_at"), tz).alias("business_date"), none.alias("charged"), F.col("amount").cast(TOTAL).alias("settled"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)
    days = charged.unionByName(settled).groupBy("currency", "business_date").agg(total("charged").alias("charged"), total("settled").alias("settled"))
    upto = Window.partitionBy("currency").orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("charged") - F.col("settled")).over(upto).cast(TOTAL)
    return days.withColumn("closing", closing).select(
        "currency", "business_date", (F.col("closing") - F.col("charged") + F.col("settled")).cast(TOTAL).alias("opening"),
        "charged", "settled", "closing",
    )
