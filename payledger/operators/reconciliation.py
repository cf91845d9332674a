"""Daily reconciliation of ledger orders against channel statements.

Each side is first reduced to one row per (business_date, channel_ref): a
count, an exact amount sum and the currency (null when mixed). Duplicates
therefore cannot multiply in the join. The reduced sides then meet in one
full outer equi-join on unique keys, which cannot skew. First match wins:

1. more than one row on either side: DUPLICATE_REF;
2. no order: MISSING_LOCALLY;
3. no line: MISSING_IN_CHANNEL if the order is SUCCESS, otherwise no row;
4. currencies differ: CURRENCY_MISMATCH;
5. amounts differ at all: AMOUNT_MISMATCH;
6. the order is not SUCCESS: STATUS_MISMATCH;
7. otherwise: MATCHED.

A null reference never joins: a SUCCESS order without one is
MISSING_IN_CHANNEL, a line without one MISSING_LOCALLY. ``resolve_cutoff``
then relabels as TIMING the pairs that are broken only because the order and
its settlement fell either side of midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.time import business_date, seconds_between
from payledger.operators.quantiles import exact_percentiles, join_on_groups
from payledger.schemas import RECONCILIATION_COLUMNS, SUCCESS, TOTAL

MATCHED = "MATCHED"
TIMING = "TIMING"


def _single_currency(col: str = "currency"):
    return F.when(F.min(col).eqNullSafe(F.max(col)), F.min(col))


def _order_side(orders: DataFrame, tz: str) -> tuple[DataFrame, DataFrame]:
    dated = orders.withColumn("business_date", business_date(F.col("created_at"), tz))
    keyed = dated.where(F.col("channel_ref").isNotNull()).groupBy("business_date", "channel_ref").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast(TOTAL).alias("local_amount"),
        _single_currency().alias("local_currency"),
        F.max("status").alias("status"),
        F.max("merchant_id").alias("merchant_id"),
    )
    loose = dated.where(F.col("channel_ref").isNull() & (F.col("status") == SUCCESS)).select(
        "business_date", "channel_ref", F.lit(1).cast("bigint").alias("order_count"),
        F.col("amount").cast(TOTAL).alias("local_amount"), F.col("currency").alias("local_currency"),
        "status", "merchant_id",
    )
    return keyed, loose


def _line_side(lines: DataFrame, tz: str) -> tuple[DataFrame, DataFrame]:
    dated = lines.withColumn("business_date", business_date(F.col("settled_at"), tz))
    keyed = dated.where(F.col("channel_ref").isNotNull()).groupBy("business_date", "channel_ref").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast(TOTAL).alias("channel_amount"),
        _single_currency().alias("channel_currency"),
    )
    loose = dated.where(F.col("channel_ref").isNull()).select(
        "business_date", "channel_ref", F.lit(1).cast("bigint").alias("line_count"),
        F.col("amount").cast(TOTAL).alias("channel_amount"), F.col("currency").alias("channel_currency"),
    )
    return keyed, loose


def _classify():
    oc = F.coalesce(F.col("order_count"), F.lit(0))
    lc = F.coalesce(F.col("line_count"), F.lit(0))
    return (
        F.when((oc > 1) | (lc > 1), F.lit("DUPLICATE_REF"))
        .when(oc == 0, F.lit("MISSING_LOCALLY"))
        .when(lc == 0, F.when(F.col("status") == SUCCESS, F.lit("MISSING_IN_CHANNEL")))
        .when(~F.col("local_currency").eqNullSafe(F.col("channel_currency")), F.lit("CURRENCY_MISMATCH"))
        .when(F.col("local_amount") != F.col("channel_amount"), F.lit("AMOUNT_MISMATCH"))
        .when(F.col("status") != SUCCESS, F.lit("STATUS_MISMATCH"))
        .otherwise(F.lit(MATCHED))
    )


def reconcile_detail(orders: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """``reconcile`` plus ``merchant_id`` of the order side when it is exactly one order."""
    o_keyed, o_loose = _order_side(orders, tz)
    l_keyed, l_loose = _line_side(lines, tz)
    joined = o_keyed.join(l_keyed, ["business_date", "channel_ref"], "full_outer")
    loose = o_loose.unionByName(l_loose, allowMissingColumns=True)
    rows = joined.unionByName(loose, allowMissingColumns=True)
    classified = rows.withColumn("class", _classify()).where(F.col("class").isNotNull())
    return classified.select(
        "business_date",
        "channel_ref",
        "class",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "local_amount",
        "local_currency",
        "channel_amount",
        "channel_currency",
        F.when(F.col("order_count") == 1, F.col("merchant_id")).alias("merchant_id"),
    )


def reconcile(orders: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """One classified row per (business_date, channel_ref), plus one per unreferenced order or line."""
    return reconcile_detail(orders, lines, tz).select(*RECONCILIATION_COLUMNS)


def resolve_cutoff(results: DataFrame) -> DataFrame:
    """Relabels TIMING the MISSING_IN_CHANNEL / MISSING_LOCALLY pairs split only by midnight.

    Candidates share a non-null reference, amount and currency, with the
    line one day before or after the order. A pair is relabelled only when
    each row is the other's sole candidate. The results are read by three
    branches, so they are checkpointed once first.
    """
    results = results.checkpoint(eager=True)
    mic = results.where((F.col("class") == "MISSING_IN_CHANNEL") & F.col("channel_ref").isNotNull()).select(
        F.col("business_date").alias("o_date"), F.col("channel_ref").alias("ref"),
        F.col("local_amount").alias("amt"), F.col("local_currency").alias("cur"),
    )
    ml = results.where((F.col("class") == "MISSING_LOCALLY") & F.col("channel_ref").isNotNull()).select(
        F.col("business_date").alias("l_date"), F.col("channel_ref").alias("ref"),
        F.col("channel_amount").alias("amt"), F.col("channel_currency").alias("cur"),
    )
    pairs = mic.join(ml, ["ref", "amt", "cur"]).where(F.abs(F.datediff("l_date", "o_date")) == 1)
    per_order = Window.partitionBy("ref", "o_date")
    per_line = Window.partitionBy("ref", "l_date")
    unique = (
        pairs.withColumn("o_n", F.count(F.lit(1)).over(per_order))
        .withColumn("l_n", F.count(F.lit(1)).over(per_line))
        .where((F.col("o_n") == 1) & (F.col("l_n") == 1))
    )
    relabel = unique.select(F.col("o_date").alias("_d"), F.col("ref").alias("_r"),
                            F.lit("MISSING_IN_CHANNEL").alias("_c")).unionByName(
        unique.select(F.col("l_date").alias("_d"), F.col("ref").alias("_r"), F.lit("MISSING_LOCALLY").alias("_c"))
    ).withColumn("_timing", F.lit(True))
    cond = (
        (results["business_date"] == relabel["_d"])
        & (results["channel_ref"] == relabel["_r"])
        & (results["class"] == relabel["_c"])
    )
    joined = results.join(relabel, cond, "left")
    out = joined.withColumn("class", F.when(F.col("_timing"), F.lit(TIMING)).otherwise(F.col("class")))
    return out.drop("_d", "_r", "_c", "_timing")


def reconciliation_summary(results: DataFrame) -> DataFrame:
    """Per day, class and currency: results, local_total, channel_total, difference.

    Each side's money is added under that side's own currency; a row is
    counted under its local currency, or its channel currency when the
    local one is null.
    """
    zero = F.lit(0).cast(TOTAL)
    entry = "struct<currency:string,local:decimal(38,4),channel:decimal(38,4),n:int>"
    parts = F.array(
        F.when(F.col("order_count") > 0, F.struct(
            F.col("local_currency").alias("currency"), F.col("local_amount").alias("local"),
            F.lit(None).cast(TOTAL).alias("channel"), F.lit(0).alias("n"))),
        F.when(F.col("line_count") > 0, F.struct(
            F.col("channel_currency").alias("currency"), F.lit(None).cast(TOTAL).alias("local"),
            F.col("channel_amount").alias("channel"), F.lit(0).alias("n"))),
        F.struct(
            F.coalesce(F.col("local_currency"), F.col("channel_currency")).alias("currency"),
            F.lit(None).cast(TOTAL).alias("local"), F.lit(None).cast(TOTAL).alias("channel"), F.lit(1).alias("n")),
    ).cast(f"array<{entry}>")
    exploded = results.select("business_date", "class", F.explode(F.array_compact(parts)).alias("p"))
    agg = exploded.groupBy("business_date", "class", F.col("p.currency").alias("currency")).agg(
        F.sum("p.n").cast("bigint").alias("results"),
        F.coalesce(F.sum("p.local").cast(TOTAL), zero).alias("local_total"),
        F.coalesce(F.sum("p.channel").cast(TOTAL), zero).alias("channel_total"),
    )
    return agg.withColumn("difference", (F.col("channel_total") - F.col("local_total")).cast(TOTAL))


def exceptions_by_merchant(resolved_detail: DataFrame) -> DataFrame:
    """Per (merchant_id, class) of the breaks: results and local_total across currencies."""
    breaks = resolved_detail.where(~F.col("class").isin(MATCHED, TIMING))
    return breaks.groupBy("merchant_id", "class").agg(
        F.count(F.lit(1)).alias("results"),
        F.coalesce(F.sum("local_amount").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("local_total"),
    )


def statement_duplicate_refs(lines: DataFrame) -> DataFrame:
    """References settled on more than one good line: lines, first/last settlement, total."""
    per = lines.where(F.col("channel_ref").isNotNull()).groupBy("channel_ref").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("settled_at").alias("first_settled_at"),
        F.max("settled_at").alias("last_settled_at"),
        F.sum("amount").cast(TOTAL).alias("total"),
    )
    return per.where(F.col("lines") > 1)


def shared_channel_refs(orders: DataFrame) -> DataFrame:
    """References held by more than one ledger row: orders and the sorted distinct statuses."""
    per = orders.where(F.col("channel_ref").isNotNull()).groupBy("channel_ref").agg(
        F.count(F.lit(1)).alias("orders"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return per.where(F.col("orders") > 1)


def settlement_lag_by_channel(orders: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (channel, settle_date): lines, mean/p50/p95/max of settled_at minus the order's updated_at.

    Only references carried by exactly one ledger row are paired.
    """
    single = orders.where(F.col("channel_ref").isNotNull()).groupBy("channel_ref").agg(
        F.count(F.lit(1)).alias("_n"), F.max("updated_at").alias("order_updated_at")
    ).where(F.col("_n") == 1).drop("_n")
    paired = lines.where(F.col("channel_ref").isNotNull()).join(single, "channel_ref")
    lag = seconds_between(F.col("settled_at"), F.col("order_updated_at"))
    dated = paired.select("channel", business_date(F.col("settled_at"), tz).alias("settle_date"), lag.alias("lag"))
    keys = ["channel", "settle_date"]
    base = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag")
    )
    pct = exact_percentiles(dated, keys, "lag", {"p50_lag": 0.5, "p95_lag": 0.95})
    return join_on_groups(base, pct, keys).select(*keys, "lines", "mean_lag", "p50_lag", "p95_lag", "max_lag")
