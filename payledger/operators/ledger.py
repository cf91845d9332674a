"""Ledger upkeep: filters, constraint checks, key lookups, deletes, paging and purges.

Parquet enforces none of the table's constraints, so ``check_constraints``
and ``check_unique`` stand in for them before any write. Lookups and deletes
are semi- and anti-joins: unknown keys give nothing, repeated keys act once,
and adaptive execution broadcasts the key list when its measured size is
small, so no list is assumed small up front.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.text import is_three_letters
from payledger.functions.time import day_bounds, instant_range
from payledger.operators.ordinals import positions
from payledger.schemas import LEDGER_COLUMNS, STATUSES
from payledger.session import checkpoint_dir

# Declared column lengths, in characters.
MAX_LENGTHS = {"order_no": 64, "merchant_id": 64, "currency": 3, "status": 16, "channel_ref": 64}
NOT_NULL = [c for c in LEDGER_COLUMNS if c != "channel_ref"]


def find_orders(orders: DataFrame, **equals) -> DataFrame:
    """Rows equal, byte for byte, to every given column value; a null never matches."""
    if not equals:
        return orders
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in equals.items()])
    return orders.where(cond)


def constraint_rules() -> list[tuple[str, Column]]:
    """(rule code, broken?) for every declared row constraint."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in NOT_NULL]
    rules += [
        (f"too_long_{c}", F.col(c).isNotNull() & (F.length(c) > n)) for c, n in MAX_LENGTHS.items()
    ]
    rules += [
        ("amount_not_positive", F.col("amount").isNotNull() & (F.col("amount") <= 0)),
        ("currency_format", F.col("currency").isNotNull() & ~is_three_letters(F.col("currency"))),
        ("status_unknown", F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES)),
    ]
    return rules


def broken_rules(orders: DataFrame) -> Column:
    """Array of the rule codes a row breaks (empty when it breaks none)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(code)) for code, broken in constraint_rules()]))


def check_constraints(orders: DataFrame) -> DataFrame:
    """One row (id, rule) per ledger row and broken row constraint."""
    return orders.select("id", F.explode(broken_rules(orders)).alias("rule"))


def check_unique(orders: DataFrame) -> DataFrame:
    """Repeated id and order_no values: key_column, key_value (as text), occurrences."""
    def repeated(col: str) -> DataFrame:
        counts = orders.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        return counts.where(F.col("occurrences") > 1).select(
            F.lit(col).alias("key_column"), F.col(col).cast("string").alias("key_value"), "occurrences"
        )

    return repeated("id").unionByName(repeated("order_no"))


def _key_pairs(df: DataFrame) -> DataFrame:
    """(key_column, key_value) for the id and order_no of every row; null values dropped."""
    pairs = F.explode(F.array(
        F.struct(F.lit("id").alias("key_column"), F.col("id").cast("string").alias("key_value")),
        F.struct(F.lit("order_no").alias("key_column"), F.col("order_no").alias("key_value")),
    ))
    return df.select(pairs.alias("k")).select("k.*").where(F.col("key_value").isNotNull())


def check_unique_against(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """id and order_no values of ``batch`` repeated in the batch or already in the ledger.

    Both key columns travel as one (key_column, key_value) stream: the
    ledger's keys are semi-joined with the batch's, then one aggregation
    counts each value's rows on both sides. Of the ledger's ids only those
    between the batch's smallest and largest take part; new orders usually
    come after all others.
    """
    mine = _key_pairs(batch)
    low, high = batch.agg(F.min("id"), F.max("id")).first()
    near = ledger.withColumn("id", F.when(F.col("id").between(F.lit(low), F.lit(high)), F.col("id")))
    theirs = _key_pairs(near).join(mine.distinct(), ["key_column", "key_value"], "left_semi")
    both = mine.withColumn("_in_batch", F.lit(1)).unionByName(theirs.withColumn("_in_batch", F.lit(0)))
    counted = both.groupBy("key_column", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("_in_batch").alias("_mine")
    )
    return counted.where((F.col("_mine") == 1) & (F.col("occurrences") > 1)).select(
        "key_column", "key_value", "occurrences"
    )


@dataclass
class Admission:
    admitted: DataFrame
    """Rows that the constrained table takes, unchanged."""
    refused: DataFrame
    """All others, with ``rules``: the codes of what they break."""


def admit_orders(orders: DataFrame) -> Admission:
    """Sort ledger rows as if they were inserted by ascending id into an empty table with all constraints.

    A row is refused when it breaks a row constraint, or when an admitted row
    already has its id or order number. A refused row blocks no other.

    Rows with keys of their own are admitted at once. The few that share a key
    are settled in rounds: a row that comes first for both its keys is
    admitted, and refuses the others with one of them.
    """
    checkpoint_dir(orders.sparkSession)
    judged = orders.select(*LEDGER_COLUMNS, broken_rules(orders).alias("rules"))
    valid = judged.where(F.size("rules") == 0)
    repeated = lambda key: valid.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col(key).alias("_key"))
    ids, numbers = repeated("id"), repeated("order_no")
    free = valid.join(ids, F.col("id") == F.col("_key"), "left_anti").join(numbers, F.col("order_no") == F.col("_key"), "left_anti")
    with_id = valid.join(ids, F.col("id") == F.col("_key"), "left_semi")
    with_number = valid.join(ids, F.col("id") == F.col("_key"), "left_anti").join(numbers, F.col("order_no") == F.col("_key"), "left_semi")
    waiting = positions(with_id.unionByName(with_number), ["id", "order_no", "created_at", "merchant_id", "amount"], out="_turn").checkpoint()
    admitted, refused = free, judged.where(F.size("rules") > 0)
    while not waiting.isEmpty():
        first = {key: waiting.groupBy(key).agg(F.min("_turn").alias(f"_{key}")) for key in ("id", "order_no")}
        ranked = waiting.join(first["id"], "id").join(first["order_no"], "order_no")
        taken = ranked.where("_turn = _id and _turn = _order_no").select(*waiting.columns).checkpoint()
        clash = lambda key, code: F.when(F.col(f"_has_{key}").isNotNull(), F.lit(code))
        left = waiting.join(taken.select("_turn"), "_turn", "left_anti")
        for key in ("id", "order_no"):
            left = left.join(taken.select(key, F.lit(True).alias(f"_has_{key}")), key, "left")
        left = left.withColumn("rules", F.array_compact(F.array(clash("id", "id_repeated"), clash("order_no", "order_no_repeated")))).select(
            *waiting.columns).checkpoint()
        admitted = admitted.unionByName(taken.drop("_turn"))
        refused = refused.unionByName(left.where(F.size("rules") > 0).drop("_turn"))
        waiting = left.where(F.size("rules") == 0)
    return Admission(admitted.select(*LEDGER_COLUMNS), refused)


def lookup_orders(orders: DataFrame, keys: DataFrame, on: str = "order_no") -> DataFrame:
    """Ledger rows named by ``keys``, each once; ``on`` is 'order_no' or 'id' (keys' ``order_id``)."""
    key_col = {"order_no": "order_no", "id": "order_id"}[on]
    wanted = keys.select(F.col(key_col).alias("_key")).where(F.col("_key").isNotNull())
    return orders.join(wanted, orders[on] == wanted["_key"], "left_semi")


def delete_orders(orders: DataFrame, keys: DataFrame, on: str = "id") -> DataFrame:
    """Ledger rows not named by ``keys``; unknown and null keys delete nothing."""
    key_col = {"order_no": "order_no", "id": "order_id"}[on]
    doomed = keys.select(F.col(key_col).alias("_key")).where(F.col("_key").isNotNull())
    return orders.join(doomed, orders[on] == doomed["_key"], "left_anti")


def purge_merchants(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Removes every order of the listed merchants (byte for byte); null merchants stay."""
    listed = merchants.select(F.col("merchant_id").alias("_m")).where(F.col("_m").isNotNull())
    return orders.join(listed, orders["merchant_id"] == listed["_m"], "left_anti")


def page_orders(orders: DataFrame, sort: list[tuple[str, str]] | None = None, page: int = 0,
                size: int = 50) -> DataFrame:
    """One zero-based page in sort order, ``id`` breaking ties, with its 1-based ``position``.

    Nulls sort last ascending and first descending, as PostgreSQL does. The
    plan is a per-partition top-(page+1)*size, never a full sort in one task.
    """
    sort = sort or [("amount", "desc")]
    order: list[Column] = []
    for col, direction in sort:
        order.append(F.col(col).desc_nulls_first() if direction == "desc" else F.col(col).asc_nulls_last())
    if "id" not in [c for c, _ in sort]:
        order.append(F.col("id").asc())
    page_rows = orders.orderBy(*order).offset(page * size).limit(size)
    ranked = page_rows.withColumn(
        "position", (F.lit(page * size) + F.row_number().over(Window.orderBy(*order))).cast("bigint")
    )
    return ranked


def scan_business_day(orders: DataFrame, day: dt.date | str, tz: str,
                      partition_zone: str | None = None) -> DataFrame:
    """Orders created from local midnight of ``day`` up to, not including, the next.

    The instant range reaches the Parquet scan as a pushed filter. When the
    ledger is partitioned by business day in ``tz`` (``partition_zone``), the
    partition column prunes the folders too.
    """
    start, end = day_bounds(day, tz)
    cond = instant_range(F.col("created_at"), start, end)
    if partition_zone == tz and "business_date" in orders.columns:
        day_value = dt.date.fromisoformat(day) if isinstance(day, str) else day
        cond = cond & (F.col("business_date") == F.lit(day_value))
    return orders.where(cond)
