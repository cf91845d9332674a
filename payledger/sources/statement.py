"""Channel statements: settled lines read with a fixed schema, amounts parsed exactly.

The amount is read as text and parsed by ``parse_amounts`` in strict mode.
A line is bad when its amount is refused or not positive. Bad lines go to a
quarantine frame with their reason rather than being dropped silently.
Repeated ``line_id`` rows are exact copies and count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.amounts import parse_amounts
from payledger.schemas import STATEMENT_RAW

GOOD_COLUMNS = ["line_id", "channel", "channel_ref", "amount", "currency", "settled_at"]


@dataclass
class Statement:
    lines: DataFrame
    """Good lines: line_id, channel, channel_ref, amount (decimal(19,4)), currency, settled_at."""
    bad: DataFrame
    """Bad lines: the raw columns, ``amount_text`` and ``reason``."""


def split_statement(raw: DataFrame, materialize: bool = True) -> Statement:
    """Parses amounts and splits good lines from bad ones.

    With ``materialize`` the parsed lines are checkpointed once, so the good
    and bad frames are cheap filters over one parse, however often they are read.
    """
    distinct = raw.dropDuplicates(["line_id"])
    parsed = parse_amounts(distinct, "amount", "strict")
    reason = F.coalesce(F.col("reason"), F.when(F.col("amount") <= 0, F.lit("not_positive")))
    checked = parsed.withColumn("reason", reason)
    if materialize:
        checked = checked.checkpoint(eager=True)
    good = checked.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select(
        "line_id", "channel", "channel_ref", "amount_text", "currency", "settled_at", "reason"
    )
    return Statement(lines=good, bad=bad)


def read_statement(spark: SparkSession, path: str, fmt: str = "parquet") -> Statement:
    """Reads a statement file (Parquet or CSV with a header) and splits good and bad lines."""
    reader = spark.read.schema(STATEMENT_RAW)
    if fmt == "parquet":
        raw = reader.parquet(path)
    elif fmt == "csv":
        raw = reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    else:
        raise ValueError(f"unsupported statement format {fmt!r}")
    return split_statement(raw)
