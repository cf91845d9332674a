"""Audits of what reached the ledger, and load-test request-log reports.

Counts, sums and extremes are one ``groupBy().agg()`` each, which Spark
runs as a map-side partial aggregate plus a final one, so a hot merchant or
run costs no more than any other group. Exact percentiles interpolate
linearly between order statistics at rank (n-1)p and come from
``operators.quantiles``, which counts equal values and spreads a group over
many tasks. The ``percentile_approx`` variants bound the rank
error instead and need fixed memory per group and no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.time import business_date
from payledger.operators.ordinals import positions
from payledger.operators.quantiles import exact_percentiles, join_on_groups
from payledger.schemas import SUCCESS, TOTAL

APPROX_ACCURACY = 10_000
"""percentile_approx accuracy: rank error at most n / 10,000."""


def _money_sum(col: str | Column = "amount") -> Column:
    return F.sum(col).cast(TOTAL)


def charge_audit(orders: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """rows_written, distinct_orders, total_charged, first_insert, last_insert (per group).

    With no groups and no rows: one row of 0, 0 and three nulls. Amounts are
    summed across currencies unless ``currency`` is a grouping column.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows_written"),
        F.count_distinct("order_no").alias("distinct_orders"),
        _money_sum().alias("total_charged"),
        F.min("created_at").alias("first_insert"),
        F.max("created_at").alias("last_insert"),
    ]
    return orders.groupBy(*by).agg(*aggs) if by else orders.agg(*aggs)


def duplicate_charges(orders: DataFrame, on: str = "merchant_id", charged: Column | None = None) -> DataFrame:
    """Per logical payment ``on``: orders, charged, duplicates (orders - 1, never below 0), idempotent.

    With ``charged``, ``orders`` holds attempts, and those where it is true
    made an order. A payment without any such attempt is reported with zeros.
    """
    made = F.lit(True) if charged is None else charged
    orders_col = F.col("orders")
    return orders.where(F.col(on).isNotNull()).groupBy(on).agg(
        F.count_if(made).alias("orders"),
        F.coalesce(_money_sum(F.when(made, F.col("amount"))), F.lit(0).cast(TOTAL)).alias("charged"),
    ).select(
        on, "orders", "charged",
        F.greatest(orders_col - 1, F.lit(0)).cast("bigint").alias("duplicates"),
        (orders_col == 1).alias("idempotent"),
    )


OUTCOME_CLASSES = [("created", 201), ("replayed", 200), ("in_progress", 409), ("key_reused", 422)]


def outcome_columns(status: Column) -> list[Column]:
    named = [F.count_if(status == code).alias(name) for name, code in OUTCOME_CLASSES]
    known = status.isin(*[code for _, code in OUTCOME_CLASSES])
    return named + [F.count_if(~known | status.isNull()).alias("unexpected")]


def outcome_counts(log: DataFrame, by: list[str] | tuple = ("run_id", "phase")) -> DataFrame:
    """Counts of 201 created, 200 replayed, 409 in progress, 422 key reused, and everything else."""
    return log.groupBy(*by).agg(*outcome_columns(F.col("http_status")))


LATENCY_PERCENTILES = {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATENCY_COLUMNS = ["mean_ms", "min_ms", "median_ms", "p95_ms", "p99_ms", "max_ms"]


def _latency_basics(col: Column) -> list[Column]:
    return [F.avg(col).alias("mean_ms"), F.min(col).alias("min_ms"), F.max(col).alias("max_ms")]


def latency_summary(log: DataFrame, by: list[str] | tuple = ("run_id", "phase"), exact: bool = True) -> DataFrame:
    """samples, mean, min, median, p95, p99 and max of duration_ms per group."""
    by = list(by)
    d = F.col("duration_ms")
    if not exact:
        approx = [F.percentile_approx(d, p, APPROX_ACCURACY).alias(n) for n, p in LATENCY_PERCENTILES.items()]
        agg = log.groupBy(*by).agg(F.count(F.lit(1)).alias("samples"), *_latency_basics(d), *approx)
        return agg.select(*by, "samples", *LATENCY_COLUMNS)
    base = log.groupBy(*by).agg(F.count(F.lit(1)).alias("samples"), *_latency_basics(d))
    pct = exact_percentiles(log, by, "duration_ms", LATENCY_PERCENTILES)
    return join_on_groups(base, pct, by).select(*by, "samples", *LATENCY_COLUMNS)


def latency_quantiles_approx(log: DataFrame, by: list[str] | tuple = ("run_id", "phase")) -> DataFrame:
    """Exact sample count and p50/p95/p99 with rank error at most n / 10,000."""
    d = F.col("duration_ms")
    return log.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx(d, 0.5, APPROX_ACCURACY).alias("p50_ms"),
        F.percentile_approx(d, 0.95, APPROX_ACCURACY).alias("p95_ms"),
        F.percentile_approx(d, 0.99, APPROX_ACCURACY).alias("p99_ms"),
    )


def _check_columns(status: Column) -> list[Column]:
    return [
        F.count_if(status != 0).alias("answered"),
        F.count_if(status < 500).alias("not_5xx"),
        F.count_if((status < 200) | (status > 399)).alias("failed"),
    ]


def service_checks(log: DataFrame, phase: str | None = "herd", max_fail_rate: float = 0.01,
                   max_p99_ms: float = 60000.0, by: list[str] | tuple = ("run_id",)) -> DataFrame:
    """Pass counts and the two strict thresholds of the load test, per run."""
    by = list(by)
    rows = log if phase is None else log.where(F.col("phase") == phase)
    status = F.col("http_status")
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("samples"), *_check_columns(status))
    agg = join_on_groups(agg, exact_percentiles(rows, by, "duration_ms", {"p99_ms": 0.99}), by)
    fail_rate = F.col("failed") / F.col("samples")
    return agg.select(
        *by, "samples", "answered", "not_5xx", "failed", fail_rate.alias("fail_rate"), "p99_ms",
        (fail_rate < max_fail_rate).alias("fail_rate_ok"), (F.col("p99_ms") < max_p99_ms).alias("p99_ok"),
    )


def load_test_report(log: DataFrame, by: list[str] | tuple = ("run_id", "phase"), max_fail_rate: float = 0.01,
                     max_p99_ms: float = 60000.0) -> DataFrame:
    """Outcome counters, pass counts, latency statistics and thresholds per group."""
    by = list(by)
    status = F.col("http_status")
    agg = log.groupBy(*by).agg(
        F.count(F.lit(1)).alias("requests"),
        *outcome_columns(status),
        *_check_columns(status),
        *_latency_basics(F.col("duration_ms")),
    )
    agg = join_on_groups(agg, exact_percentiles(log, by, "duration_ms", LATENCY_PERCENTILES), by)
    fail_rate = F.col("failed") / F.col("requests")
    return agg.select(
        *by, "requests", "created", "replayed", "in_progress", "key_reused", "unexpected",
        "answered", "not_5xx", "failed", fail_rate.alias("fail_rate"), *LATENCY_COLUMNS,
        (fail_rate < max_fail_rate).alias("fail_rate_ok"), (F.col("p99_ms") < max_p99_ms).alias("p99_ok"),
    )


def compare_runs(log: DataFrame) -> DataFrame:
    """Each run's herd phase beside that of the run before it, by (earliest sample, run_id); ratios above 1 mean slower."""
    herd = log.where(F.col("phase") == "herd")
    figures = load_test_report(herd).select("run_id", "requests", "created", "failed", "median_ms", "p99_ms")
    started = herd.groupBy("run_id").agg(F.min("sent_at").alias("started_at"))
    runs = positions(join_on_groups(figures, started, ["run_id"]), ["started_at", "run_id"], out="turn")
    before = runs.select((F.col("turn") + 1).alias("turn"), F.col("run_id").alias("previous_run_id"), *(
        F.col(name).alias(f"previous_{name}") for name in ("created", "failed", "median_ms", "p99_ms")))
    ratio = lambda name: F.try_divide(F.col(name), F.col(f"previous_{name}"))
    return runs.join(before, "turn", "left").drop("turn").select(
        "run_id", "started_at", "requests", "created", "failed", "median_ms", "p99_ms", *before.columns[1:],
        ratio("median_ms").alias("median_ratio"), ratio("p99_ms").alias("p99_ratio"))


def payment_audit(orders: DataFrame) -> DataFrame:
    """charge_audit plus duplicates and idempotent, as the load-test verdict prints them."""
    audit = charge_audit(orders)
    rows = F.col("rows_written")
    return audit.select(
        "rows_written", "distinct_orders",
        F.coalesce(F.col("total_charged"), F.lit(0).cast(TOTAL)).alias("total_charged"),
        "first_insert", "last_insert",
        F.greatest(rows - 1, F.lit(0)).cast("bigint").alias("duplicates"),
        (rows == 1).alias("idempotent"),
    )


def merchant_daily_totals(orders: DataFrame, tz: str = "America/Toronto") -> DataFrame:
    """Successful charges per merchant, business day in ``tz`` and currency."""
    ok = orders.where(F.col("status") == SUCCESS)
    return ok.groupBy("merchant_id", business_date(F.col("created_at"), tz).alias("business_date"), "currency").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("total")
    )


def status_counts_by_day(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Orders and money per business day, status and currency; unknown statuses kept apart."""
    return orders.groupBy(business_date(F.col("created_at"), tz).alias("business_date"), "status", "currency").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("total")
    )


def top_merchants_by_charged(orders: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants per currency by successful charged amount, ties by merchant_id.

    Ranking happens after aggregation, on one row per (currency, merchant),
    and Spark limits each window group to ``k`` rows before the final sort.
    """
    from pyspark.sql import Window

    ok = orders.where((F.col("status") == SUCCESS) & F.col("merchant_id").isNotNull())
    per = ok.groupBy("currency", "merchant_id").agg(_money_sum().alias("total"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("currency").orderBy(F.col("total").desc(), F.col("merchant_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("currency", "rank", "merchant_id", "total", "orders")


def approx_amount_quantiles(orders: DataFrame, by: str = "currency") -> DataFrame:
    """Exact count and p50/p90/p99 of positive amounts per group, rank error at most n / 10,000."""
    a = F.col("amount")
    pos = orders.where(a > 0)
    return pos.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(a, 0.5, APPROX_ACCURACY).alias("p50"),
        F.percentile_approx(a, 0.9, APPROX_ACCURACY).alias("p90"),
        F.percentile_approx(a, 0.99, APPROX_ACCURACY).alias("p99"),
    )


def approx_distinct_merchants_by_day(orders: DataFrame, tz: str = "UTC", rsd: float = 0.01) -> DataFrame:
    """Exact orders and an HyperLogLog++ estimate of distinct merchants per business day."""
    return orders.groupBy(business_date(F.col("created_at"), tz).alias("business_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("merchant_id", rsd).alias("merchants_estimate"),
    )


def sample_orders(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row independently with probability ``fraction``, the same rows on every run.

    The draw is a hash of the seed and the row's id and order number, so it
    does not depend on partitioning or file splits the way ``sample`` does.
    """
    scale = 1 << 52
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("order_no")), F.lit(scale))
    return orders.where(draw < F.lit(int(fraction * scale)))
