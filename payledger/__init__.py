"""payledger: payment-order data jobs on Spark DataFrames.

Intake (decode, validate, create orders with or without idempotency),
ledger upkeep (append, purge, look up, status changes), audits of charges
and load tests, and daily reconciliation against channel statements. Every
operator takes and returns DataFrames; ``payledger.plans`` holds ready-made
jobs over a folder of tables, and ``payledger.streaming`` the continuous
versions.
"""
