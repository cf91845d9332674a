"""Readers and writers: tables with fixed schemas, the ledger folder, statements, the idempotency store."""
