"""DataFrame-to-DataFrame operators: intake, ledger, audit, idempotency, reconciliation, status."""
