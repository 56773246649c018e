"""Data quality audits for statement ingestion and ledger reconciliation."""
