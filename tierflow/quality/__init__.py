"""Data quality audits for rejected rows, gold join orphans and fan-out, and reconciliation."""
