"""Data quality checks that replace database constraints, and cross-table reconciliations."""
