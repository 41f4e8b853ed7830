"""Read-only data quality audits of the stored tables and feeds."""
