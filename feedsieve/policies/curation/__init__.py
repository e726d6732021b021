"""Jobs that curate validated records for consumers and run cross-record data quality checks."""
