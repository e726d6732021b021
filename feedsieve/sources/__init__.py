"""Source readers and sink writers for JSON, CSV, Parquet, Delta and versioned Parquet tables."""
