"""Jobs: operators composed with reads and writes (trend job, ingestion, checks, report)."""
