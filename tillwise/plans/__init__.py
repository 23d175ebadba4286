"""Jobs that manage stored tables: ingestion, monthly marts and table maintenance."""
