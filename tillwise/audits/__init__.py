"""Data quality audits for source feeds, merchant rules and stored transactions."""
