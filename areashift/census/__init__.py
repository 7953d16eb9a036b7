"""The monthly business census: ingestion, cleaning and deduplication to one row per premises and month."""
