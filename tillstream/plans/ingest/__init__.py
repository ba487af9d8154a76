"""Topic ingestion: decoding, enriching, storing, validating and logging messages."""
