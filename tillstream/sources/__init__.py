"""Data sources: stored tables, a live Kafka broker, and replays of a captured topic."""
