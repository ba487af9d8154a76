"""Count log maintenance and historical reporting jobs."""
