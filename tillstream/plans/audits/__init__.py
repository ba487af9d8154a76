"""Topic audit jobs."""
