"""Jobs that read, rewrite and replay the raw archive."""
