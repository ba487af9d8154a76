"""Running totals of sales."""
