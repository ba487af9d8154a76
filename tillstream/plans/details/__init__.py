"""Detail store maintenance."""
