"""Retail sales analytics on Spark, from a topic of JSON sale messages to dashboard metrics."""
