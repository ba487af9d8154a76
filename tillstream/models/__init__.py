"""Customer and sales models, fitted with aggregations and applied with joins."""
