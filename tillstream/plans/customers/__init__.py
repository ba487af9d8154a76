"""Historical and streaming analytics for customers and accounts."""
