"""Dashboard views and accuracy audits."""
