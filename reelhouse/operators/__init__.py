"""Reusable table-level operators built from Spark's own relational operators."""
