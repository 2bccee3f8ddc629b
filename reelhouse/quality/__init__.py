"""Declarative data-quality contracts evaluated as single-scan Spark aggregations."""
