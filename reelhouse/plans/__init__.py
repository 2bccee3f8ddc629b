"""Warehouse tables and analytics, each a function from DataFrames to a DataFrame."""
