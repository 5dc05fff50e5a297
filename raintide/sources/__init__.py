"""Readers that load stored tables, JSON responses and CSV text into typed DataFrames."""
