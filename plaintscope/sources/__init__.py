"""Readers and writers for the CSV export, Parquet tables, reports and scratch space."""
