"""Batch stages that read stored input, write tables and reports, and validate their output."""
