"""Transformations that take DataFrames and return a DataFrame or a fitted model."""
