"""Exact evaluation metrics as grouped aggregates over DataFrames of predictions."""
