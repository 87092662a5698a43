"""Outlier scoring models trained on the data."""
