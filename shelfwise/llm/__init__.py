"""Operators for preparing text and vector data for model training."""
