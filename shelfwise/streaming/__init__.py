"""Structured Streaming jobs over landing workbooks and the till feed."""
