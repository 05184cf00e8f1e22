"""Composed jobs: the lazy inventory chain, one job per report, the daily and incremental runs."""
