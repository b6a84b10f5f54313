"""Reusable DataFrame operators: deduplication, key checks, per-account
sequences, ranking, quantiles, splitting, metrics and graph components."""
