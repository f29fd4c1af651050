"""Structured Streaming jobs that keep rating summaries and the latest-rating
table up to date as records arrive."""
