"""Readers, sinks and batch ingestion."""
