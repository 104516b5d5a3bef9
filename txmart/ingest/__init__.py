"""Ingestion of landing files and the consumer's sink into the raw tables."""
