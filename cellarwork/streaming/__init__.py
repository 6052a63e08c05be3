"""Streaming versions of the ingestion, deduplication, profiling and featurization jobs."""
