"""Structured Streaming versions of the funnel, the event ingest and the KPI statistics."""
