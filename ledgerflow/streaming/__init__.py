"""Structured Streaming jobs over a landing folder: ingest, large-transaction review, file audit."""
