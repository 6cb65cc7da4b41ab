"""Structured Streaming jobs: incremental workbook ingest and live plant energy."""
