"""Readers for the telemetry tables and the raw workbook files."""
