"""Whole jobs: each function takes a SparkSession and a folder of telemetry
tables and returns the result DataFrame of one report or table."""
