"""Composed jobs: the daily and per-dimension KPI reports, the marketing report and the daily ingest."""
