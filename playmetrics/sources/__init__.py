"""Readers and writers: Parquet tables, raw text feeds, CSV export, JDBC and the KPI store."""
