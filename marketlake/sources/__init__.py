"""Scans and sinks: the lake's tables, Bronze CSV, Silver and Gold Parquet, JDBC."""
