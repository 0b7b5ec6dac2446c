"""Readers for landed JSON, CSV and XML and for stored Parquet tables."""
