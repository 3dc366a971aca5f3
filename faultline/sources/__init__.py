"""Readers and writers: Parquet tables, saved models and spreadsheet workbooks."""
