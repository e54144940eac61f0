"""Readers: named Parquet tables, landed CSV files, ZIP archives and JDBC."""
