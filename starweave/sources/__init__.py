"""Readers for raw extracts: parquet tables, JDBC queries and delimited files."""

from starweave.sources.delimited import csv_scan, write_csv
from starweave.sources.jdbc import jdbc_query_scan, jdbc_subquery_scan, key_bounds
from starweave.sources.tables import Sources

__all__ = ["Sources", "csv_scan", "jdbc_query_scan", "jdbc_subquery_scan", "key_bounds", "write_csv"]
